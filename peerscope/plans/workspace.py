"""Input and output locations for predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peerscope import storage
from peerscope.session import configure
from peerscope.sources.files import read_files
from peerscope.sources.tables import read_parquet, read_table
from peerscope.sources.topics import FolderTopic


class Workspace:
    """A directory of ``<table>.parquet`` inputs and a new output directory for a single run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = configure(spark)
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self._data_dir}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read an input table."""
        return read_table(self._spark, self.path(table), table)

    def messages(self, topic: str) -> DataFrame:
        """Read the records of an input topic."""
        return FolderTopic(self.path("topic_messages"), topic).read(self._spark)

    def files(self, kind: str) -> DataFrame:
        """Read the saved device files of the given kind."""
        return read_files(self._spark, self.path("device_files"), kind)

    def output(self, name: str) -> str:
        """Return the path of a named output for this run."""
        return f"{self._run_folder}/{name}"

    def output_topic(self, name: str) -> FolderTopic:
        """Return a topic stored in this run's output directory."""
        return FolderTopic(self.output(name), name)

    def read_output(self, name: str, schema: str) -> DataFrame:
        """Read a table written by this run."""
        return read_parquet(self._spark, self.output(name), schema)

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory for this run's streaming query."""
        return self.output("checkpoint")

    @property
    def report(self) -> str:
        """The output directory for this run's text report."""
        return self.output("report")

    @cached_property
    def _run_folder(self) -> str:
        return storage.reserve_scratch_dir(self._spark, "run").path
