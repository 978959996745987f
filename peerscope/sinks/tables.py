"""Parquet table writers and partitioned tables that support single-writer upserts."""

from collections.abc import Callable, Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit, pmod, unix_seconds, xxhash64

from peerscope import storage
from peerscope.operators.staging import stage, temporary_stages

SaveMode = Literal["errorifexists", "append", "overwrite"]

_PARTITION_COLUMN = "part"


def save(
    df: DataFrame,
    path: str,
    mode: SaveMode,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write a DataFrame to a directory.

    Spark's built-in overwrite deletes first, so a failed job loses the existing data. Here the existing
    data is replaced only after the write completes, and is kept alongside as a backup.
    """
    writer = df.write.format(file_format).options(**options)
    if mode == "overwrite":
        with storage.committing(df.sparkSession, path, replace=True) as output_dir:
            writer.save(output_dir.path)
    else:
        writer.mode(mode).save(path)


def write_table(
    df: DataFrame, path: str, mode: SaveMode = "errorifexists"
) -> DataFrame:
    """Write a DataFrame as Parquet and return the table read back from storage."""
    save(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_partition(*keys: str, count: int) -> Column:
    """Partition a ``KeyedTable`` by a hash of the key columns. The partition count must never change."""
    return pmod(xxhash64(*keys), lit(count))


def day_partition(timestamp_col: str) -> Column:
    """Partition a ``KeyedTable`` by the UTC day of a timestamp key column."""
    return call_function("div", unix_seconds(timestamp_col), lit(86_400))


class KeyedTable:
    """A copy-on-write Parquet table for upserts that affect few partitions or must leave no stale rows.

    A merge rewrites only the affected partitions and commits them atomically to a new ``version=``
    directory. Reads use the latest version of each partition, so a failed merge has no effect.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition_expr.cast("string")
        self._own_versions: dict[int, storage.ManagedDirectory] = {}

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        return self._read(self._versions().items())

    def merge(
        self, changes_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows. ``resolve`` reduces the union of existing and incoming rows to the rows to retain.

        It must be idempotent so that merges can be retried, and must retain deletes as tombstones.
        Rows that it compares must be in the same partition.
        """
        current_versions = self._versions()
        next_version = max(current_versions.values(), default=0) + 1
        with temporary_stages():
            if current_versions:
                changes_df = stage(changes_df)
                affected_partitions = {
                    row[0]
                    for row in changes_df.select(self._partition).distinct().collect()
                }
                if not affected_partitions:
                    return
                changes_df = changes_df.unionByName(
                    self._read(
                        item
                        for item in current_versions.items()
                        if item[0] in affected_partitions
                    )
                )
            # An empty first version has no partitions to list, but its directory still exists.
            while storage.exists(self._spark, self._folder(next_version)):
                next_version += 1
            with storage.committing(
                self._spark, self._folder(next_version)
            ) as version_dir:
                merged_df = resolve(changes_df).withColumn(
                    _PARTITION_COLUMN, self._partition
                )
                merged_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                    _PARTITION_COLUMN
                ).parquet(version_dir.path)
        self._remove_own_versions(still_read=set(current_versions.values()))
        self._own_versions[next_version] = version_dir

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version:010d}"

    def _versions(self) -> dict[str, int]:
        """Map each partition to the latest version that contains it."""
        dir_names = (
            path.split("/")[-2:]
            for path in storage.glob_paths(
                self._spark, f"{self._path}/version=*/{_PARTITION_COLUMN}=*"
            )
        )
        return {
            part_dir.partition("=")[2]: int(version_dir.partition("=")[2])
            for version_dir, part_dir in dir_names
        }

    def _read(self, partition_versions: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [
            f"{self._folder(version)}/{_PARTITION_COLUMN}={part}"
            for part, version in partition_versions
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _remove_own_versions(self, still_read: set[int]) -> None:
        """Delete superseded versions written by this instance, except those a reader may have just listed."""
        for version in self._own_versions.keys() - still_read:
            self._own_versions.pop(version).remove()
