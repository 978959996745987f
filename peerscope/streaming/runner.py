"""Shared streaming utilities: triggers, micro-batch processing and table-backed state.

Every job takes a ``checkpoint`` directory and a ``follow`` flag. By default, a job processes the
available data and stops; with ``follow``, it keeps polling its source.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from peerscope import storage
from peerscope.operators.staging import spread, temporary_stages
from peerscope.sinks.batches import Batch

# Thread-local property in which Spark stores the running query's ID, which is tied to its checkpoint.
_QUERY_ID_KEY = "sql.streaming.queryId"
_DONE_MARKER = "_done"


def create_stream_writer(
    stream: DataFrame, checkpoint: str, follow: bool, every_seconds: int
) -> DataStreamWriter:
    """Return a checkpointed writer with a processing-time trigger if ``follow`` is set, else available-now."""
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if follow
        else {"availableNow": True}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    follow: bool,
    every_seconds: int = 5,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch and commits only after it returns."""

    def process_batch(df: DataFrame, batch_number: int) -> None:
        with temporary_stages():
            batch_handler(
                spread(df),
                Batch(
                    df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY),
                    batch_number,
                ),
            )

    return (
        create_stream_writer(stream, checkpoint, follow, every_seconds)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


class CheckpointedState:
    """State persisted between micro-batches as a versioned table inside the job's checkpoint.

    Spark's keyed state would send all rows for a hot key to one task, whereas a table lets a batch use any
    distributed operator. Each step writes its own version, so a step retried after a failure
    starts from the same state and produces the same result.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._folder = f"{checkpoint}/carried"
        self._own_versions: list[storage.ManagedDirectory] = []

    def steps(self) -> list[str]:
        """List the steps that have a saved version, oldest first."""
        return [
            path.rpartition("=")[2]
            for path in storage.glob_paths(self._spark, f"{self._folder}/step=*")
        ]

    def before(self, step: str) -> DataFrame | None:
        """Return a step's input state, or None for the first step. Steps are ordered by name."""
        prior_steps = [name for name in self.steps() if name < step]
        return self.after(prior_steps[-1]) if prior_steps else None

    def after(self, step: str) -> DataFrame:
        """Return the state saved by a step."""
        return self._spark.read.parquet(self._version(step))

    def mark_done(self, step: str) -> None:
        """Write a marker recording that all downstream processing of a step's state is complete."""
        storage.make_dirs(self._spark, f"{self._version(step)}/{_DONE_MARKER}")

    def is_done(self, step: str) -> bool:
        """Return whether ``mark_done`` was called for a step."""
        return storage.exists(self._spark, f"{self._version(step)}/{_DONE_MARKER}")

    def save(self, step: str, state: DataFrame) -> DataFrame:
        """Save a step's state unless a previous attempt already did, and return the saved version."""
        if not storage.exists(self._spark, self._version(step)):
            with storage.committing(self._spark, self._version(step)) as version_dir:
                state.write.parquet(version_dir.path)
            self._own_versions.append(version_dir)
        # Recovery only needs the current and previous versions.
        while len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()
        return self._spark.read.schema(state.schema).parquet(self._version(step))

    def _version(self, step: str) -> str:
        return f"{self._folder}/step={step}"
