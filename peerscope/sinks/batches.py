"""Exactly-once appends for jobs that write each micro-batch to multiple sinks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerscope import storage
from peerscope.schemas import BATCH_COLUMN


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier that is stable when Spark retries the batch after a failure.

    ``stream_id`` is tied to the checkpoint, so a job that restarts from batch 0 with a new
    checkpoint is not mistaken for a replay.
    """

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """A directory name that sorts in batch order within a stream."""
        return f"{self.number:010d}-{self.stream_id}"

    def folder_in(self, base_path: str) -> str:
        """Return the batch's partition directory under a table, topic or report path."""
        return f"{base_path}/{BATCH_COLUMN}={self.name}"


def append_batch(
    df: DataFrame, base_path: str, batch: Batch, file_format: str = "parquet"
) -> storage.ManagedDirectory | None:
    """Commit rows to the batch's partition directory and return it, or return None if already committed."""
    spark = df.sparkSession
    batch_path = batch.folder_in(base_path)
    if storage.exists(spark, batch_path):
        return None
    with storage.committing(spark, batch_path) as output_dir:
        df.write.format(file_format).save(output_dir.path)
    return output_dir
