"""Incremental ingestion of files as they arrive in a directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerscope.jobs.files import PARSERS, FileKind
from peerscope.sources.files import stream_files
from peerscope.streaming.runner import create_stream_writer


def follow_files(
    spark: SparkSession,
    folder: str,
    kind: FileKind,
    table: str,
    checkpoint: str,
    every_seconds: int = 10,
    follow: bool = False,
) -> StreamingQuery:
    """Parse each new file in a directory and append its records to a table exactly once."""
    records = PARSERS[kind](stream_files(spark, folder))
    return (
        create_stream_writer(records, checkpoint, follow, every_seconds)
        .format("parquet")
        .start(table)
    )
