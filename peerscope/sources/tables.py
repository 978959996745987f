"""Batch and streaming readers for Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from peerscope import storage
from peerscope.schemas import BATCH_COLUMN, TABLE_SCHEMAS
from peerscope.session import MAX_FILES_PER_BATCH_KEY, get_int_setting, size_tasks


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a file or directory with the named input table's schema, and tune the session's task sizes for it."""
    size_tasks(spark, storage.get_size_bytes(spark, path))
    return read_parquet(spark, path, TABLE_SCHEMAS[table_name])


def stream_table(
    spark: SparkSession, path: str, table_name: str, whole_backlog: bool = False
) -> DataFrame:
    """Stream existing and new files from an input table.

    Rows are unordered across files, so jobs that rely on ``seq`` order must set ``whole_backlog`` to read
    the backlog in one micro-batch. Also tunes the session's task sizes for the table.
    """
    size_tasks(spark, storage.get_size_bytes(spark, path))
    if storage.is_file(spark, path):
        # The streaming file source requires a directory or glob, so convert the file path to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(
        f"{TABLE_SCHEMAS[table_name]}, {BATCH_COLUMN} STRING"
    )
    if not whole_backlog and (
        max_files := get_int_setting(spark, MAX_FILES_PER_BATCH_KEY)
    ):
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).drop(BATCH_COLUMN)
