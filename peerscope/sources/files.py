"""Readers that load whole text files as rows of ``file_id``, ``device``, ``kind`` and ``content``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    posexplode,
    replace,
    shiftrightunsigned,
    split,
    split_part,
    url_decode,
    xxhash64,
)

from peerscope.operators.staging import spread
from peerscope.sources.tables import read_table

_FOLDER_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}

# A ``device_files`` table has a small number of large rows, so it has few row groups for its size.
_MEGABYTES_PER_CORE = 32


def read_files(spark: SparkSession, source: str, *kinds: str) -> DataFrame:
    """Read files of the given kinds from a ``device_files`` table, or all text files in a directory.

    A source ending in ``.parquet`` is read as a table. ``file_name`` identifies the file in reports.
    For directory sources, ``device`` is the parent directory name, ``file_id`` is a hash of the
    file path, and ``kind`` is null.
    """
    if not source.rstrip("/").endswith(".parquet"):
        return _to_file_rows(
            spark.read.format("text").options(**_FOLDER_OPTIONS).load(source)
        )
    files = read_table(spark, source, "device_files").filter(col("kind").isin(*kinds))
    label = format_string("file %d of %s", "file_id", "device")
    return spread(
        files.select("file_id", label.alias("file_name"), "device", "kind", "content"),
        _MEGABYTES_PER_CORE,
    )


def stream_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream existing and new files from a directory, with the same schema as ``read_files``."""
    return _to_file_rows(
        spark.readStream.format("text").options(**_FOLDER_OPTIONS).load(path)
    )


def _to_file_rows(text_df: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    parent_dir = split_part(path, lit("/"), lit(-2))
    return text_df.select(
        shiftrightunsigned(xxhash64(path), 1).alias("file_id"),
        path.alias("file_name"),
        url_decode(replace(parent_dir, lit("+"), lit("%2B"))).alias("device"),
        lit(None).cast("string").alias("kind"),
        col("value").alias("content"),
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per ``line``, with a 1-based ``line_no``. Lines end in LF or CRLF."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    lines_df = files.select(
        *passthrough_cols,
        posexplode(split("content", r"\r?\n")).alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", col("line_no") + 1)
