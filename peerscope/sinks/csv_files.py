"""CSV with headers that round-trips text exactly, including quotes, backslashes, line breaks and whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerscope.functions.times import ISO_OPTIONS
from peerscope.sinks.tables import SaveMode, save

# Spark's defaults would trim values, escape with a backslash and normalize line breaks.
_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **ISO_OPTIONS,
}


def write_csv(df: DataFrame, path: str, mode: SaveMode) -> None:
    """Write a DataFrame as CSV with ISO 8601 timestamps."""
    save(df, path, mode, "csv", **_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. CSV cannot distinguish null from empty strings, so both are read as empty."""
    return (
        spark.read.schema(schema)
        .options(multiLine="true", mode="FAILFAST", **_OPTIONS)
        .csv(path)
        .fillna("")
    )
