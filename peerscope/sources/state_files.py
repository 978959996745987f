"""Parsers for session state files written by pollers: CSV files and pipe-delimited logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, isnotnull, split, transform

from peerscope.functions.binding import bind_columns
from peerscope.functions.text import null_if_empty, trim_whitespace
from peerscope.functions.times import iso_time
from peerscope.sources.files import explode_lines

STATE_CSV = "state_csv"
STATUS_LOG = "status_log"


def parse_state_csv(files: DataFrame) -> DataFrame:
    """Parse unquoted ``time,neighbor,state`` lines. Any header row is dropped because it has no valid timestamp."""
    return _parse_state_rows(files, split("line", ","))


def parse_status_log(files: DataFrame) -> DataFrame:
    """Parse ``time | neighbor | state`` lines, trimming each field."""
    return _parse_state_rows(
        files, transform(split("line", r"\|"), lambda field: trim_whitespace(field))
    )


def _parse_state_rows(files: DataFrame, split_expr: Column) -> DataFrame:
    fields = col("fields")
    records_df = bind_columns(explode_lines(files), fields=split_expr).filter(
        array_size(fields) == 3
    )
    return (
        bind_columns(records_df, ts=iso_time(fields[0]))
        .filter(isnotnull("ts"))
        .select(
            "file_id",
            "line_no",
            col("device").alias("router"),
            "ts",
            null_if_empty(fields[1]).alias("neighbor"),
            null_if_empty(fields[2]).alias("state"),
        )
    )
