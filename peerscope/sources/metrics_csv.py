"""Parser for device metrics CSV files with a header row.

Spark's CSV reader applies one column order to all files and tolerates malformed quoting. This parser
maps columns using each file's own header and flags invalid records with a rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from peerscope.functions.binding import bind_columns
from peerscope.functions.text import (
    INTEGER,
    PLAIN_DECIMAL,
    cast_if_matches,
    full_match,
    null_if_empty,
    fill_null,
)
from peerscope.functions.times import iso_time
from peerscope.sources.files import explode_lines

METRICS_CSV = "metrics_csv"

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def _parse_integer(text: Column) -> Column:
    return cast_if_matches(text, INTEGER, "int")


# Output column -> (CSV header name, parser). Columns without a parser remain strings.
_COLUMNS = {
    "ts": ("timestamp", iso_time),
    "device_id": ("device_id", None),
    "interface": ("interface", None),
    "cpu_usage": ("cpu_usage", _parse_integer),
    "mem_usage": ("mem_usage", _parse_integer),
    "packet_loss": ("packet_loss", _parse_integer),
    "latency_ms": (
        "latency_ms",
        lambda text: cast_if_matches(text, PLAIN_DECIMAL, "double"),
    ),
    "bgp_state": ("bgp_state", None),
}


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        content = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return null_if_empty(when(field.startswith('"'), content).otherwise(field))

    prefixed_line = concat(lit(","), line)
    fields = regexp_extract_all(prefixed_line, lit(f",({_FIELD_PATTERN})"), 1)
    return when(
        full_match(prefixed_line, f"(?:,(?:{_FIELD_PATTERN}))++"),
        transform(fields, unquote),
    )


def parse_metrics_csv(files: DataFrame) -> DataFrame:
    """Parse each record into typed columns, populating ``problem`` and ``line`` only for invalid records.

    A missing or invalid header also produces a row for the file's first line, so that it is reported.
    """
    files = files.withColumn("content", fill_null("content", ""))
    header_line = split("content", r"\r?\n", 2)[0]
    column_positions = array(
        *(array_position("header", name).cast("int") for name, _ in _COLUMNS.values())
    )
    with_header_df = bind_columns(files, header=_fields(header_line)).select(
        "file_id",
        "file_name",
        "content",
        array_size("header").alias("width"),
        column_positions.alias("places"),
    )
    has_missing_column = fill_null(array_min("places"), 0) == 0
    records_df = explode_lines(with_header_df).filter(
        when(col("line_no") == 1, has_missing_column).otherwise(col("line") != "")
    )

    raw_values = {
        column: get("fields", col("places")[index] - 1)
        for index, column in enumerate(_COLUMNS)
    }
    typed_values = {
        column: parser(raw_values[column]) if parser else raw_values[column]
        for column, (_, parser) in _COLUMNS.items()
    }
    rejection_reason = (
        when(has_missing_column, "header lacks a column")
        .when(isnull("fields"), "broken quoting")
        .when(array_size("fields") != col("width"), "wrong number of fields")
    )
    for column, (name, parser) in _COLUMNS.items():
        if parser:
            rejection_reason = rejection_reason.when(
                isnotnull(raw_values[column]) & isnull(column), f"bad {name}"
            )
    typed_df = bind_columns(
        bind_columns(records_df, fields=_fields(col("line"))), **typed_values
    )
    validated_df = typed_df.withColumn("problem", rejection_reason).withColumn(
        "line", when(isnotnull("problem"), col("line"))
    )
    return validated_df.select(
        "file_id", "line_no", *_COLUMNS, "file_name", "problem", "line"
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from ``parse_metrics_csv`` that passed validation."""
    return parsed_df.filter(isnull("problem")).select("file_id", "line_no", *_COLUMNS)
