"""Helpers for reading and writing test tables and comparing query results."""

import functools
import json
import math
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerscope import session
from peerscope.plans.catalog import get_equivalent_sql
from peerscope.schemas import TABLE_SCHEMAS

# JSON formatting can vary in these columns, so they are normalized before comparison.
_JSON_COLUMNS = ("detail", "val_json")

# Disable automatic broadcast joins and split every group of more than 12 rows as a hot group.
LARGE_DATA_CONF = {
    session.HOT_GROUP_ROWS_KEY: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_isolated_session(spark: SparkSession, conf: dict) -> SparkSession:
    """Create a separate session so that config overrides do not leak into other tests."""
    isolated_spark = session.configure(spark.newSession())
    for key, value in conf.items():
        isolated_spark.conf.set(key, str(value))
    return isolated_spark


def _with_times_as_micros(table: pa.Table) -> pa.Table:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as epoch microseconds."""
    table = _with_times_as_micros(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


@functools.cache
def load_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: _with_times_as_micros(
            pq.read_table(f"{data_dir}/{name}.parquet")
        ).to_pylist()
        for name in TABLE_SCHEMAS
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file using the table's schema. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


def read_report_lines(report_dir: Path) -> list[str]:
    """Return all lines from a report's part files, in file path order."""
    return [
        line
        for file in sorted(report_dir.rglob("part-*.txt"))
        for line in file.read_text().split("\n")[:-1]
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def _normalize_value(column_name: str, value):
    if column_name in _JSON_COLUMNS and value is not None:
        parsed = json.loads(value, parse_int=Decimal, parse_float=Decimal)
        return json.dumps(
            parsed,
            sort_keys=True,
            default=lambda number: {"number": str(number.normalize() + 0)},
        )
    return value


def _to_multiset(column_names: list[str], rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(_normalize_value(*cell) for cell in zip(column_names, row, strict=True))
        for row in rows
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    actual_counts = _to_multiset(df.columns, collect_tuples(df))
    expected_counts = _to_multiset(df.columns, expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    for row in list(extra) if len(extra) == len(missing) else ():
        match = next(
            (
                other
                for other in missing
                if len(other) == len(row) and all(map(_is_close, row, other))
            ),
            None,
        )
        if match is None:
            break
        extra.remove(row)
        missing.remove(match)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]};\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )
