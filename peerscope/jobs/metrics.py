"""Jobs that append rows to the metrics table."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import isnotnull, lit

from peerscope.functions.times import Instant
from peerscope.operators import metrics
from peerscope.operators.staging import cached
from peerscope.sinks.reports import format_report_lines, write_report
from peerscope.sources.files import read_files
from peerscope.sources.metrics_csv import (
    METRICS_CSV,
    parse_metrics_csv,
    filter_valid_records,
)
from peerscope.sources.tables import read_table


def load_metrics(spark: SparkSession, source: str, table: str, report: str) -> None:
    """Append valid records from CSV files with headers to a table, and report the rejected records."""
    with cached(parse_metrics_csv(read_files(spark, source, METRICS_CSV))) as records:
        filter_valid_records(records).write.mode("append").parquet(table)
        rejected_df = records.filter(isnotnull("problem"))
        write_report(
            format_report_lines(
                rejected_df,
                "%s, line %d: %s: %s",
                "file_name",
                "line_no",
                "problem",
                "line",
            ),
            report,
        )


def append_shifted(spark: SparkSession, table: str, now: Instant) -> None:
    """Append a time-shifted copy of the table, flagged as ``shifted``, with its latest sample at ``now``."""
    shifted_df = metrics.shift_timestamps(
        read_table(spark, table, "device_metrics"), now
    )
    shifted_df.withColumn("shifted", lit(True)).write.mode("append").parquet(table)


def fill_metrics(
    spark: SparkSession, table: str, now: Instant, count: int = 1000, seed: int = 0
) -> None:
    """Append synthetic samples, flagged as ``generated``, at one-minute intervals going back from ``now``."""
    samples = metrics.generate_samples(spark, now, count, seed)
    samples.withColumn("generated", lit(True)).write.mode("append").parquet(table)
