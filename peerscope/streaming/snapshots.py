"""Consumers of the snapshot topic: archiving, alerting and table ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from peerscope import storage
from peerscope.functions.text import fill_null
from peerscope.functions.times import format_iso_seconds
from peerscope.operators import alerts, snapshot_messages
from peerscope.operators.messages import encode_messages
from peerscope.operators.staging import cached
from peerscope.sinks.batches import Batch, append_batch
from peerscope.sinks.reports import CONSOLE, format_report_lines, write_report
from peerscope.sources import topics
from peerscope.sources.tables import stream_table
from peerscope.sources.topics import Topic, open_topic
from peerscope.streaming.runner import start_foreach_batch, create_stream_writer

PROGRESS_SCHEMA = "checked_at TIMESTAMP, row_count BIGINT"


def archive_snapshots(
    spark: SparkSession,
    source: str | Topic,
    archive: str,
    checkpoint: str,
    every_seconds: int = 5,
    follow: bool = False,
) -> StreamingQuery:
    """Archive the snapshot topic exactly once to rolling JSON Lines files with a fixed schema."""
    messages = open_topic(source, topics.SNAPSHOTS).stream(spark)
    records = snapshot_messages.decode_snapshots(messages, counters=("in_packets",))
    return (
        create_stream_writer(records, checkpoint, follow, every_seconds)
        .format("json")
        .start(archive)
    )


def raise_alerts(
    spark: SparkSession,
    source: str | Topic,
    topic: str | Topic,
    checkpoint: str,
    report: str | None,
    follow: bool = False,
    revise: bool = False,
) -> StreamingQuery:
    """Publish an alert for each snapshot with a neighbor down or no input traffic, with an optional report line.

    With ``revise``, alerts include the collector's revision, and a healthy corrected snapshot retracts its alert.
    """
    output_topic = open_topic(topic, topics.ALERTS)
    output_topic.create(spark)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(alerts.bgp_alerts(messages, revise)) as batch_alerts:
            output_topic.publish(encode_messages(batch_alerts, col("router")), batch)
            if report is not None:
                reason = fill_null("reason", "withdrawn")
                lines = format_report_lines(
                    batch_alerts,
                    "ALERT %s %s %s %s",
                    "alert_ts",
                    "router",
                    reason,
                    "detail",
                )
                write_report(lines, report, batch)

    return start_foreach_batch(
        open_topic(source, topics.SNAPSHOTS).stream(spark),
        process_batch,
        checkpoint,
        follow,
    )


def ingest_snapshots(
    spark: SparkSession,
    source: str | Topic,
    table: str,
    checkpoint: str,
    reset: bool = False,
    null_for_bad_time: bool = False,
    follow: bool = False,
) -> StreamingQuery:
    """Load the snapshot topic into a table, sorting each batch by router and timestamp.

    Unparseable timestamps fall back to the broker timestamp, or to null with ``null_for_bad_time``.
    ``reset`` starts with an empty table, but the topic is still read from the checkpointed offsets.
    """
    if reset:
        storage.move_to_hidden_path(spark, table)
    storage.make_dirs(spark, table)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(
            snapshot_messages.to_stored_snapshots(messages, null_for_bad_time)
        ) as snapshots:
            append_batch(snapshots.orderBy("router", "ts", "seq"), table, batch)

    return start_foreach_batch(
        open_topic(source, topics.SNAPSHOTS).stream(spark),
        process_batch,
        checkpoint,
        follow,
    )


def watch_ingest(
    spark: SparkSession,
    table: str,
    progress: str,
    checkpoint: str,
    report: str = CONSOLE,
    follow: bool = False,
) -> StreamingQuery:
    """Poll the snapshot table every second and record the check time and running row count."""
    storage.make_dirs(spark, progress)

    def record_progress(row_count: DataFrame, batch: Batch) -> None:
        with cached(
            row_count.select(current_timestamp().alias("checked_at"), "row_count")
        ) as metrics:
            # Force evaluation, even on a retried batch: Spark commits the count to state only when it is computed.
            metrics.count()
            append_batch(metrics, progress, batch)
            write_report(
                format_report_lines(
                    metrics, "%s rows=%d", format_iso_seconds("checked_at"), "row_count"
                ),
                report,
                batch,
            )

    counts = stream_table(spark, table, "bgp_events").agg(count("*").alias("row_count"))
    return start_foreach_batch(
        counts,
        record_progress,
        checkpoint,
        follow,
        every_seconds=1,
        output_mode="complete",
    )
