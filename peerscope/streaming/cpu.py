"""Consumers of the CPU sample topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from peerscope import storage
from peerscope.operators import cpu
from peerscope.operators.messages import encode_messages
from peerscope.operators.staging import cached
from peerscope.sinks.batches import Batch, append_batch
from peerscope.sinks.database import Database
from peerscope.sinks.reports import format_report_lines, write_report
from peerscope.sources import topics
from peerscope.sources.topics import Topic, open_topic
from peerscope.streaming.runner import start_foreach_batch


def relay_spikes(
    spark: SparkSession,
    source: str | Topic,
    topic: str | Topic,
    checkpoint: str,
    report: str | None,
    threshold: float = cpu.THRESHOLD,
    follow: bool = False,
) -> StreamingQuery:
    """Forward samples above the threshold unchanged to an anomaly topic, with an optional report line for each."""
    output_topic = open_topic(topic, topics.CPU_ANOMALIES)
    output_topic.create(spark)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(cpu.spikes(messages, threshold)) as spikes:
            output_topic.publish(spikes, batch)
            if report is not None:
                write_report(
                    format_report_lines(
                        spikes, "ANOMALY: CPU=%s Host=%s", "percent", "host"
                    ),
                    report,
                    batch,
                )

    return start_foreach_batch(
        open_topic(source, topics.CPU).stream(spark), process_batch, checkpoint, follow
    )


def store_spikes(
    spark: SparkSession,
    source: str | Topic,
    table: str,
    checkpoint: str,
    report: str,
    threshold: float = cpu.THRESHOLD,
    follow: bool = False,
) -> StreamingQuery:
    """Clean forwarded spikes and append them to a table, sorted by host and time. Skip and report malformed ones."""
    storage.make_dirs(spark, table)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(cpu.cleaned_spikes(messages, threshold)) as spikes:
            valid_spikes = spikes.filter(~col("malformed")).drop("malformed", "payload")
            append_batch(valid_spikes.orderBy("host", "ts_ms", "seq"), table, batch)
            error_lines = format_report_lines(
                spikes.filter("malformed"),
                "skipped malformed message %d: %s",
                "seq",
                "payload",
            )
            write_report(error_lines, report, batch)

    return start_foreach_batch(
        open_topic(source, topics.CPU_ANOMALIES).stream(spark),
        process_batch,
        checkpoint,
        follow,
    )


def deliver_anomalies(
    spark: SparkSession,
    source: str | Topic,
    topic: str | Topic,
    table: str,
    checkpoint: str,
    threshold: float = cpu.THRESHOLD,
    database_table: str | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Publish each sample at or above the threshold with an event ID, then append it to a sorted table.

    After a failure between the writes, the batch is retried with the same IDs and appended exactly once.
    Missing rows are also inserted into ``database_table``, if set, in the database configured on the session.
    """
    database = None if database_table is None else Database.from_settings(spark)
    output_topic = open_topic(topic, topics.CPU_ANOMALIES)
    output_topic.create(spark)
    storage.make_dirs(spark, table)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(cpu.anomalies(messages, threshold)) as anomalies:
            output_topic.publish(
                encode_messages(anomalies.withColumnRenamed("ts_ms", "timestamp")),
                batch,
            )
            append_batch(anomalies.orderBy("ts_ms", "host", "event_id"), table, batch)
            if database is not None:
                database.insert(
                    anomalies, database_table, key="event_id", clock="ts_ms"
                )

    return start_foreach_batch(
        open_topic(source, topics.CPU).stream(spark), process_batch, checkpoint, follow
    )
