"""Producers and consumers of the status topic."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from peerscope.operators import status
from peerscope.operators.ranking import get_latest_by_seq, number_points
from peerscope.sinks.tables import KeyedTable, hash_partition
from peerscope.sources import topics
from peerscope.sources.tables import stream_table
from peerscope.sources.topics import Topic, open_topic
from peerscope.streaming.runner import start_foreach_batch

MessageFormat = Literal["events", "lines"]

_ENCODERS = {"events": status.encode_events, "lines": status.encode_lines}
_DECODERS = {"events": status.event_states, "lines": status.line_states}


def publish_status(
    spark: SparkSession,
    source: str,
    topic: str | Topic,
    checkpoint: str,
    form: MessageFormat = "events",
    follow: bool = False,
) -> StreamingQuery:
    """Forward every session-state update to the status topic, as a structured event or as a text line."""
    encode = _ENCODERS[form]
    output_topic = open_topic(topic, topics.STATUS)
    output_topic.create(spark)
    responses = stream_table(spark, source, "gnmi_responses")
    return start_foreach_batch(
        responses,
        lambda df, batch: output_topic.publish(encode(df), batch),
        checkpoint,
        follow,
    )


@dataclass(frozen=True)
class _HistoryTable:
    """Table of the latest data points, either per neighbor or across all neighbors."""

    path: str
    overall: bool
    buckets: int = 1

    @property
    def keys(self) -> list[str]:
        return [] if self.overall else ["neighbor"]

    def table(self, spark: SparkSession) -> KeyedTable:
        partition = (
            lit(0) if self.overall else hash_partition("neighbor", count=self.buckets)
        )
        return KeyedTable(spark, self.path, status.POINT_SCHEMA, partition)


def keep_history(
    spark: SparkSession,
    source: str | Topic,
    table: str,
    checkpoint: str,
    form: MessageFormat = "events",
    points: int = 100,
    overall: bool = False,
    buckets: int = 64,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a table of the latest ``points`` states per neighbor, or across all neighbors with ``overall``.

    Each batch rewrites the buckets containing its neighbors, so use more ``buckets`` for a large fleet.
    The bucket count must not change for the lifetime of the table.
    """
    decode = _DECODERS[form]
    history = _HistoryTable(table, overall, buckets)
    target_table = history.table(spark)

    def get_latest_points(df: DataFrame) -> DataFrame:
        return get_latest_by_seq(df, history.keys, points)

    def process_batch(messages: DataFrame, _) -> None:
        target_table.merge(
            get_latest_points(decode(messages).drop("anchored")),
            lambda df: get_latest_points(df.distinct()),
        )

    return start_foreach_batch(
        open_topic(source, topics.STATUS).stream(spark),
        process_batch,
        checkpoint,
        follow,
    )


def read_history(spark: SparkSession, table: str, overall: bool = False) -> DataFrame:
    """Read the table maintained by ``keep_history``, numbering the points in arrival order."""
    history = _HistoryTable(table, overall)
    return number_points(history.table(spark).read(), history.keys)
