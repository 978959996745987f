"""Message topics backed by Kafka or a Parquet directory.

Both backends return records with the ``topic_messages`` schema. Both accept messages with the columns
``msg_key``, ``payload`` and ``seq``, the arrival sequence number of the input that produced the message.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    ifnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    unix_millis,
)

from peerscope import storage
from peerscope.session import MAX_MESSAGES_PER_BATCH_KEY, get_int_setting
from peerscope.sinks.batches import Batch, append_batch
from peerscope.sources.tables import read_table, stream_table

SNAPSHOTS = "bgp-telemetry"
STATUS = "bgp-status"
ALERTS = "bgp-alerts"
CPU = "telemetry-cpu"
CPU_ANOMALIES = "telemetry-cpu-anomalies"

# monotonically_increasing_id stores the row number within each partition in the low 33 bits.
_OFFSETS_PER_BATCH = 1 << 33
# A millisecond timestamp leaves 21 bits of a BIGINT for the partition and offset.
_PARTITION_BITS, _OFFSET_BITS = 8, 13


class Topic(Protocol):
    """A log of keyed text messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the topic's current records as a batch DataFrame."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the topic's records as a streaming DataFrame."""

    def seek(self, partitions: Sequence[int], offset: int) -> "Topic":
        """Return a topic for a consumer that only needs the given partitions, starting at ``offset``."""

    def create(self, spark: SparkSession) -> None:
        """Initialize the topic so that it can be read before any message is published."""

    def publish(self, messages_df: DataFrame, batch: Batch) -> None:
        """Append one micro-batch of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet table that other topics may share. Each batch is published exactly once."""

    path: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, "topic_messages").filter(
            col("topic") == self.name
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_table(spark, self.path, "topic_messages").filter(
            col("topic") == self.name
        )

    def seek(self, partitions: Sequence[int], offset: int) -> "FolderTopic":
        """No-op: the consumer's filter is pushed down to the Parquet scan."""
        return self

    def create(self, spark: SparkSession) -> None:
        storage.make_dirs(spark, self.path)

    def publish(self, messages_df: DataFrame, batch: Batch) -> None:
        offset = (
            monotonically_increasing_id() % _OFFSETS_PER_BATCH
            + batch.number * _OFFSETS_PER_BATCH
        )
        records_df = messages_df.select(
            "seq",
            lit(self.name).alias("topic"),
            spark_partition_id().alias("partition_no"),
            offset.alias("msg_offset"),
            current_timestamp().alias("broker_ts"),
            "msg_key",
            "payload",
        )
        append_batch(records_df, self.path, batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. Delivery is at-least-once: retried batches are republished.

    ``options`` are passed to the connector, e.g. ``assign``, ``startingOffsets`` or ``kafka.security.protocol``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self._reader_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._reader_options())
        if max_messages := get_int_setting(spark, MAX_MESSAGES_PER_BATCH_KEY):
            reader = reader.option("maxOffsetsPerTrigger", max_messages)
        return from_kafka(reader.load())

    def seek(self, partitions: Sequence[int], offset: int) -> "KafkaTopic":
        """Assign the partitions and starting offset. An expired offset falls back to the earliest available."""
        options = {
            "assign": json.dumps({self.name: sorted(set(partitions))}),
            "startingOffsets": json.dumps(
                {self.name: dict.fromkeys(partitions, max(offset, 0))}
            ),
        }
        return replace(
            self, options={"failOnDataLoss": "false", **self.options, **options}
        )

    def create(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are created on the broker."""

    def publish(self, messages_df: DataFrame, batch: Batch) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(messages_df).write.format("kafka").options(**options).save()

    def _reader_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        subscription = {} if "assign" in self.options else {"subscribe": self.name}
        return {**defaults, **subscription, **self.options}


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the ``topic_messages`` schema.

    Without a ``seq`` header, the sequence number is derived from the broker timestamp. The low bits of
    the partition and offset only break ties within the same millisecond.
    """
    seq_header = get(F.filter("headers", lambda header: header["key"] == "seq"), 0)[
        "value"
    ]
    fallback_seq = unix_millis("timestamp")
    for name, bits in (("partition", _PARTITION_BITS), ("offset", _OFFSET_BITS)):
        fallback_seq = shiftleft(fallback_seq, bits) + col(name) % (1 << bits)
    return records_df.select(
        ifnull(seq_header.cast("string").try_cast("bigint"), fallback_seq).alias("seq"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector rows, with ``seq`` as a header."""

    def encode(name: str) -> Column:
        return col(name).cast("string").cast("binary")

    seq_header = struct(lit("seq").alias("key"), encode("seq").alias("value"))
    return messages_df.select(
        encode("msg_key").alias("key"),
        encode("payload").alias("value"),
        array(seq_header).alias("headers"),
    )


def open_topic(address: str | Topic, default_name: str) -> Topic:
    """Open ``kafka://servers[/name][?option=value]`` or ``directory[#name]``. A ``Topic`` is returned unchanged."""
    if not isinstance(address, str):
        return address
    if address.startswith("kafka://"):
        parts = urlsplit(address)
        return KafkaTopic(
            parts.netloc,
            parts.path.strip("/") or default_name,
            dict(parse_qsl(parts.query)),
        )
    path, _, name = address.partition("#")
    return FolderTopic(path, name or default_name)
