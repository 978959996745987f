"""Common operations on topic messages: JSON parsing, rejection of invalid payloads, replay and encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, struct, to_json, when

from peerscope.functions import json_values
from peerscope.functions.binding import bind_columns
from peerscope.functions.json_values import Json
from peerscope.functions.text import is_blank, fill_null
from peerscope.functions.times import ISO_OPTIONS
from peerscope.operators.ranking import get_latest_by_seq

_TAIL_MARGIN = 10


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse each payload once for use by ``parsed_payload()``. Already parsed messages are returned unchanged."""
    return (
        messages
        if "parsed" in messages.columns
        else bind_columns(messages, parsed=json_values.parse(col("payload")))
    )


def parsed_payload() -> Json:
    """Return the payload of a message processed by ``parse_payloads``."""
    return Json.of(col("parsed"), col("payload"))


def parse_json_objects(messages: DataFrame) -> DataFrame:
    """Parse messages and keep those whose payload is a JSON object."""
    return parse_payloads(messages).filter(parsed_payload().is_object())


def prefilter_by_member(messages: DataFrame, name: str) -> DataFrame:
    """Filter, without parsing, to payloads that may have a member: those with its quoted name or a Unicode escape."""
    payload = col("payload")
    return messages.filter(payload.contains(f'"{name}"') | payload.contains("\\u"))


def get_latest_objects(messages: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` messages whose payload is a JSON object.

    Locating the tail of the topic reads only the ``seq`` column. The full topic is parsed only if
    the tail contains too few objects.
    """
    tail_start_seq = (
        get_latest_by_seq(messages.select("seq"), [], count * _TAIL_MARGIN)
        .agg(F.min("seq"))
        .first()[0]
    )
    candidates = parse_json_objects(messages.filter(col("seq") >= tail_start_seq))
    if candidates.count() < count:
        candidates = parse_json_objects(messages)
    return get_latest_by_seq(candidates, [], count)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that ``parse_json_objects`` drops, labeled ``empty``, ``not_json`` or ``not_object``."""
    reject_reason = (
        when(is_blank("payload"), "empty")
        .when(isnull("parsed"), "not_json")
        .otherwise("not_object")
    )
    return (
        parse_payloads(messages)
        .filter(~parsed_payload().is_object())
        .select("seq", "topic", reject_reason.alias("problem"), "payload")
    )


def replay(
    messages: DataFrame,
    partitions: Sequence[int],
    start_offset: int = 0,
    limit: int = 1000,
) -> DataFrame:
    """Replay the given partitions from an offset. ``limit`` truncates them all at roughly the same offset."""
    selected = messages.filter(
        col("partition_no").isin(*partitions) & (col("msg_offset") >= start_offset)
    )
    columns = ("partition_no", "msg_offset", "broker_ts", "msg_key", "payload")
    return selected.select(*columns).orderBy("msg_offset", "partition_no").limit(limit)


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each topic partition's offset range, missing offset count and message volume."""
    partition_stats = messages.groupBy("topic", "partition_no").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(fill_null(octet_length("payload"), 0)).alias("payload_bytes"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
    expected_count = col("last_offset") - col("first_offset") + 1
    return partition_stats.withColumn(
        "missing_offsets", expected_count - col("messages")
    )


def encode_messages(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Serialize rows with a ``seq`` into messages whose payload is the whole row as JSON, including nulls."""
    payload = to_json(struct(*df.columns), {**ISO_OPTIONS, "ignoreNullFields": "false"})
    return df.select(
        "seq", lit(key).cast("string").alias("msg_key"), payload.alias("payload")
    )
