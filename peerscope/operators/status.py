"""Encode and decode status topic events. Each reports one session state in structured or text format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    regexp_extract,
    struct,
    try_element_at,
    upper,
    when,
)

from peerscope.functions import json_values, paths, typed_values
from peerscope.functions.binding import bind_columns
from peerscope.functions.json_values import Json
from peerscope.functions.readings import STATE_LEAF
from peerscope.functions.states import CHARTED_STATES, state_code
from peerscope.functions.text import UNKNOWN, WHITE_SPACE, fill_null
from peerscope.functions.times import from_epoch_ns
from peerscope.operators.messages import (
    parsed_payload,
    encode_messages,
    parse_json_objects,
    prefilter_by_member,
)
from peerscope.operators.responses import update_entries
from peerscope.schemas import PATH_ELEMENTS

POINT_SCHEMA = "seq BIGINT, ts TIMESTAMP, neighbor STRING, state STRING, state_code INT"

# Wire formats for message keys and text events.
_KEY_FORMAT = "bgp-%d"
_LINE_FORMAT = "BGP_NEIGHBOR:%s STATE:%s"
_LINE_PATTERN = (
    f"BGP_NEIGHBOR:([^{WHITE_SPACE}]++)[{WHITE_SPACE}]++STATE:([^{WHITE_SPACE}]++)"
)

# Value types that cannot hold a state name and therefore produce no text event.
_NON_TEXT_TYPES = ("int", "uint", "bool", "double", "decimal", "leaflist")

_PUBLISHED_SCHEMA = f"pos INT, timestamp BIGINT, path STRUCT<elem: {PATH_ELEMENTS}>, value STRING, message STRING"


def _extract_state_updates(responses: DataFrame) -> DataFrame:
    updates_df = update_entries(responses).withColumnRenamed("ts_ns", "timestamp")
    return updates_df.filter(paths.structured_leaf(col("elements")) == STATE_LEAF)


def encode_events(responses: DataFrame) -> DataFrame:
    """Make a structured message of every update to a ``session-state`` leaf."""
    path = struct(col("elements").alias("elem")).alias("path")
    value = typed_values.as_tagged_json(col("val")).alias("value")
    events_df = _extract_state_updates(responses).select(
        "timestamp", path, value, "seq", "pos"
    )
    return encode_messages(events_df, format_string(_KEY_FORMAT, "timestamp"))


def encode_lines(responses: DataFrame) -> DataFrame:
    """Make a text message of every update to a ``session-state`` leaf that may name a state."""
    value = col("val")
    neighbor = fill_null(
        paths.structured_entity(col("elements"), paths.NEIGHBOR), UNKNOWN
    )
    line = format_string(
        _LINE_FORMAT, neighbor, fill_null(typed_values.field(value, "string"), "")
    )
    updates_df = _extract_state_updates(responses).filter(
        ~typed_values.kind_of(value).isin(*_NON_TEXT_TYPES)
    )
    events_df = updates_df.select("timestamp", line.alias("message"), "seq", "pos")
    return encode_messages(events_df, format_string(_KEY_FORMAT, "timestamp"))


def _parse_published_messages(messages: DataFrame) -> DataFrame:
    events_df = messages.select(
        "seq", "msg_key", from_json("payload", _PUBLISHED_SCHEMA).alias("event")
    )
    return events_df.select(
        "seq", "event.pos", "msg_key", col("event.timestamp").alias("ts_ns"), "event"
    )


def decode_published_events(messages: DataFrame) -> DataFrame:
    """Decode messages produced by ``encode_events``."""
    tagged_value = from_json("event.value", "Value MAP<STRING, STRING>")["Value"]
    columns = {
        "path": paths.to_canonical_path(col("event.path.elem")),
        "value_tag": get(map_keys(tagged_value), 0),
        "string_val": tagged_value["StringVal"],
    }
    return _parse_published_messages(messages).withColumns(columns).drop("event")


def decode_published_lines(messages: DataFrame) -> DataFrame:
    """Decode messages produced by ``encode_lines``."""
    return (
        _parse_published_messages(messages)
        .withColumn("message", col("event.message"))
        .drop("event")
    )


def decode_typed_events(messages: DataFrame) -> DataFrame:
    """Decode structured and text events to a fixed schema. Incompatible values become null."""
    return parse_json_objects(messages).select(
        "seq",
        parsed_payload()["timestamp"].integer().alias("ts_ns"),
        parsed_payload()["path"]["elem"].cast(PATH_ELEMENTS).alias("path"),
        parsed_payload()["value"].text().alias("value"),
        parsed_payload()["message"].text().alias("message"),
    )


def _with_string_member(messages: DataFrame, field_name: str) -> DataFrame:
    """Keep events where the given payload field is a string, and add that field as a column."""
    events_df = parse_json_objects(prefilter_by_member(messages, field_name))
    return bind_columns(
        events_df, **{field_name: parsed_payload()[field_name].string()}
    ).filter(isnotnull(field_name))


def _extract_state_points(
    events: DataFrame, state: Column, neighbor: Column, *extra_columns: Column
) -> DataFrame:
    """Keep events with a charted state. Missing timestamps default to 0; events with unparseable ones are dropped."""
    time_field = parsed_payload()["timestamp"]
    states_df = bind_columns(events, state=upper(state)).filter(
        col("state").isin(*CHARTED_STATES)
    )
    valid_df = bind_columns(
        states_df,
        ts_ns=when(time_field.is_present(), time_field.integer()).otherwise(0),
    ).filter(isnotnull("ts_ns"))
    return valid_df.select(
        "seq",
        from_epoch_ns(col("ts_ns")).alias("ts"),
        neighbor.alias("neighbor"),
        "state",
        state_code("state").alias("state_code"),
        *extra_columns,
    )


def event_states(messages: DataFrame) -> DataFrame:
    """Decode structured events into chart points, taking the address from the path's last ``neighbor`` element."""
    element_name, key = paths.NEIGHBOR

    def extract_address(element: Json) -> Column:
        return when(
            element["name"].cast("string") == element_name,
            fill_null(element["key"][key].text(), UNKNOWN),
        )

    events_df = _with_string_member(messages, "value")
    state = json_values.read(
        col("value"), lambda value: value["Value"]["StringVal"].string()
    )
    addresses = array_compact(parsed_payload()["path"]["elem"].map(extract_address))
    return _extract_state_points(
        events_df, state, fill_null(try_element_at(addresses, lit(-1)), UNKNOWN)
    )


def line_states(messages: DataFrame) -> DataFrame:
    """Parse text events into chart points. ``anchored`` flags messages that start with the exact wire format."""
    events_df = _with_string_member(messages, "message")
    address, raw_state = (
        regexp_extract("message", _LINE_PATTERN, group) for group in (1, 2)
    )
    is_anchored = col("message").startswith(
        format_string(_LINE_FORMAT, "address", "word")
    )
    parsed_df = bind_columns(events_df, address=address, word=raw_state)
    return _extract_state_points(
        parsed_df, col("word"), col("address"), is_anchored.alias("anchored")
    )
