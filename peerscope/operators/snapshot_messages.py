"""Parse messages from the snapshot topic. Each message contains all of a router's interfaces and neighbors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    ifnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    timestamp_millis,
    unix_micros,
)

from peerscope.functions.binding import bind_columns, let
from peerscope.functions.json_values import Json, printed
from peerscope.functions.states import CHARTED_STATES, state_code
from peerscope.functions.text import UNKNOWN, null_if_empty, fill_null
from peerscope.functions.times import EpochUnit, floor_div, parse_message_time
from peerscope.operators import ordered
from peerscope.operators.messages import (
    parsed_payload,
    parse_json_objects,
    get_latest_objects,
)
from peerscope.operators.snapshot_entries import NEIGHBOR_RECORD, read_neighbors

ARCHIVE_SCHEMA = """
    seq BIGINT, ts STRING, router STRING,
    interfaces ARRAY<STRUCT<name: STRING, in_packets: BIGINT>>,
    bgp_neighbors ARRAY<STRUCT<neighbor_ip: STRING, state: STRING>>"""

LIST_FIELDS = ("bgp_neighbors", "interfaces")
NOT_AVAILABLE = "N/A"


def time_member() -> Json:
    """Return a parsed snapshot's ``ts`` field, falling back to ``timestamp``."""
    return parsed_payload().first_present("ts", "timestamp")


def snapshot_time(unit: EpochUnit = "auto") -> Column:
    """Return a parsed snapshot's event time, or null if it is missing or invalid."""
    time_field = time_member()
    return let(
        time_field.text(),
        lambda text: parse_message_time(text, ~time_field.is_string(), unit),
    )


def _router_name() -> Column:
    return coalesce(
        *(
            null_if_empty(parsed_payload()[name].string())
            for name in ("router", "router_name")
        ),
        lit(UNKNOWN),
    )


def decode_snapshots(
    messages: DataFrame, counters: tuple[str, ...] = ("in_packets", "out_packets")
) -> DataFrame:
    """Decode snapshots to a fixed schema without alias resolution or cleaning. Incompatible values become null."""

    def decode_interface(entry: Json) -> Column:
        return struct(
            entry["name"].text().alias("name"),
            *(entry[name].integer().alias(name) for name in counters),
        )

    def decode_neighbor(entry: Json) -> Column:
        return struct(
            *(entry[name].text().alias(name) for name in ("neighbor_ip", "state"))
        )

    return parse_json_objects(messages).select(
        "seq",
        time_member().text().alias("ts"),
        parsed_payload()["router"].text().alias("router"),
        parsed_payload()["interfaces"].map(decode_interface).alias("interfaces"),
        parsed_payload()["bgp_neighbors"].map(decode_neighbor).alias("bgp_neighbors"),
    )


def normalize_snapshots(
    messages: DataFrame, epoch_unit: EpochUnit = "auto"
) -> DataFrame:
    """Normalize snapshots from all producers to a router, a UTC timestamp and two arrays of JSON entries."""
    list_columns = (
        ifnull(
            parsed_payload()[name].map(lambda entry: printed(entry.root)), array()
        ).alias(name)
        for name in LIST_FIELDS
    )
    return bind_columns(
        parse_json_objects(messages), stated=snapshot_time(epoch_unit)
    ).select(
        "seq",
        _router_name().alias("router"),
        ifnull("stated", "broker_ts").alias("ts"),
        isnull("stated").alias("time_defaulted"),
        *list_columns,
    )


def to_stored_snapshots(
    messages: DataFrame, null_for_bad_time: bool = False
) -> DataFrame:
    """Convert messages to stored snapshot rows, with millisecond-precision timestamps and both lists as raw text."""
    ts = timestamp_millis(floor_div(unix_micros("stated"), 1000))
    return bind_columns(parse_json_objects(messages), stated=snapshot_time()).select(
        "seq",
        fill_null(parsed_payload()["router"].text(), "").alias("router"),
        (ts if null_for_bad_time else ifnull(ts, "broker_ts")).alias("ts"),
        *(
            fill_null(parsed_payload()[name].text(), "").alias(name)
            for name in LIST_FIELDS
        ),
    )


def build_state_bands(messages: DataFrame) -> DataFrame:
    """Collapse each session's charted states into contiguous bands. The final band ends one second after its last sample."""
    snapshots_df = bind_columns(
        parse_json_objects(messages),
        router=_router_name(),
        ts=ifnull(snapshot_time(), "broker_ts"),
    )
    records = posexplode(
        parsed_payload()["bgp_neighbors"].cast(f"ARRAY<{NEIGHBOR_RECORD}>")
    ).alias("pos", "record")
    states_df = read_neighbors(
        snapshots_df.select("router", "ts", "seq", records)
    ).filter(col("state").isin(*CHARTED_STATES))
    hot_keys = ordered.detect_hot_keys(
        messages,
        ["router"],
        lambda df: parse_json_objects(df).withColumn("router", _router_name()),
    )
    return ordered.collapse_runs(
        states_df, ["router", "neighbor"], ["ts", "seq", "pos"], "state", hot_keys
    ).select(
        "router",
        "neighbor",
        col("run_no").alias("band_no"),
        "state",
        state_code("state").alias("state_code"),
        col("ts").alias("start_ts"),
        ifnull("next_time", col("last_time") + expr("INTERVAL 1 SECOND")).alias(
            "end_ts"
        ),
        col("rows").alias("samples"),
    )


def _get_recent_entries(messages: DataFrame, field_name: str, limit: int) -> DataFrame:
    snapshots_df = get_latest_objects(messages, limit).select(
        "seq",
        fill_null(parsed_payload()["router"].text(), NOT_AVAILABLE).alias("router"),
        fill_null(time_member().text(), NOT_AVAILABLE).alias("ts_text"),
        parsed_payload()[field_name].entries().alias("entries"),
    )
    entries_df = snapshots_df.select(
        "seq", "router", "ts_text", posexplode_outer("entries").alias("index", "entry")
    )
    return entries_df.filter(Json.of_entry(col("entry")).is_object())


def get_recent_neighbors(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return neighbor entries from the most recently received snapshots, with placeholders for missing fields."""
    entry = Json.of_entry(col("entry"))
    return _get_recent_entries(messages, "bgp_neighbors", limit).select(
        "seq",
        (col("index") + 1).alias("pos"),
        "router",
        "ts_text",
        fill_null(entry["neighbor_ip"].text(), NOT_AVAILABLE).alias("neighbor"),
        fill_null(entry["state"].text(), "UNKNOWN").alias("state"),
    )


def get_recent_counters(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return input counters from the most recently received snapshots. Unparseable counters default to 0."""
    entry = Json.of_entry(col("entry"))
    return _get_recent_entries(messages, "interfaces", limit).select(
        "router",
        fill_null(entry["name"].text(), NOT_AVAILABLE).alias("interface"),
        fill_null(entry["in_packets"].integer(), 0).alias("in_packets"),
    )
