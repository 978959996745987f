"""Build full router snapshots from readings that each report a single neighbor or counter.

A neighbor with no new readings must appear in every later snapshot, so a plain window aggregate is
not enough. To avoid processing a router's entire history in one task, readings are deduplicated per
entity and interval, forward-filled until the entity's next reading, and then grouped by snapshot.

A *tick* is the end of an interval, in epoch microseconds. A reading's ``kind`` is ``state``, ``in``
or ``out``; a row of kind ``MARKER`` only indicates that its interval has a snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    ifnull,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    upper,
    when,
)

from peerscope.functions import paths, typed_values
from peerscope.functions.binding import bind_columns
from peerscope.functions.readings import (
    COUNTER_LEAVES,
    extract_counter_value,
    direction_of,
    extract_session_state,
)
from peerscope.functions.text import fill_null
from peerscope.functions.times import US_PER_SECOND, floor_div
from peerscope.operators import ordered
from peerscope.operators.ranking import newest
from peerscope.operators.staging import reshuffle_for_skew_join, stage, stage_partitions
from peerscope.operators.subtrees import DELETE, UPDATE, with_next_delete
from peerscope.operators.updates import EVENT_ORDER

SESSION_KEYS = ("router", "session_id")
ENTITY_KEYS = ("kind", "name")
MARKER, STATE = "", "state"

_BLOCK_TICKS, _LONG_SPAN_TICKS = 32, 8
_KINDS = (STATE, *COUNTER_LEAVES)

READINGS_SCHEMA = """
    router STRING, session_id BIGINT, at_us BIGINT, seq BIGINT, pos INT, kind STRING, name STRING, value STRING"""


@dataclass(frozen=True)
class Cadence:
    """The schedule on which snapshots are taken.

    By default, a snapshot is taken at the end of every epoch-aligned interval that received data.
    With ``timer``, intervals align to the session start and idle intervals also produce snapshots.
    """

    seconds: int
    timer: bool = False

    def __post_init__(self) -> None:
        if self.seconds <= 0:
            raise ValueError("the snapshot interval must be positive")

    @property
    def step_us(self) -> int:
        """The interval length in microseconds."""
        return self.seconds * US_PER_SECOND

    def tick_after(self, at_us: Column) -> Column:
        """Return the first tick strictly after ``at_us``. Timer mode requires a ``start_us`` column."""
        elapsed_us = at_us - col("start_us") if self.timer else at_us
        return at_us - pmod(elapsed_us, lit(self.step_us)) + self.step_us


def _with_reading(
    df: DataFrame,
    json_text: Column,
    plain_state: Column | None = None,
    plain_count: Column | None = None,
) -> DataFrame:
    """Add ``kind``, ``name`` and ``value`` to rows with ``leaf``, ``neighbor`` and ``interface`` columns.

    ``value`` is null for rows that are not readings.
    """
    leaf = col("leaf")
    has_neighbor = isnotnull("neighbor")
    kind = when(has_neighbor, STATE).when(isnotnull("interface"), direction_of(leaf))
    value = when(
        has_neighbor, extract_session_state(leaf, json_text, plain_state)
    ).when(
        isnotnull(kind),
        extract_counter_value(leaf, json_text, plain_count).cast("string"),
    )
    return bind_columns(
        df, kind=kind, name=ifnull("neighbor", "interface"), value=value
    )


def extract_session_readings(responses: DataFrame) -> DataFrame:
    """Extract readings plus one marker row per response, timestamped with the collector's receive time."""
    # Prepend a null entry to act as the marker row, so update positions start at 1.
    entries = concat(
        array(lit(None)), ifnull(when(col("kind") == UPDATE, col("updates")), array())
    )
    at_us = unix_micros("received_at").alias("at_us")
    entries_df = responses.select(
        *SESSION_KEYS,
        at_us,
        "seq",
        "prefix.elem",
        posexplode(entries).alias("pos", "entry"),
    )
    value = col("entry.val")
    elements = col("elements")
    entries_df = entries_df.select(
        *SESSION_KEYS,
        "at_us",
        "seq",
        "pos",
        when(col("pos") > 0, paths.concat_paths(col("elem"), col("entry.elem"))).alias(
            "elements"
        ),
        typed_values.json_text(value).alias("json"),
        typed_values.plain_string(value).alias("string"),
        typed_values.whole_number(value).alias("number"),
    )
    parsed_df = bind_columns(
        entries_df,
        leaf=paths.structured_leaf(elements),
        neighbor=paths.structured_entity(elements, paths.NEIGHBOR),
        interface=paths.structured_entity(elements, paths.INTERFACE),
    )
    readings_df = _with_reading(
        parsed_df, col("json"), col("string"), ifnull("string", "number")
    )
    return readings_df.filter((col("pos") == 0) | isnotnull("value")).select(
        *SESSION_KEYS,
        "at_us",
        "seq",
        "pos",
        fill_null("kind", MARKER).alias("kind"),
        "name",
        "value",
    )


def get_latest_per_tick(readings: DataFrame) -> DataFrame:
    """Keep the last reading received per session, entity and tick. Requires a ``tick_us`` column."""
    return newest(readings, [*SESSION_KEYS, "tick_us", *ENTITY_KEYS], ["seq", "pos"])


def build_snapshots_from_ticks(
    readings: DataFrame,
    cadence: Cadence,
    hot_keys: ordered.HotKeys,
    *session_columns: str,
) -> DataFrame:
    """Build each session's snapshots in ``(after_us, through_us]`` from ``get_latest_per_tick`` output.

    A snapshot takes the ``seq`` of its latest response. States are upper-cased by default; timer mode
    preserves their case and ignores output counters. ``session_columns`` are passed through.
    """
    keys = [*SESSION_KEYS, "after_us", *session_columns]
    due_df = readings.filter(col("tick_us") <= col("through_us"))
    if cadence.timer:
        tick_no, ticks = (
            floor_div(col(name), cadence.step_us) for name in ("tick_us", "through_us")
        )
        numbered_df = due_df.filter(col("kind") != "out").withColumns(
            {"tick_no": tick_no, "ticks": ticks}
        )
    else:
        numbered_df = _number_ticks(due_df, keys, hot_keys)
    spans_df = ordered.scan(
        numbered_df,
        [*keys, *ENTITY_KEYS],
        ["tick_no"],
        hot_keys,
        winner=ordered.running_max(struct("seq", "pos", "value")),
        until_no=ordered.lead("tick_no"),
    )
    snapshots_df = _assemble_snapshots(
        spans_df.drop("seq", "pos", "value").select("*", "winner.*"), keys, cadence
    )
    return snapshots_df.filter(unix_micros("snapshot_ts") > col("after_us")).drop(
        "after_us"
    )


def build_session_snapshots(responses: DataFrame, cadence: Cadence) -> DataFrame:
    """Build per-session snapshots from responses, ignoring deletes and device timestamps."""
    readings_df = stage(extract_session_readings(responses))
    bounds_df = readings_df.groupBy(*SESSION_KEYS).agg(
        F.min("at_us").alias("start_us"), F.max("at_us").alias("end_us")
    )
    bucketed_df = readings_df.join(
        reshuffle_for_skew_join(bounds_df), list(SESSION_KEYS)
    ).withColumns(
        {
            "tick_us": cadence.tick_after(col("at_us")),
            "after_us": col("start_us"),
            "through_us": cadence.tick_after(col("end_us")),
        }
    )
    return build_snapshots_from_ticks(
        get_latest_per_tick(bucketed_df),
        cadence,
        ordered.detect_hot_keys(readings_df, SESSION_KEYS),
    )


def _extract_readings_and_deletes(update_log: DataFrame) -> DataFrame:
    """Extract timestamped readings and deletes. Each delete is an entity of kind ``DELETE``, named by its path."""
    path = col("path")
    is_delete = col("op") == DELETE
    parsed_df = bind_columns(
        update_log.filter(col("op").isin(UPDATE, DELETE) & isnotnull("ts_ns")),
        leaf=paths.leaf(path),
        neighbor=paths.extract_entity(path, paths.NEIGHBOR),
        interface=paths.extract_entity(path, paths.INTERFACE),
    ).filter(isnotnull("leaf"))
    events_df = _with_reading(parsed_df, col("val")).filter(
        is_delete | isnotnull("value")
    )
    return events_df.select(
        "router",
        when(is_delete, DELETE).otherwise(col("kind")).alias("kind"),
        when(is_delete, path).otherwise(col("name")).alias("name"),
        *EVENT_ORDER,
        "value",
        "path",
    )


def rebuild_snapshots(update_log: DataFrame, seconds: int = 3) -> DataFrame:
    """Rebuild snapshots from the update log by device time, applying deletes. Sorted by router and time."""
    cadence = Cadence(seconds)
    events_df = _extract_readings_and_deletes(update_log).withColumn(
        "tick_us", cadence.tick_after(floor_div(col("ts_ns"), 1000))
    )
    latest_df = newest(events_df, ["router", "tick_us", *ENTITY_KEYS], EVENT_ORDER)
    latest_df = stage(latest_df.withColumn("path", paths.canonical(col("path"))))
    ticks_df, hot_keys = _stage_router_ticks(latest_df)
    unaffected_df, delete_candidates_df, deletes_df = _build_reading_spans(
        latest_df, ticks_df, hot_keys
    )

    hot_routers = ordered.detect_hot_keys(
        delete_candidates_df.select("router").union(deletes_df.select("router")),
        ["router"],
    )
    next_delete_df = with_next_delete(
        delete_candidates_df, deletes_df, ["router"], EVENT_ORDER, hot_routers
    )
    spans_df = unaffected_df.unionByName(
        next_delete_df.withColumn(
            "until_no", least("until_no", "deleted.tick_no")
        ).drop("deleted")
    )
    marker_spans_df = ticks_df.withColumn("until_no", col("tick_no") + 1)
    return _assemble_snapshots(
        spans_df.unionByName(marker_spans_df, allowMissingColumns=True),
        ["router"],
        cadence,
        in_order=True,
    )


def _stage_router_ticks(latest_events: DataFrame) -> tuple[DataFrame, ordered.HotKeys]:
    """Stage one numbered marker per tick and detect hot entity keys, treating a router's markers as one entity.

    A marker's ``delete_us`` is the router's first tick with a delete at or after the marker's own tick.
    """
    delete_tick = F.max(when(col("kind") == DELETE, col("tick_us")))
    markers_df = latest_events.groupBy("router", "tick_us").agg(
        F.max("seq").alias("seq"), delete_tick.alias("delete_us")
    )
    markers_df = stage(markers_df).withColumns(
        {"kind": lit(MARKER), "name": lit(None).cast("string")}
    )
    hot_keys = ordered.detect_hot_keys(
        latest_events.unionByName(markers_df, allowMissingColumns=True),
        ["router", *ENTITY_KEYS],
    )
    return (
        stage(
            _number_ticks(
                markers_df,
                ["router"],
                hot_keys,
                delete_us=ordered.backward_fill("delete_us"),
            )
        ),
        hot_keys,
    )


def _build_reading_spans(
    latest_events: DataFrame, ticks: DataFrame, hot_keys: ordered.HotKeys
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute each reading's validity span, from its ``tick_no`` to the entity's next reading at ``until_no``.

    Returns the spans that overlap no delete on their router, the spans that do, and the deletes.
    """
    tick_lookup_df = ticks.selectExpr(
        "router AS of_router", "tick_us AS of_tick", "tick_no", "ticks", "delete_us"
    )
    numbered_df = latest_events.join(
        tick_lookup_df, expr("router <=> of_router AND tick_us = of_tick")
    )
    next_tick = ordered.lead(struct("tick_no", "tick_us"))
    spans_df = ordered.scan(
        numbered_df, ["router", *ENTITY_KEYS], ["tick_no"], hot_keys, until=next_tick
    )
    overlaps_delete = ifnull(
        col("delete_us") < col("until.tick_us"), isnotnull("delete_us")
    )
    partition = (
        when(col("kind") == DELETE, DELETE)
        .when(overlaps_delete, "at_risk")
        .otherwise("settled")
        .alias("part")
    )
    until_no = col("until.tick_no").alias("until_no")
    spans_df = spans_df.select(
        "router",
        *ENTITY_KEYS,
        *EVENT_ORDER,
        "value",
        "path",
        "tick_no",
        "ticks",
        until_no,
        partition,
    )
    unaffected_df, delete_candidates_df, deletes_df = stage_partitions(
        spans_df, "part", ["settled", "at_risk", DELETE]
    )
    return (
        unaffected_df,
        delete_candidates_df,
        deletes_df.select("router", "path", *EVENT_ORDER, "tick_no"),
    )


def format_neighbors() -> Column:
    """Format a snapshot's neighbors as ``address=state;...``."""
    entries = transform(
        "bgp_neighbors",
        lambda entry: concat_ws("=", entry["neighbor_ip"], entry["state"]),
    )
    return array_join(entries, ";").alias("neighbors")


def format_interfaces() -> Column:
    """Format a snapshot's interfaces as ``name=in,out;...``, omitting ``out`` when it is null."""

    def format_entry(entry: Column) -> Column:
        return concat_ws(
            "=",
            entry["name"],
            concat_ws(",", entry["in_packets"], entry["out_packets"]),
        )

    return array_join(transform("interfaces", format_entry), ";").alias("interfaces")


def _number_ticks(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: ordered.HotKeys,
    **extra_scans: ordered.ScanFunction,
) -> DataFrame:
    """Number the ticks that have a marker, computing ``extra_scans`` in the same pass. Markers sort first within a tick."""
    is_marker = (col("kind") == MARKER).cast("int")
    counts = {
        "tick_no": ordered.running_sum(is_marker),
        "ticks": ordered.group_sum(is_marker),
    }
    return ordered.scan(
        df, keys, ["tick_us", *ENTITY_KEYS], hot_keys, **counts, **extra_scans
    )


def _collect_span_lists(
    spans: DataFrame, keys: Sequence[str], cadence: Cadence
) -> DataFrame:
    """Collect spans into one array per kind, grouping short spans by ``snapshot_no`` and long spans by ``block``.

    This shuffles a rarely updated entity once per block instead of once per tick, and limits each array
    to a few spans per entity regardless of update frequency.
    """
    spans = spans.withColumn("last_no", ifnull(col("until_no") - 1, "ticks")).filter(
        "last_no >= tick_no"
    )
    first_no = col("tick_no")
    last_no = col("last_no")
    kind = col("kind")
    bucket = col("place")
    is_long = (kind != MARKER) & (last_no - first_no >= _LONG_SPAN_TICKS)
    blocks = sequence(
        floor_div(first_no, _BLOCK_TICKS), floor_div(last_no, _BLOCK_TICKS)
    )
    exploded_df = spans.withColumn(
        "place", explode(when(is_long, blocks).otherwise(sequence(first_no, last_no)))
    )
    block = when(is_long, bucket).otherwise(floor_div(bucket, _BLOCK_TICKS))
    exploded_df = exploded_df.withColumns(
        {"block": block, "snapshot_no": when(~is_long, bucket)}
    )

    state = col("value") if cadence.timer else upper("value")
    neighbor = struct(col("name").alias("neighbor_ip"), state.alias("state"))
    counter = struct("name", col("value").cast("decimal(20,0)"))

    def collect_spans(target_kind: str) -> Column:
        span = struct(
            (neighbor if target_kind == STATE else counter).alias("entry"),
            first_no,
            last_no,
        )
        return sort_array(collect_list(when(kind == target_kind, span))).alias(
            target_kind
        )

    return exploded_df.groupBy(*ordered.sort_keys([*keys, "block", "snapshot_no"])).agg(
        F.max(
            when(kind == MARKER, col("tick_us") + (bucket - first_no) * cadence.step_us)
        ).alias("tick_us"),
        F.max(when(kind == MARKER, col("seq"))).alias("seq"),
        *map(collect_spans, _KINDS),
    )


def _assemble_snapshots(
    spans: DataFrame, keys: Sequence[str], cadence: Cadence, in_order: bool = False
) -> DataFrame:
    """Build snapshots from spans valid over ``[tick_no, until_no)``. Open-ended spans run through the last tick."""
    span_lists_df = _collect_span_lists(spans, keys, cadence)
    # Sorting blocks is much cheaper than sorting the snapshots they expand into.
    span_lists_df = (
        span_lists_df.repartitionByRange(*keys, "block") if in_order else span_lists_df
    )
    snapshot_no = col("snapshot_no")
    block_window = Window.partitionBy(*keys, "block").orderBy("snapshot_no")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    long_spans = first(when(snapshot_no.isNull(), struct(*_KINDS))).over(
        unbounded_window
    )

    def get_active_entries(kind: str) -> Column:
        active_long_spans = F.filter(
            f"lasting.{kind}",
            lambda span: snapshot_no.between(span["tick_no"], span["last_no"]),
        )
        return concat(coalesce(active_long_spans, array()), kind)["entry"]

    def build_interface(name: Column, octets_in: Column, octets_out: Column) -> Column:
        received = fill_null(octets_in, 0)
        sent = fill_null(octets_out, 0)
        return struct(
            name.alias("name"), received.alias("in_packets"), sent.alias("out_packets")
        )

    interfaces = map_zip_with(
        map_from_entries(get_active_entries("in")),
        map_from_entries(get_active_entries("out")),
        build_interface,
    )
    ticks_df = span_lists_df.withColumn("lasting", long_spans).filter(
        snapshot_no.isNotNull()
    )
    return ticks_df.select(
        *keys,
        timestamp_micros("tick_us").alias("snapshot_ts"),
        "seq",
        sort_array(map_values(interfaces)).alias("interfaces"),
        sort_array(get_active_entries(STATE)).alias("bgp_neighbors"),
    )
