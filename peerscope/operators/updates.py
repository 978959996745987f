"""Parse, filter, downsample and replay the update log, which has one path per row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    equal_null,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from peerscope.functions import paths
from peerscope.functions.binding import bind_columns
from peerscope.functions.text import UNKNOWN, fill_null
from peerscope.functions.times import (
    NS_PER_SECOND,
    US_PER_SECOND,
    Instant,
    epoch_ns,
    floor_div,
    from_epoch_ns,
)
from peerscope.operators import ordered
from peerscope.operators.ranking import newest
from peerscope.operators.subtrees import DELETE, UPDATE, surviving, with_next_delete

SERIES_KEYS = ("router", "path")
EVENT_ORDER = ("ts_ns", "seq")

# Path element names that identify each data type.
_DATA_TYPES = {
    "all": (),
    "config": ("config",),
    "state": ("state", "operational"),
    "operational": ("operational",),
}

# 2^14 registers give a standard error of 0.8 percent, in at most 16 KB per sketch.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class PathRequest:
    """A request for the subtrees at ``paths`` under a common ``prefix``, optionally limited to one ``router``.

    A key omitted from a path acts as a wildcard. ``data_type`` is all, config, state or operational.
    """

    paths: Sequence[str] = ("/",)
    prefix: str = ""
    router: str | None = None
    data_type: str = "all"

    def __post_init__(self) -> None:
        if self.data_type not in _DATA_TYPES:
            raise ValueError(
                f"data type must be one of {', '.join(_DATA_TYPES)}, not {self.data_type!r}"
            )

    def covers(self) -> Column:
        """Build this request's filter predicate for rows with a ``router`` and a canonical ``path``."""
        predicate = paths.in_subtrees(
            col("path"), [f"{self.prefix}/{path}" for path in self.paths]
        )
        if element_names := _DATA_TYPES[self.data_type]:
            predicate &= paths.has_element(col("path"), element_names)
        return (
            predicate
            if self.router is None
            else predicate & (col("router") == self.router)
        )


def _with_canonical_path(log: DataFrame) -> DataFrame:
    return bind_columns(log, path=paths.canonical(col("path")))


def get_timestamped_edits(log: DataFrame, *ops: str) -> DataFrame:
    """Return rows of the given ops that have a non-null timestamp and path, with the path canonicalized."""
    timestamped = log.filter(col("op").isin(*ops) & isnotnull("ts_ns"))
    return _with_canonical_path(timestamped).filter(isnotnull("path"))


def index_paths(log: DataFrame) -> DataFrame:
    """Return each non-null path's origin, depth, key count, leaf and three normalized formats."""

    def count_char(col_name: str, char: str) -> Column:
        return octet_length(col_name) - octet_length(replace(col_name, lit(char)))

    canonicalized = bind_columns(
        log.filter(isnotnull("path")), canonical=paths.canonical(col("path"))
    )
    return canonicalized.withColumn(
        "names_only", paths.strip_keys(col("canonical"))
    ).select(
        "seq",
        paths.origin(col("path")).alias("origin"),
        fill_null(count_char("names_only", "/") + 1, 0).alias("depth"),
        count_char("path", "[").alias("n_keys"),
        substring_index("names_only", "/", -1).alias("leaf"),
        "canonical",
        "names_only",
        concat(lit("/"), replace("canonical", lit("]["), lit(","))).alias(
            "comma_style"
        ),
    )


def tag_entities(log: DataFrame) -> DataFrame:
    """Tag each update and delete with its neighbor, falling back to its interface and then to ``unknown``."""
    path = col("path")
    with_entities = log.filter(col("op").isin(UPDATE, DELETE)).withColumns(
        {
            "neighbor": paths.extract_entity(path, paths.NEIGHBOR),
            "interface": paths.extract_entity(path, paths.INTERFACE),
        }
    )
    kind = (
        when(isnotnull("neighbor"), "neighbor")
        .when(isnotnull("interface"), "interface")
        .otherwise(UNKNOWN)
    )
    entity = fill_null(ifnull("neighbor", "interface"), UNKNOWN)
    return with_entities.select(
        "seq", "router", kind.alias("entity_kind"), entity.alias("entity")
    )


def select_subtrees(log: DataFrame, request: PathRequest) -> DataFrame:
    """Return the updates that match the request."""
    matched = _with_canonical_path(log.filter(col("op") == UPDATE)).filter(
        request.covers()
    )
    return matched.select("seq", "router", "ts_ns", "path", "val")


def history_range(
    log: DataFrame, start: Instant | None, end: Instant | None
) -> DataFrame:
    """Return the updates and deletes in ``[start, end)``, numbered per router in event-time order."""
    if start is None or end is None:
        raise ValueError("a history range needs both a start and an end")
    in_range = (col("ts_ns") >= epoch_ns(start)) & (col("ts_ns") < epoch_ns(end))
    events = log.filter(col("op").isin(UPDATE, DELETE) & in_range)
    numbered = ordered.scan(
        events, ["router"], EVENT_ORDER, event_no=ordered.row_number()
    )
    return _with_canonical_path(numbered).select(
        "router", "event_no", "seq", "ts_ns", "op", "path", "val"
    )


def get_state_as_of(log: DataFrame, instants: Sequence[Instant]) -> DataFrame:
    """Reconstruct the value of every path on every router as of each instant, applying deletes."""
    instants_ns = sorted({epoch_ns(instant) for instant in instants})
    if not instants_ns:
        raise ValueError("name at least one instant")
    edits = get_timestamped_edits(
        log.filter(col("ts_ns") <= instants_ns[-1]), UPDATE, DELETE
    )
    affected_instants = F.filter(
        lit(instants_ns), lambda instant: instant >= col("ts_ns")
    )
    edits = edits.withColumn("as_of_ns", explode(affected_instants))
    compacted = surviving(edits, ["as_of_ns", "router"], EVENT_ORDER, costly=True)
    as_of = from_epoch_ns(col("as_of_ns")).alias("as_of")
    return compacted.filter(col("op") == UPDATE).select(
        as_of, *SERIES_KEYS, "val", "ts_ns"
    )


def changes(log: DataFrame, heartbeat_seconds: int | None = 60) -> DataFrame:
    """Return each path's first update, its value changes and its first update in each heartbeat interval."""
    updates = get_timestamped_edits(log, UPDATE).select(
        "seq", *SERIES_KEYS, "ts_ns", "val"
    )
    hot_keys = ordered.detect_hot_keys(log, ["router"])
    lagged = ordered.scan(
        updates,
        SERIES_KEYS,
        EVENT_ORDER,
        hot_keys,
        before=ordered.lag(struct("ts_ns", "val")),
    )
    cause = when(isnull("before"), "first").when(
        ~equal_null("val", "before.val"), "change"
    )
    if heartbeat_seconds:
        bucket, prev_bucket = (
            floor_div(col(name), heartbeat_seconds * NS_PER_SECOND)
            for name in ("ts_ns", "before.ts_ns")
        )
        cause = cause.when(bucket != prev_bucket, "heartbeat")
    return lagged.select(*updates.columns, cause.alias("cause")).filter(
        isnotnull("cause")
    )


def with_interval_start(log: DataFrame, interval_seconds: int) -> DataFrame:
    """Add the start of its epoch-aligned interval to each timestamped update."""
    start = from_epoch_ns(col("ts_ns"), interval_seconds * US_PER_SECOND).alias(
        "interval_start"
    )
    return get_timestamped_edits(log, UPDATE).select(
        *SERIES_KEYS, start, "ts_ns", "val", "seq"
    )


def last_per_interval(updates: DataFrame) -> DataFrame:
    """Return the latest update per path and interval from the output of ``with_interval_start``."""
    return newest(updates, [*SERIES_KEYS, "interval_start"], EVENT_ORDER)


def sample(
    log: DataFrame, interval_seconds: int = 10, suppress_redundant: bool = True
) -> DataFrame:
    """Downsample to one value per path and interval, optionally dropping consecutive duplicate values."""
    samples = last_per_interval(with_interval_start(log, interval_seconds)).drop("seq")
    if not suppress_redundant:
        return samples
    hot_keys = ordered.detect_hot_keys(log, ["router"])
    lagged = ordered.scan(
        samples,
        SERIES_KEYS,
        ["interval_start"],
        hot_keys,
        before=ordered.lag(struct("val")),
    )
    return lagged.filter(isnull("before") | ~equal_null("val", "before.val")).drop(
        "before"
    )


def filter_subscribed_edits(log: DataFrame, leaves: Sequence[str]) -> DataFrame:
    """Keep all deletes and the updates whose path ends in one of ``leaves``, and canonicalize the paths."""
    is_subscribed = (col("op") == UPDATE) & paths.ends_with_any(col("path"), leaves)
    return _with_canonical_path(
        log.filter(is_subscribed | (col("op") == DELETE))
    ).filter(isnotnull("path"))


def track_changes(
    edits: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Detect changes in the output of ``filter_subscribed_edits`` in arrival order, starting from ``initial_state``.

    Returns the updates needed by ``extract_change_events``.
    """
    updates = edits.filter(col("op") == UPDATE).drop("op")
    deletes = edits.filter(col("op") == DELETE).select(*SERIES_KEYS, "seq", "ts_ns")
    if initial_state is not None:
        # Initial state rows have a null seq, so they sort before all new rows.
        updates = updates.unionByName(
            initial_state.select(*SERIES_KEYS, "val"), allowMissingColumns=True
        )
    hot_keys = ordered.detect_hot_keys(edits, ["router"])
    windowed = ordered.scan(
        with_next_delete(updates, deletes, ["router"], ["seq"], hot_keys),
        SERIES_KEYS,
        ["seq"],
        hot_keys,
        before=ordered.lag(struct("val", "deleted")),
        next_seq=ordered.lead("seq"),
    )
    is_last = isnull("next_seq")
    event = (
        when(isnull("seq"), None)
        .when(isnull("before") | (col("before.deleted.seq") < col("seq")), "initial")
        .when(~equal_null("val", "before.val"), "change")
    )
    ended_by = when(is_last | (col("deleted.seq") < col("next_seq")), col("deleted"))
    tracked_updates = windowed.select(
        *updates.columns, event.alias("event"), ended_by.alias("ended_by")
    )
    return tracked_updates.filter(isnotnull("event") | isnotnull("ended_by"))


def extract_change_events(tracked_updates: DataFrame) -> DataFrame:
    """Return the ``initial``, ``change`` and ``delete`` events. A path's last event gives its current state."""
    update_event = struct("seq", "ts_ns", "event", "val")
    delete_event = struct(
        "ended_by.seq",
        "ended_by.ts_ns",
        lit(DELETE).alias("event"),
        lit(None).cast("string").alias("val"),
    )
    events = tracked_updates.select(
        *SERIES_KEYS, inline(array(update_event, delete_event))
    ).dropna(subset=["seq", "event"])
    return events.select("seq", "path", "router", "ts_ns", "event", "val")


def estimate_series_cardinality(log: DataFrame) -> DataFrame:
    """Estimate the number of distinct (router, path) pairs per leaf name using HyperLogLog."""
    path = col("path")
    updates = bind_columns(
        log.filter(col("op") == UPDATE),
        leaf=paths.leaf(path),
        path=paths.canonical(path),
    )
    sketch = hll_sketch_agg(xxhash64(*SERIES_KEYS), _SKETCH_BITS)
    return (
        updates.filter(isnotnull("leaf"))
        .groupBy("leaf")
        .agg(
            count("*").alias("updates"),
            hll_sketch_estimate(sketch).alias("series_estimate"),
        )
    )
