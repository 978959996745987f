"""Extract session states and interface counters from the update log, and derive throughput from the counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from peerscope.functions import paths
from peerscope.functions.binding import bind_columns
from peerscope.functions.readings import (
    COUNTER_LEAVES,
    extract_counter_value,
    direction_of,
    extract_session_state,
)
from peerscope.functions.times import NS_PER_SECOND, US_PER_SECOND, from_epoch_ns
from peerscope.operators import ordered
from peerscope.operators.ranking import get_latest_by_seq, newest, number_points
from peerscope.operators.subtrees import UPDATE


def _filter_updates_by_path(log: DataFrame, substring: str) -> DataFrame:
    return log.filter((col("op") == UPDATE) & col("path").contains(substring))


def extract_state_readings(log: DataFrame) -> DataFrame:
    """Return every update that contains a neighbor's session state, without normalizing ``state``."""
    path = col("path")
    neighbor_updates = bind_columns(
        _filter_updates_by_path(log, paths.NEIGHBOR[1]),
        leaf=paths.leaf(path),
        neighbor=paths.extract_entity(path, paths.NEIGHBOR),
    ).filter(isnotnull("neighbor"))
    readings = bind_columns(
        neighbor_updates, state=extract_session_state(col("leaf"), col("val"))
    ).filter(isnotnull("state"))
    return readings.select("seq", "router", "ts_ns", "neighbor", "state")


def extract_counter_readings(log: DataFrame, direction: str | None = None) -> DataFrame:
    """Return interface octet counter readings for ``direction``, or for both directions if it is None.

    Counters nested under a neighbor are excluded because they belong to the neighbor, not the interface.
    """
    leaves = (
        list(COUNTER_LEAVES.values())
        if direction is None
        else [COUNTER_LEAVES[direction]]
    )
    candidates = _filter_updates_by_path(
        log, "-octets" if direction is None else leaves[0]
    )
    path = col("path")
    interface = when(
        isnull(paths.extract_entity(path, paths.NEIGHBOR)),
        paths.extract_entity(path, paths.INTERFACE),
    )
    counter_updates = bind_columns(
        candidates, leaf=paths.leaf(path), interface=interface
    )
    counter_updates = counter_updates.filter(
        col("leaf").isin(leaves) & isnotnull("interface")
    )
    readings = bind_columns(
        counter_updates, octets=extract_counter_value(col("leaf"), col("val"))
    ).filter(isnotnull("octets"))
    return readings.select(
        "seq",
        "router",
        "ts_ns",
        "interface",
        direction_of(col("leaf")).alias("direction"),
        "octets",
    )


def last_counter_points(
    log: DataFrame, max_points: int = 50, direction: str = "in"
) -> DataFrame:
    """Return the latest readings for each interface, numbered in arrival order."""
    series_keys = ["router", "interface"]
    return number_points(
        get_latest_by_seq(
            extract_counter_readings(log, direction).drop("direction"),
            series_keys,
            max_points,
        ),
        series_keys,
    )


def compute_hourly_throughput(log: DataFrame) -> DataFrame:
    """Sum the deltas between consecutive counter readings by the UTC hour of the later reading.

    A negative delta is a counter reset: it is counted in ``resets``, but adds no octets or elapsed time.
    """
    series_keys = ["router", "interface", "direction"]
    readings = newest(
        extract_counter_readings(log).filter(isnotnull("ts_ns")),
        [*series_keys, "ts_ns"],
        ["seq"],
    ).drop("seq")
    previous_reading = ordered.lag(struct("ts_ns", "octets"))
    with_previous = ordered.scan(
        readings,
        series_keys,
        ["ts_ns"],
        ordered.detect_hot_keys(log, ["router"]),
        before=previous_reading,
    )
    delta = col("octets") - col("before.octets")
    elapsed_ns = col("ts_ns") - col("before.ts_ns")
    hourly_totals = (
        with_previous.filter(isnotnull("before"))
        .groupBy(
            *series_keys,
            from_epoch_ns(col("ts_ns"), 3600 * US_PER_SECOND).alias("hour_start")
        )
        .agg(
            count_if(delta < 0).alias("resets"),
            F.sum(greatest(delta, lit(0)).cast("decimal(38,0)")).alias("octets"),
            F.sum(when(delta >= 0, elapsed_ns).otherwise(0)).alias("elapsed_ns"),
        )
    )
    scaled_bits = col("octets").cast("double") * (8.0 * NS_PER_SECOND)
    return hourly_totals.withColumn(
        "bits_per_second", try_divide(scaled_bits, "elapsed_ns")
    )
