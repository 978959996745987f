"""BGP session availability, drop detection and failure diagnostics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from peerscope.functions.states import ESTABLISHED, normalized_state
from peerscope.functions.text import fill_null
from peerscope.functions.times import US_PER_SECOND, floor_div
from peerscope.operators import ordered
from peerscope.operators.metrics import HOT_CPU_THRESHOLD
from peerscope.operators.polls import (
    POLL_ORDER,
    SESSION_KEYS,
    latest_states,
    clean_states,
)
from peerscope.operators.readings import extract_state_readings
from peerscope.operators.staging import spread, stage


def _is_drop() -> Column:
    return (col("state_before") == ESTABLISHED) & (col("state") != ESTABLISHED)


def compute_availability(polls: DataFrame) -> DataFrame:
    """Compute each session's state change count, drop count and fraction of time in ESTABLISHED.

    A state lasts until the next poll, regardless of the gap. The final state counts for one second.
    """
    transitions_df = ordered.scan(
        clean_states(polls),
        SESSION_KEYS,
        POLL_ORDER,
        state_before=ordered.lag("state"),
        until=ordered.lead("ts"),
    )
    duration_us = fill_null(unix_micros("until") - unix_micros("ts"), US_PER_SECOND)
    totals_df = transitions_df.groupBy(*SESSION_KEYS).agg(
        count("*").alias("polls"),
        count_if(col("state") != col("state_before")).alias("changes"),
        count_if(_is_drop()).alias("drops"),
        F.sum(when(col("state") == ESTABLISHED, duration_us).otherwise(0)).alias(
            "up_us"
        ),
        F.sum(duration_us).alias("total_us"),
    )
    return totals_df.withColumn("availability", col("up_us") / col("total_us"))


def find_drops(polls: DataFrame) -> DataFrame:
    """Return the polls where a session transitions out of ESTABLISHED."""
    transitions_df = ordered.scan(
        clean_states(polls), SESSION_KEYS, POLL_ORDER, state_before=ordered.lag("state")
    )
    return transitions_df.filter(_is_drop()).select("seq", *SESSION_KEYS, "ts", "state")


def with_device_load(
    events: DataFrame,
    metrics: DataFrame,
    lookback_minutes: int = 15,
    threshold: int = HOT_CPU_THRESHOLD,
) -> DataFrame:
    """Add the router's CPU load over each event's lookback window. Events require ``router``, ``ts`` and ``seq``.

    A range join would pair every event with every sample in its window. To avoid that, take the
    difference between the router's running totals at the two window boundaries.
    """
    events = stage(events)
    hot_keys = ordered.detect_hot_keys(
        events.select("router").union(metrics.select("device_id")), ["router"]
    )
    load_df = (
        metrics.dropna(subset=["device_id", "ts", "cpu_usage"])
        .groupBy(col("device_id").alias("router"), unix_micros("ts").alias("at_us"))
        .agg(
            count("*").alias("samples"),
            count_if(col("cpu_usage") >= threshold).alias("hot_samples"),
            F.sum("cpu_usage").alias("cpu"),
        )
    )
    boundaries_df = events.withColumn("sign", explode(lit([1, -1]))).withColumn(
        "at_us",
        unix_micros("ts")
        - when(col("sign") < 0, lookback_minutes * 60 * US_PER_SECOND).otherwise(0),
    )
    measures = ("samples", "hot_samples", "cpu")
    # Samples have a null seq, so they sort before window boundaries with the same timestamp.
    totals_df = ordered.scan(
        boundaries_df.unionByName(load_df, allowMissingColumns=True),
        ["router"],
        ["at_us", "seq"],
        hot_keys,
        **{name: ordered.running_sum(fill_null(name, 0)) for name in measures},
    )
    return (
        totals_df.filter(isnotnull("sign"))
        .groupBy(*events.columns)
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in measures))
        .withColumn("mean_cpu", try_divide("cpu", "samples"))
        .drop("cpu")
    )


def find_state_mismatches(polls: DataFrame, update_log: DataFrame) -> DataFrame:
    """Find polls whose state differs from the session's latest logged state at or before the poll time."""
    ts_ns = col("ts_ns")
    report = struct(
        normalized_state("state").alias("reported_state"), ts_ns.alias("reported_ts_ns")
    )
    reports_df = (
        extract_state_readings(spread(update_log))
        .filter(ts_ns.isNotNull())
        .select(
            *SESSION_KEYS,
            timestamp_micros(floor_div(ts_ns, 1000)).alias("ts"),
            pmod(ts_ns, lit(1000)).alias("nanos"),
            lit(False).alias("is_poll"),
            "seq",
            report.alias("report"),
        )
    )
    polled_states_df = clean_states(polls).withColumns(
        {"nanos": lit(0), "is_poll": lit(True)}
    )
    filled_df = ordered.scan(
        polled_states_df.unionByName(reports_df, allowMissingColumns=True),
        SESSION_KEYS,
        ["ts", "nanos", "is_poll", "seq"],
        ordered.detect_hot_keys(
            polls.select("router").union(update_log.select("router")), ["router"]
        ),
        report=ordered.forward_fill("report"),
    )
    return filled_df.filter(col("state") != col("report.reported_state")).select(
        "seq", *SESSION_KEYS, "ts", col("state").alias("polled_state"), "report.*"
    )


def triage_sessions(polls: DataFrame, probes: DataFrame) -> DataFrame:
    """Join the latest DNS, ping and admin status results to every session that is not currently established."""

    def get_latest_result(probe_type: str, result_column: str) -> Column:
        outcome = when(
            col("probe") == probe_type, struct("probed_at", "probe_id", result_column)
        )
        return F.max(outcome)[result_column].alias(result_column)

    probe_results_df = probes.groupBy(*SESSION_KEYS).agg(
        get_latest_result("dns", "resolves"),
        get_latest_result("ping", "rtt_ms"),
        get_latest_result("admin", "admin_status"),
    )
    down_sessions_df = latest_states(polls).filter(col("state") != ESTABLISHED)
    return down_sessions_df.join(probe_results_df, list(SESSION_KEYS), "left").select(
        *SESSION_KEYS,
        "state",
        "ts",
        col("state").isin("IDLE", "ACTIVE").alias("idle_or_active"),
        fill_null("resolves", False).alias("resolves"),
        "rtt_ms",
        isnotnull("rtt_ms").alias("reachable"),
        fill_null("admin_status", "UNKNOWN").alias("admin_status"),
    )
