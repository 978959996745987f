"""Alerts for router snapshots that have a neighbor down or no input traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    ifnull,
    isnotnull,
    isnull,
    when,
)

from peerscope.functions.binding import bind_columns
from peerscope.functions.health import register_health_functions
from peerscope.functions.json_depth import restore_deep_json
from peerscope.functions.times import format_iso_seconds
from peerscope.operators import ordered
from peerscope.operators.messages import parsed_payload, parse_json_objects
from peerscope.operators.ranking import newest
from peerscope.operators.snapshot_messages import snapshot_time, time_member

ALERT_SCHEMA = """
    seq BIGINT, alert_ts STRING, router STRING, session_id BIGINT, reason STRING,
    down_neighbors INT, total_in_packets DECIMAL(38,0), detail STRING"""


def _call_health_function(function_name: str, *field_names: str) -> Column:
    return call_function(
        function_name, *(parsed_payload()[name].variant() for name in field_names)
    )


def _detail() -> Column:
    fields = (
        parsed_payload()[name].variant()
        for name in ("router", "interfaces", "bgp_neighbors")
    )
    return restore_deep_json(
        call_function("make_detail", time_member().variant(), *fields)
    ).alias("detail")


def _evaluate_snapshots(messages: DataFrame) -> DataFrame:
    """Parse snapshots and add ``down_neighbors``, ``total_in_packets`` and the alert ``reason`` (null if healthy)."""
    register_health_functions(messages.sparkSession)
    with_metrics = bind_columns(
        parse_json_objects(messages),
        down_neighbors=_call_health_function("down_neighbors", "bgp_neighbors"),
        total_in_packets=_call_health_function("total_in_packets", "interfaces"),
    )
    reason = when(col("down_neighbors") > 0, "neighbor_down")
    reason = reason.when(col("total_in_packets") == 0, "zero_in_packets")
    return with_metrics.withColumn("reason", reason)


def snapshot_health(messages: DataFrame) -> DataFrame:
    """Compute each snapshot's total input packets, neighbor-down flag and detail using the SQL health functions."""
    register_health_functions(messages.sparkSession)
    snapshots = parse_json_objects(messages).select(
        "seq",
        parsed_payload()["router"].text().alias("router_name"),
        time_member().variant().alias("ts"),
        *(
            parsed_payload()[name].variant().alias(name)
            for name in ("router", "interfaces", "bgp_neighbors")
        ),
    )
    health = snapshots.selectExpr(
        "seq",
        "router_name",
        "total_in_packets(interfaces) AS total_in_packets",
        "neighbor_down(bgp_neighbors) AS neighbor_down",
        "make_detail(ts, router, interfaces, bgp_neighbors) AS detail",
    )
    return health.withColumnRenamed("router_name", "router").withColumn(
        "detail", restore_deep_json(col("detail"))
    )


def bgp_alerts(messages: DataFrame, with_revisions: bool = False) -> DataFrame:
    """Emit one alert per unhealthy snapshot. A down neighbor takes precedence as the reason.

    If ``with_revisions`` is set, each alert includes its snapshot's ``revision``, and a corrected snapshot
    that is healthy emits an alert flagged as ``withdrawn``.
    """
    should_emit = isnotnull("reason")
    extra_columns = []
    if with_revisions:
        should_emit |= parsed_payload()["corrected"].cast("boolean")
        extra_columns = [
            parsed_payload()["revision"].integer().alias("revision"),
            isnull("reason").alias("withdrawn"),
        ]
    return (
        _evaluate_snapshots(messages)
        .filter(should_emit)
        .select(
            "seq",
            ifnull(time_member().text(), format_iso_seconds("broker_ts")).alias(
                "alert_ts"
            ),
            parsed_payload()["router"].text().alias("router"),
            parsed_payload()["session_id"].integer().alias("session_id"),
            "reason",
            "down_neighbors",
            "total_in_packets",
            _detail(),
            *extra_columns,
        )
    )


def decode_alerts(messages: DataFrame, schema: str = ALERT_SCHEMA) -> DataFrame:
    """Parse published alerts from their JSON payloads."""
    return messages.select(from_json("payload", schema).alias("alert")).select(
        "alert.*"
    )


def get_active_alerts(messages: DataFrame) -> DataFrame:
    """Return the latest alert revision per router, session and timestamp, unless it is withdrawn."""
    revisions = decode_alerts(
        messages, f"{ALERT_SCHEMA}, revision BIGINT, withdrawn BOOLEAN"
    )
    latest = newest(revisions, ["router", "session_id", "alert_ts"], ["revision"])
    return latest.filter(~col("withdrawn")).drop("revision", "withdrawn")


def _parse_health_history(messages: DataFrame) -> DataFrame:
    history = _evaluate_snapshots(messages).select(
        parsed_payload()["router"].string().alias("router"),
        ifnull(snapshot_time(), "broker_ts").alias("ts"),
        "seq",
        "reason",
    )
    return history.filter(col("router") != "")


def _extract_routers(messages: DataFrame) -> DataFrame:
    return parse_json_objects(messages).select(
        parsed_payload()["router"].string().alias("router")
    )


def build_alert_episodes(messages: DataFrame) -> DataFrame:
    """Group each router's consecutive alerts with the same reason into episodes. A healthy snapshot ends an episode."""
    hot_keys = ordered.detect_hot_keys(messages, ["router"], _extract_routers)
    runs = ordered.collapse_runs(
        _parse_health_history(messages), ["router"], ["ts", "seq"], "reason", hot_keys
    )
    return runs.filter(isnotnull("reason")).select(
        col("seq").alias("first_seq"),
        "router",
        "reason",
        col("ts").alias("start_ts"),
        col("last_time").alias("last_ts"),
        col("next_time").alias("ended_ts"),
        col("rows").alias("alerts"),
    )
