"""Tests for physical plan properties that affect performance on large tables."""

import pytest
from pyspark.sql.functions import col

from peerscope.functions import json_values
from peerscope.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name: str, mode: str = "formatted") -> str:
        QUERIES[name](spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("hot_samples_between", "GreaterThanOrEqual(ts,"),
        ("history_range", "LessThan(ts_ns,"),
        ("interface_counters", "StringContains(path,-octets)"),
        ("router_history", "EqualTo(router,hub)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in line
        for line in plan_of(name).splitlines()
        if line.startswith("PushedFilters")
    )


@pytest.mark.parametrize(
    "name", ["alert_episodes", "live_state_bands", "snapshot_health_sql"]
)
def test_payload_is_parsed_once(spark, capsys, plan_of, name):
    single_parse_df = spark.range(1).select(json_values.parse(col("id").cast("string")))
    single_parse_df.explain()
    assert (
        capsys.readouterr().out.count("parseJson")
        == plan_of(name, "simple").count("parseJson")
        > 0
    )


def test_limits_apply_before_the_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("latency_outliers")
    assert "row_number(), 50, Partial" in plan_of("last_counter_points")
