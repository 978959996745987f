"""Tests for the error bounds and invariants of sketches, the classifier and generated rows."""

import math
import random
from collections import Counter

import pytest

from peerscope.operators import classifier, metrics
from peerscope.plans.catalog import QUERIES
from peerscope.sources.tables import read_table
from tests.brute_force.formats import group_by
from tests.brute_force.updates import exact_series_cardinality
from tests.helpers import (
    load_tables,
    create_isolated_session,
    collect_tuples,
    write_rows,
)
from tests.odd_tables import NEW_YEAR_US, SECOND_US

DAY_US = 86_400 * SECOND_US


@pytest.fixture(params=["fleet_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def test_approximate_baseline_rank_error_is_within_one_percent(spark, data_dir):
    valid_rows = (
        row
        for row in load_tables(data_dir)["device_metrics"]
        if _is_finite(row["latency_ms"])
    )
    rows_by_device = group_by(valid_rows, lambda row: row["device_id"])
    estimates = collect_tuples(QUERIES["latency_baseline_approx"](spark, data_dir))

    assert sorted(row[0] for row in estimates) == sorted(rows_by_device.keys() - {None})
    for device, sample_count, estimate in estimates:
        latencies = sorted(row["latency_ms"] for row in rows_by_device[device])
        assert sample_count == len(latencies)
        assert (
            latencies[max(1, math.floor(0.94 * sample_count)) - 1]
            <= estimate
            <= latencies[math.ceil(0.96 * sample_count) - 1]
        )


def test_series_cardinality_estimate_is_within_five_percent(spark, data_dir):
    exact = exact_series_cardinality(load_tables(data_dir))
    estimates = collect_tuples(QUERIES["series_cardinality_approx"](spark, data_dir))

    assert sorted(row[0] for row in estimates) == sorted(exact)
    for leaf, update_count, estimate in estimates:
        assert update_count == exact[leaf][0]
        assert abs(estimate - exact[leaf][1]) <= max(2, 0.05 * exact[leaf][1])


def test_classifier_scores_every_valid_holdout_sample(spark, data_dir):
    valid_rows = [
        tuple(row.values())
        for row in load_tables(data_dir)["device_metrics"]
        if all(_is_finite(row[name]) for name in ("ts", *classifier.MEASUREMENTS))
        and row["ts"] >= NEW_YEAR_US + DAY_US
    ]
    predictions = collect_tuples(QUERIES["bgp_state_classifier"](spark, data_dir))

    assert Counter(row[:-1] for row in predictions) == Counter(valid_rows)
    assert {row[-1] for row in predictions} <= {"up", "down", "flap"}
    assert len({(*row[3:7], row[-1]) for row in predictions}) == len(
        {row[3:7] for row in predictions}
    )


def _true_state(cpu_usage: int, packet_loss: int) -> str:
    return "down" if packet_loss >= 3 else "flap" if cpu_usage >= 70 else "up"


def _collect_predictions(spark, directory, label_fn) -> list[tuple]:
    rng, rows = random.Random(0), []
    for index in range(1200):
        is_holdout = index % 2
        row = {"cpu_usage": rng.randrange(100), "packet_loss": rng.randrange(5)}
        state = label_fn(_true_state(**row), is_holdout)
        rows.append(
            {
                **row,
                "ts": NEW_YEAR_US + is_holdout,
                "mem_usage": 5,
                "latency_ms": rng.random(),
                "bgp_state": state,
            }
        )
    write_rows(directory / "metrics.parquet", "device_metrics", rows)
    metrics_df = read_table(spark, str(directory / "metrics.parquet"), "device_metrics")
    predictions_df = classifier.predict_bgp_state(
        metrics_df, "2025-01-01T00:00:00.000001Z"
    )
    return collect_tuples(
        predictions_df.select("cpu_usage", "packet_loss", "predicted_state")
    )


def test_classifier_learns_rule_and_ignores_holdout_labels(spark, tmp_path):
    predictions = _collect_predictions(
        spark, tmp_path, lambda state, is_holdout: "flap" if is_holdout else state
    )
    assert (
        sum(_true_state(cpu, loss) == predicted for cpu, loss, predicted in predictions)
        >= 0.97 * 600
    )


def test_classifier_trained_on_single_label_predicts_that_label(spark, tmp_path):
    assert {
        row[-1] for row in _collect_predictions(spark, tmp_path, lambda *_: "down")
    } == {"down"}


def test_generated_rows_are_one_minute_apart_and_cover_value_ranges(spark, odd_dir):
    timestamps, devices, interfaces, cpu, memory, loss, latency, states = zip(
        *collect_tuples(QUERIES["fill_metrics_table"](spark, odd_dir))
    )

    assert sorted(timestamps) == [
        NEW_YEAR_US + 9 * DAY_US - minutes * 60 * SECOND_US
        for minutes in reversed(range(1000))
    ]
    assert set(devices) == {f"router-{number}" for number in range(1, 51)}
    assert len(set(interfaces)) == 4 and min(Counter(interfaces).values()) > 200
    assert set(loss) == set(range(5)) and set(states) == {"up", "down", "flap"}
    for values, range_size in ((cpu, 100), (memory, 100), (latency, 200)):
        assert (
            set(values) <= set(range(range_size))
            and len(set(values)) > 0.95 * range_size
        )
    assert len(set(zip(cpu, memory))) > 900


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    def generate_rows(seed: int, num_partitions: int) -> list[tuple]:
        isolated_spark = create_isolated_session(
            spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}
        )
        return sorted(
            collect_tuples(
                metrics.generate_samples(
                    isolated_spark, "2025-01-01T00:00:00Z", 50, seed
                )
            )
        )

    assert (
        generate_rows(1, num_partitions=1)
        == generate_rows(1, num_partitions=7)
        != generate_rows(2, num_partitions=7)
    )
