"""Tests that splitting a hot group preserves running values and distributes its rows across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, ifnull, lit, spark_partition_id

from peerscope import session
from peerscope.operators import ordered
from peerscope.operators.ranking import get_latest_by_seq
from tests.brute_force.formats import group_by
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    create_isolated_session,
    collect_tuples,
)


def _generate_rows() -> list[tuple]:
    rng = random.Random(0)
    keys = ("hot", "hot", "hot", None, "", "cold")
    times = (None, 1, 1, 1, 2, 3)
    values = (None,) * 8 + (-2, 0, 5)
    return [
        (rng.choice(keys), rng.choice(times), seq, rng.choice(values))
        for seq in range(300)
    ] + [("one", 1, 0, 1)]


def _compute_expected_rows(rows: list[tuple]):
    for group in group_by(rows, lambda row: row[0]).values():
        group.sort(key=lambda row: (row[1] or 0, row[2]))
        values = [row[3] for row in group]
        for index, row in enumerate(group):
            prefix, suffix, group_values = (
                [value for value in frame if value is not None]
                for frame in (values[: index + 1], values[index:], values)
            )
            lag_and_lead = ([None, *values][index], [*values, None][index + 1])
            fill_values = ([None, *prefix][-1], [*suffix, None][0])
            max_values = (max(prefix, default=None), max(group_values, default=None))
            yield *row, index + 1, *lag_and_lead, *fill_values, *max_values, sum(
                prefix
            ), sum(group_values)


@pytest.mark.parametrize("hot_rows", [None, 8, 100, 10_000])
def test_running_values_match_reference_implementation(spark, hot_rows):
    isolated_spark = create_isolated_session(
        spark,
        {**LARGE_DATA_CONF, session.HOT_GROUP_ROWS_KEY: hot_rows} if hot_rows else {},
    )
    rows = _generate_rows()
    amount = ifnull("value", lit(0))
    result_df = ordered.scan(
        isolated_spark.createDataFrame(
            rows, "key string, time int, seq int, value int"
        ),
        ["key"],
        ["time", "seq"],
        place=ordered.row_number(),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        latest=ordered.forward_fill("value"),
        upcoming=ordered.backward_fill("value"),
        greatest_so_far=ordered.running_max("value"),
        greatest=ordered.group_max("value"),
        sum_so_far=ordered.running_sum(amount),
        total=ordered.group_sum(amount),
    )
    assert_rows_equal(result_df, _compute_expected_rows(rows))


def test_scan_by_finer_keys_can_reuse_source_hot_keys(spark):
    source_df = (
        create_isolated_session(spark, LARGE_DATA_CONF)
        .range(200)
        .selectExpr("id", "if(id < 150, 0, id) AS router")
    )
    hot_keys = ordered.detect_hot_keys(source_df, ["router"])
    df = source_df.withColumn("path", col("id") % 7)
    numbered_df = ordered.scan(
        df, ["router", "path"], ["id"], hot_keys, place=ordered.row_number()
    )
    assert len(hot_keys.hashes) == 1
    assert_rows_equal(
        numbered_df.select("id", "place"),
        ((n, n // 7 + 1 if n < 150 else 1) for n in range(200)),
    )


def test_hot_key_with_single_timestamp_is_split_across_partitions(spark):
    settings = {
        session.HOT_GROUP_ROWS_KEY: 4000,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    df = (
        create_isolated_session(spark, settings)
        .range(60_000)
        .withColumns({"key": lit("hot"), "time": lit(0)})
    )
    numbered_df = ordered.scan(df, ["key"], ["time", "id"], place=ordered.row_number())
    partition_stats = collect_tuples(
        numbered_df.groupBy(spark_partition_id()).agg(
            F.count("*"), bool_and(col("place") == col("id") + 1)
        )
    )

    assert all(is_correct for _, _, is_correct in partition_stats)
    assert sum(count for _, count, _ in partition_stats) == 60_000
    assert max(count for _, count, _ in partition_stats) < 10_000


def test_latest_rows_do_not_depend_on_window_group_limit_threshold(spark):
    def collect_latest_rows(threshold: int) -> list[tuple]:
        isolated_spark = create_isolated_session(
            spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
        )
        df = isolated_spark.range(40).select(
            (col("id") % 2).alias("key"), col("id").alias("seq")
        )
        return sorted(collect_tuples(get_latest_by_seq(df, ["key"], 3)))

    assert (
        collect_latest_rows(2)
        == collect_latest_rows(1000)
        == [(0, 34), (0, 36), (0, 38), (1, 35), (1, 37), (1, 39)]
    )
