"""Tests that task count scales with table size so that task size stays bounded."""

import pytest

from peerscope.plans import updates
from tests.helpers import create_isolated_session, write_rows
from tests.odd_tables import NEW_YEAR_NS

NUM_ROWS = 6000
# Without explicit task sizing, Spark would run each stage in a single task under these settings.
SINGLE_CORE_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.files.minPartitionNum": 1,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.peerscope.taskBytes": 16 << 10,
}


@pytest.fixture
def log_dir(spark, tmp_path) -> str:
    counter_update = {
        "op": "update",
        "path": "/interfaces/interface[name=Ethernet2]/state/counters/in-octets",
    }
    rows = [
        {
            **counter_update,
            "seq": seq,
            "router": f"r{seq % 50}",
            "ts_ns": NEW_YEAR_NS + seq * 10**9,
            "val": str(seq),
        }
        for seq in range(NUM_ROWS)
    ]
    write_rows(tmp_path / "path_updates.parquet", "path_updates", rows)
    return str(tmp_path)


def assert_balanced_tasks(df) -> None:
    """Assert that several tasks wrote the underlying table and each read task gets under half of the rows."""
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == NUM_ROWS
    assert (
        max(row["count"] for row in partition_counts) < NUM_ROWS / 2
        and len(df.inputFiles()) > 2
    )


def test_subscribe_path_list_bounds_task_size(spark, log_dir):
    assert_balanced_tasks(
        updates.subscribe_path_list(
            create_isolated_session(spark, SINGLE_CORE_CONF), log_dir
        )
    )


def test_rebuild_snapshots_bounds_task_size(spark, log_dir):
    assert_balanced_tasks(
        updates.rebuild_snapshots(
            create_isolated_session(spark, SINGLE_CORE_CONF), log_dir
        )
    )
