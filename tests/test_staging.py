from urllib.parse import urlparse

import pyarrow.parquet as pq

from peerscope.operators.staging import stage, stage_partitions, temporary_stages


def test_wide_rows_are_staged_in_bounded_row_groups(spark):
    one_mib_expr = "unhex(array_join(transform(sequence(1, 16384), n -> sha2(concat(id, ' ', n), 512)), ''))"
    with temporary_stages():
        (file,) = stage(
            spark.range(0, 48, 1, 1).selectExpr(f"{one_mib_expr} AS noise")
        ).inputFiles()
        footer = pq.read_metadata(urlparse(file).path)
    row_counts = [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
    assert sum(row_counts) == 48 and max(row_counts) <= 33


def test_repetitive_rows_are_staged_in_bounded_row_groups(spark):
    with temporary_stages():
        (file,) = stage(
            spark.range(0, 600_000, 1, 1).selectExpr("'same' AS path")
        ).inputFiles()
        footer = pq.read_metadata(urlparse(file).path)
    assert [footer.row_group(i).num_rows for i in range(footer.num_row_groups)] == [
        250_000,
        250_000,
        100_000,
    ]


def test_staged_partitions_are_read_with_partition_pruning(spark, capsys):
    df = spark.range(5).selectExpr("id", "if(id < 2, 'low', 'high') AS part")
    with temporary_stages():
        partitions = stage_partitions(df, "part", ["low", "high", "absent"])
        assert [sorted(partition.collect()) for partition in partitions] == [
            [(0,), (1,)],
            [(2,), (3,), (4,)],
            [],
        ]
        partitions[0].explain()
    assert (
        "= low)"
        in capsys.readouterr().out.partition("PartitionFilters: ")[2].partition("]")[0]
    )
