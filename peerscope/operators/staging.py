"""Helpers for staging intermediate tables in shared storage, caching and repartitioning."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from peerscope import storage
from peerscope.session import overridden

_MEGABYTE = 1 << 20
_MIN_BYTES_PER_TASK = 96 << 10
_ROW_ID_COLUMNS = ("seq", "file_id")
# Writers and readers buffer a row group in memory, and by default Parquet first checks its size after
# 100 rows. A single row can be several megabytes, so start checking from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 * _MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    # A row group is read by a single task and could otherwise hold millions of highly compressible rows.
    "parquet.block.row.count.limit": 250_000,
}

_staged_folders: ContextVar[list[storage.ManagedDirectory] | None] = ContextVar(
    "staged", default=None
)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the stored size in bytes of the DataFrame's largest source, or a very large value if any size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    The result survives executor loss, can be reused without recomputation, and has size statistics
    that Spark can use to choose a join strategy.
    """
    return _stage(rows, _staged_folders.get())


def _stage(
    rows: DataFrame, staged_dirs: list[storage.ManagedDirectory] | None
) -> DataFrame:
    spark = rows.sparkSession
    scratch_dir = storage.reserve_scratch_dir(spark, "stage")
    if staged_dirs is not None:
        staged_dirs.append(scratch_dir)
    rows.write.options(**_PARQUET_OPTIONS).parquet(scratch_dir.path)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


def stage_partitions(
    rows: DataFrame, partition_column: str, values: Sequence[str]
) -> list[DataFrame]:
    """Stage rows in one partitioned write and return a DataFrame per value, each reading only its own partition."""
    spark = rows.sparkSession
    scratch_dir = storage.reserve_scratch_dir(spark, "stage")
    if (staged_dirs := _staged_folders.get()) is not None:
        staged_dirs.append(scratch_dir)
    rows.write.options(**_PARQUET_OPTIONS).partitionBy(partition_column).parquet(
        scratch_dir.path
    )
    staged_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    return [
        staged_df.filter(staged_df[partition_column] == value).drop(partition_column)
        for value in values
    ]


def reshuffle_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a DataFrame with skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate
    on the join key does not. The shuffle statistics also tell Spark whether it can broadcast the aggregate.
    """
    return aggregate.hint("rebalance")


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged within this context on exit.

    Yields a variant of ``stage`` for results that must outlive the context.
    """
    staged_dirs: list[storage.ManagedDirectory] = []
    outer_dirs = _staged_folders.get()
    token = _staged_folders.set(staged_dirs)
    try:
        yield lambda df: _stage(df, outer_dirs)
    finally:
        _staged_folders.reset(token)
        for scratch_dir in staged_dirs:
            scratch_dir.remove()


def temporary_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for writing to multiple sinks and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(rows: DataFrame, megabytes_per_core: int = 4) -> DataFrame:
    """Repartition a small input across the available cores before expensive parsing.

    Compressed text expands considerably, but Spark reads a file of a few megabytes in a single task.
    Inputs above ``megabytes_per_core`` already have enough splits and are not shuffled.
    """
    if rows.isStreaming:
        return rows
    input_bytes = estimate_input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or input_bytes >= num_cores * megabytes_per_core * _MEGABYTE:
        return rows
    # Without a partition key, Spark sorts the rows first to make round-robin partitioning deterministic.
    return rows.repartition(
        num_partitions, *(name for name in _ROW_ID_COLUMNS if name in rows.columns)
    )
