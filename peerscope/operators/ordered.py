"""Skew-tolerant window functions over ordered groups of any size.

A window function sorts a whole group in one task, which fails when one router or session holds a
large share of a table. ``scan`` gives the same results, but splits such groups into slices:

1. Sample the rows to detect hot keys.
2. Range-partition their rows by the order columns, which also splits bursts that share a timestamp.
3. Aggregate each slice to one row, then run a window over these partial aggregates to compute each
   slice's carry-over from the other slices of its group.
4. Run the window per slice and merge in the carry-over.

All other groups are left unsplit and shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    named_struct,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from peerscope.operators.staging import stage
from peerscope.session import HOT_GROUP_ROWS_KEY, get_int_setting

# By default a group is hot if it exceeds one task's share of the rows, clamped to these limits.
_MIN_HOT_THRESHOLD_ROWS = 20_000
_MAX_HOT_THRESHOLD_ROWS = 8_000_000
_SAMPLES_PER_HOT_GROUP = 64
_SLICES_PER_HOT_GROUP = 8

# Cap the number of hot groups and tasks. Beyond these limits slices get larger,
# and an unsplit group holds at most 1/10,000 of the rows.
_MAX_HOT_GROUPS = 10_000
_MAX_SLICES = 50_000

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def sort_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash of the keys to speed up sort-based grouping.

    Spark's sort compares only the first eight bytes cheaply, and router names and paths have common prefixes.
    """
    return [xxhash64(*keys), *keys]


@dataclass(frozen=True)
class _Windows:
    whole: WindowSpec
    forward: WindowSpec
    backward: WindowSpec

    @classmethod
    def over(cls, keys: Sequence[str], order: Sequence[str]) -> "_Windows":
        window = Window.partitionBy(*sort_keys(keys))
        return cls(window, window.orderBy(*order), window.orderBy(*map(desc, order)))


@dataclass(frozen=True)
class ScanFunction:
    """A window function for ``scan``. Create one with the factory functions below.

    ``within`` evaluates it inside a slice, ``summary`` aggregates a slice given its rows' sort key,
    ``across`` combines the partial aggregates of the other slices, and ``merge`` combines both results.
    """

    within: Callable[[_Windows], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, _Windows], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    finish: Callable[[Column], Column] = lambda value: value


def lag(value: Column | str) -> ScanFunction:
    """Return the previous row's value, or null for the first row of a group."""
    wrapped = named_struct(lit("value"), value)
    return ScanFunction(
        within=lambda windows: F.lag(wrapped).over(windows.forward),
        summary=lambda sort_key: max_by(wrapped, sort_key),
        across=lambda slice_last, windows: F.lag(slice_last).over(windows.forward),
        finish=lambda wrapper: wrapper["value"],
    )


def lead(value: Column | str) -> ScanFunction:
    """Return the next row's value, or null for the last row of a group."""
    wrapped = named_struct(lit("value"), value)
    return ScanFunction(
        within=lambda windows: F.lead(wrapped).over(windows.forward),
        summary=lambda sort_key: min_by(wrapped, sort_key),
        across=lambda slice_first, windows: F.lead(slice_first).over(windows.forward),
        finish=lambda wrapper: wrapper["value"],
    )


def forward_fill(value: Column | str) -> ScanFunction:
    """Return the last non-null value at or before the current row."""
    return ScanFunction(
        within=lambda windows: last(value, True).over(
            windows.forward.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        ),
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        across=lambda slice_last, windows: last(slice_last, True).over(
            windows.forward.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
    )


def backward_fill(value: Column | str) -> ScanFunction:
    """Return the first non-null value at or after the current row."""
    return ScanFunction(
        within=lambda windows: last(value, True).over(
            windows.backward.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        ),
        summary=lambda sort_key: min_by(value, when(isnotnull(value), sort_key)),
        across=lambda slice_first, windows: last(slice_first, True).over(
            windows.backward.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
    )


def running_max(value: Column | str) -> ScanFunction:
    """Return the maximum value up to and including the current row."""
    return ScanFunction(
        within=lambda windows: F.max(value).over(
            windows.forward.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        ),
        summary=lambda _: F.max(value),
        across=lambda slice_max, windows: F.max(slice_max).over(
            windows.forward.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
        merge=greatest,
    )


def running_sum(value: Column | str) -> ScanFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return ScanFunction(
        within=lambda windows: F.sum(value).over(
            windows.forward.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        ),
        summary=lambda _: F.sum(value),
        across=lambda slice_sum, windows: F.sum(slice_sum).over(
            windows.forward.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
        merge=_combine_sums,
    )


def group_sum(value: Column | str) -> ScanFunction:
    """Return the sum of a non-null column over the whole group."""
    return ScanFunction(
        within=lambda windows: F.sum(value).over(windows.whole),
        summary=lambda _: F.sum(value),
        across=lambda slice_sum, windows: F.sum(slice_sum).over(windows.whole)
        - slice_sum,
        merge=_combine_sums,
    )


def group_max(value: Column | str) -> ScanFunction:
    """Return the maximum value over the whole group."""
    return ScanFunction(
        within=lambda windows: F.max(value).over(windows.whole),
        summary=lambda _: F.max(value),
        across=lambda slice_max, windows: F.max(slice_max).over(windows.whole),
        merge=greatest,
    )


def row_number() -> ScanFunction:
    """Return the 1-based row number within the group, as BIGINT."""
    return running_sum(lit(1))


def _combine_sums(within: Column, across: Column) -> Column:
    return within + ifnull(across, lit(0))


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys in ``columns``, and the total number of slices to split their rows into."""

    columns: Sequence[str]
    hashes: Sequence[int]
    slices: int

    def __bool__(self) -> bool:
        return bool(self.hashes)


def detect_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    min_rows: int = _MIN_HOT_THRESHOLD_ROWS,
) -> HotKeys:
    """Detect hot keys in ``columns`` from a sample of ``df``, applying ``transform`` to the sample first.

    This only affects load balancing. A scan returns the same result whichever groups are split.
    """
    spark = df.sparkSession
    configured_threshold = get_int_setting(spark, HOT_GROUP_ROWS_KEY)
    min_threshold, max_threshold = (
        (configured_threshold, configured_threshold)
        if configured_threshold
        else (min_rows, _MAX_HOT_THRESHOLD_ROWS)
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / min_threshold)
    sample = transform(df.sample(fraction, seed=0)).select(
        xxhash64(*columns).alias("hash")
    )
    estimates = (
        sample.rollup("hash")
        .agg((count("*") / fraction).alias("size"))
        .filter(col("size") > min_threshold)
    )
    sizes = dict(estimates.orderBy(desc("size")).limit(_MAX_HOT_GROUPS + 1).collect())

    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        get_int_setting(spark, "spark.sql.shuffle.partitions", 0),
    )
    threshold = min(max(sizes.pop(None, 0) / num_tasks, min_threshold), max_threshold)
    hot_sizes = {key_hash: size for key_hash, size in sizes.items() if size > threshold}
    return HotKeys(
        columns,
        list(hot_sizes),
        min(
            int(sum(hot_sizes.values()) / threshold * _SLICES_PER_HOT_GROUP),
            _MAX_SLICES,
        ),
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
    **columns: ScanFunction,
) -> DataFrame:
    """Add window function columns, partitioned by ``keys`` and sorted by ``order`` ascending.

    Rows that tie on ``order`` stay in one slice, so it should be unique within a group. Detecting
    hot keys takes a pass over the key columns. If they are expensive to compute, run ``detect_hot_keys``
    on a subset of them in the source table and pass the result as ``hot_keys``; it can be reused across scans.
    """
    hot_keys = detect_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        windows = _Windows.over(keys, order)
        return df.withColumns(
            {name: func.finish(func.within(windows)) for name, func in columns.items()}
        )

    is_hot = xxhash64(*hot_keys.columns).isin(hot_keys.hashes)
    # Range boundaries come from a random sample. Stage the result so both consumers see the same slices.
    partitioned = df.filter(is_hot).repartitionByRange(hot_keys.slices, *keys, *order)
    sliced = stage(partitioned.withColumn("_slice", spark_partition_id()))
    combined = _with_carried(sliced, keys, order, columns).unionByName(
        df.filter(~is_hot), allowMissingColumns=True
    )
    windows = _Windows.over([*keys, "_slice"], order)
    merged_columns = {
        name: func.finish(func.merge(func.within(windows), col("_carried")[name]))
        for name, func in columns.items()
    }
    return combined.withColumns(merged_columns).drop("_slice", "_carried")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    label: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with the same ``label``. ``order`` must start with a time column.

    Each run gets a 1-based ``run_no``, its row count (``rows``), the time of its last row
    (``last_time``) and the start time of the next run (``next_time``, null for the last run).
    """
    time_col = order[0]
    numbered = scan(
        df,
        keys,
        order,
        hot_keys,
        _before=lag(struct(label, time_col)),
        _place=row_number(),
        _size=group_sum(lit(1)),
        _end=group_max(time_col),
    )
    run_starts = numbered.filter(
        isnull("_before") | ~equal_null(f"_before.{label}", label)
    )
    boundary = struct(
        "_place",
        col(time_col).alias("start"),
        col(f"_before.{time_col}").alias("prior"),
    )
    return scan(
        run_starts,
        keys,
        ["_place"],
        hot_keys,
        run_no=row_number(),
        _next=lead(boundary),
    ).select(
        *df.columns,
        "run_no",
        (ifnull("_next._place", col("_size") + 1) - col("_place")).alias("rows"),
        ifnull("_next.prior", "_end").alias("last_time"),
        col("_next.start").alias("next_time"),
    )


def _with_carried(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, ScanFunction],
) -> DataFrame:
    """Add a ``_carried`` struct holding each function's carry-over from the other slices of the row's group."""
    partial_aggs = sliced.groupBy("_slice", *keys).agg(
        *(func.summary(struct(*order)).alias(name) for name, func in columns.items())
    )
    cross_slice_windows = _Windows.over(keys, ["_slice"])
    carry_columns = (
        func.across(col(name), cross_slice_windows).alias(name)
        for name, func in columns.items()
    )
    # Joining on a struct is null-safe: structs compare equal even when they contain null keys.
    join_key = struct("_slice", *keys).alias("_identity")
    is_split = (count("*").over(cross_slice_windows.whole) > 1).alias("_is_cut")
    # At most two groups per slice are split. Staging lets Spark broadcast them if they are small enough.
    carry_over = partial_aggs.select(
        join_key, struct(*carry_columns).alias("_carried"), is_split
    ).filter("_is_cut")
    return (
        sliced.select("*", join_key)
        .join(stage(carry_over.drop("_is_cut")), "_identity", "left")
        .drop("_identity")
    )
