"""Latest-row deduplication, top-k reports and bounded histories. All of them reduce rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct

from peerscope.operators import ordered


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order`` values; nulls rank lowest."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*ordered.sort_keys(keys)).agg(
        F.max(struct(*order, *value_columns)).alias("_winner")
    )
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns)
    )


def top_n(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. Only those rows are moved to a single partition."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def get_latest_by_seq(rows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` rows with the highest ``seq`` in each group, or overall if ``keys`` is empty."""
    if not keys:
        return rows.orderBy(desc("seq")).limit(n)
    # Up to this threshold Spark already limits every group to n rows per task before the shuffle.
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        recency_rank = row_number().over(
            Window.partitionBy(*ordered.sort_keys(keys)).orderBy(desc("seq"))
        )
        return (
            rows.withColumn("_age", recency_rank).filter(col("_age") <= n).drop("_age")
        )
    numbered = ordered.scan(
        rows,
        keys,
        ["seq"],
        _place=ordered.row_number(),
        _size=ordered.group_sum(lit(1)),
    )
    return numbered.filter(col("_size") - col("_place") < n).drop("_place", "_size")


def number_points(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each group from ``get_latest_by_seq`` in ``seq`` order, adding ``point_no`` after the key columns."""
    point_no = row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    return history.select(
        *keys,
        point_no.alias("point_no"),
        *(name for name in history.columns if name not in keys),
    )
