"""Apply subtree deletes, each of which removes a path and all of its descendants.

Comparing every path with every delete on the same router would be quadratic. Instead, each path is
exploded into its few ancestor prefixes, which are equi-joined to the deletes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, ifnull, isnotnull, struct

from peerscope.functions import paths
from peerscope.operators import ordered
from peerscope.operators.ranking import newest
from peerscope.operators.staging import reshuffle_for_skew_join, stage

UPDATE, DELETE = "update", "delete"


def _explode_prefixes(ancestors: Column | None = None) -> Column:
    return explode(paths.ancestors(col("path")) if ancestors is None else ancestors)


def join_subtrees(
    df: DataFrame, subtrees: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Join each row to the subtrees on its router that contain its path. Both inputs need ``router`` and ``path``."""
    roots = subtrees.withColumnRenamed("path", "prefix")
    return (
        df.withColumn("prefix", _explode_prefixes())
        .join(roots, ["router", "prefix"], how)
        .drop("prefix")
    )


def surviving(
    edits: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    ancestors: Column | None = None,
    costly: bool = False,
) -> DataFrame:
    """Compact updates and deletes (``op``) of canonical paths into current values and tombstones.

    Keeps each path's latest update, unless a later delete covers it, and each path's latest delete,
    which prevents late-arriving updates from restoring the path. ``ancestors`` defaults to splitting the path.
    The latest edits are read three times; set ``costly`` to stage them if they are expensive to compute.
    """
    dedup_keys = [*scope, "path", "op"]
    latest_edits = newest(edits, dedup_keys, order)
    latest_edits = stage(latest_edits) if costly else latest_edits
    deletes = latest_edits.filter(col("op") == DELETE).select(
        *scope, col("path").alias("prefix"), struct(*order).alias("deleted_at")
    )
    deleted_updates = (
        latest_edits.filter(col("op") == UPDATE)
        .withColumn("prefix", _explode_prefixes(ancestors))
        .join(reshuffle_for_skew_join(deletes), [*scope, "prefix"])
        .filter(col("deleted_at") > struct(*order))
    )
    return latest_edits.join(deleted_updates, dedup_keys, "left_anti").select(
        *edits.columns
    )


def find_next_deletes(
    updates: DataFrame,
    deletes: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    hot: ordered.HotKeys,
    ancestors: Column | None = None,
) -> DataFrame:
    """Return one row per update and enclosing deleted subtree, with that subtree's next delete.

    The ``deleted`` column is a struct of the delete's columns except ``scope`` and ``path``, or null if
    none follows. An update outside any deleted subtree appears once. Both inputs are read twice.
    """
    series_keys = [*scope, "path"]
    prefix_keys = [*scope, "prefix"]
    delete_struct = struct(
        *dict.fromkeys([*order, *deletes.drop(*scope, "path").columns])
    ).alias("deleted")
    prefix_deletes = deletes.select(
        *scope, col("path").alias("prefix"), *order, delete_struct
    )
    prefixes = (
        updates.dropDuplicates(series_keys)
        .withColumn("prefix", _explode_prefixes(ancestors))
        .select(*series_keys, "prefix")
    )
    deleted_prefixes = reshuffle_for_skew_join(
        prefixes.join(prefix_deletes, prefix_keys, "left_semi")
    )
    prefix_updates = updates.join(deleted_prefixes, series_keys, "left").withColumn(
        "prefix", ifnull("prefix", "path")
    )
    timeline = prefix_updates.unionByName(prefix_deletes, allowMissingColumns=True)
    filled = ordered.scan(
        timeline, prefix_keys, order, hot, deleted=ordered.backward_fill("deleted")
    )
    return filled.filter(isnotnull("path")).drop("prefix")


def with_next_delete(
    updates: DataFrame,
    deletes: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    hot: ordered.HotKeys,
    ancestors: Column | None = None,
) -> DataFrame:
    """Add each update's earliest delete from ``find_next_deletes``. ``order`` must be unique among a path's updates."""
    # With the order columns first, Spark's sort rarely has to compare paths.
    group_cols = dict.fromkeys([*order, *updates.columns])
    candidates = find_next_deletes(updates, deletes, scope, order, hot, ancestors)
    return candidates.groupBy(*group_cols).agg(F.min("deleted").alias("deleted"))
