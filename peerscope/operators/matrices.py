"""Wide tables for charts and spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    ifnull,
    lit,
    map_filter,
    map_from_entries,
    struct,
    try_element_at,
)


def _collect_pivot_labels(df: DataFrame, label_col: str) -> tuple[list[str], bool]:
    """Return a column's sorted distinct values up to Spark's pivot limit, and whether they were truncated."""
    max_labels = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = [
        row[0]
        for row in df.select(label_col)
        .distinct()
        .orderBy(label_col)
        .limit(max_labels + 1)
        .collect()
    ]
    return labels[:max_labels], len(labels) > max_labels


def pivot_to_wide(
    df: DataFrame, index_cols: Sequence[str], label_col: str, value_col: str
) -> DataFrame:
    """Pivot to one row per ``index_cols`` key and one column per label, filling missing values with 0.

    Empty labels and labels that collide case-insensitively with another column name get trailing underscores.
    Labels beyond ``spark.sql.pivotMaxValues`` go into the ``others`` map column instead of separate columns.
    """
    labels, has_more = _collect_pivot_labels(df, label_col)
    overflow_cols = (
        [map_filter("_cells", lambda key, _: ~key.isin(labels)).alias("others")]
        if has_more
        else []
    )
    used_names = {
        "",
        *(name.lower() for name in index_cols),
        *(["others"] if has_more else []),
    }
    pivot_cols = []
    for label in labels:
        name = label
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        pivot_cols.append(
            ifnull(try_element_at("_cells", lit(label)), lit(0)).alias(name)
        )
    cells = df.groupBy(*index_cols).agg(
        map_from_entries(collect_list(struct(label_col, value_col))).alias("_cells")
    )
    return cells.select(*index_cols, *pivot_cols, *overflow_cols)
