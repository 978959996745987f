"""Helpers that make Spark evaluate an expensive expression only once.

Spark inlines an expression at every reference, including in predicates that it pushes down to
the scan. A parsed document referenced ten times would otherwise be parsed ten times.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, struct, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Neither uses codegen, so prefer ``bind_columns`` on hot paths."""
    return transform(array(value), lambda bound: func(bound))[0]


def bind_columns(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that downstream filters and projections reuse them instead of recomputing them.

    The values pass through a single-row generator, which blocks pushdown of anything that depends on them.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = (
        f"`{name}`" for name in input_df.columns if name not in columns
    )
    return input_df.withColumn("_bound", fields).selectExpr(
        *passthrough_columns, "inline(array(_bound))"
    )
