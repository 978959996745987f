"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from peerscope.plans import (
    compliance,
    metrics,
    polls,
    responses,
    snapshots,
    stored_snapshots,
    topics,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    metrics,
    polls,
    updates,
    responses,
    snapshots,
    stored_snapshots,
    topics,
    compliance,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB statement for each query that can be expressed in SQL."""
    files = (resources.files("peerscope.plans") / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
