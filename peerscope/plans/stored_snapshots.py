"""Queries on the stored snapshot table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.text import fill_null
from peerscope.jobs import updates as jobs
from peerscope.operators import stored_snapshots as stored
from peerscope.operators.staging import spread
from peerscope.plans.workspace import Workspace
from peerscope.streaming.snapshots import PROGRESS_SCHEMA, watch_ingest

_EVENTS_TABLE = "bgp_events"


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Workspace(spark, data_dir).table(_EVENTS_TABLE))


def latest_stored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 stored snapshots across the fleet."""
    return stored.get_latest_snapshots(Workspace(spark, data_dir).table(_EVENTS_TABLE))


def repair_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored list strings into arrays and report the repair outcome for each."""
    workspace = Workspace(spark, data_dir)
    return stored.summarize_repairs(
        jobs.repair_stored_lists(
            spark, workspace.path(_EVENTS_TABLE), workspace.output("repaired")
        )
    )


def stored_neighbor_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of neighbor states, with numeric codes for charting."""
    return stored.extract_neighbor_states(_read_events(spark, data_dir))


def stored_interface_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of interface counters."""
    return stored.interface_counters(_read_events(spark, data_dir))


def stored_topology_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state per router and neighbor."""
    return stored.build_topology_overview(_read_events(spark, data_dir))


def mean_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean input counter for each interface in the fleet."""
    return stored.compute_mean_packets(
        stored.interface_counters(_read_events(spark, data_dir))
    )


def list_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fleet's routers and each router's neighbors and interfaces, for menus and inventory."""
    return stored.entities(_read_events(spark, data_dir))


def router_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest router's neighbor states and interface counters in chronological order."""
    workspace = Workspace(spark, data_dir)
    return stored.router_history(
        spread(workspace.table(_EVENTS_TABLE)),
        stored.find_busiest_router(workspace.table(_EVENTS_TABLE)),
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire table and return the final cumulative row count."""
    workspace = Workspace(spark, data_dir)
    query = watch_ingest(
        spark,
        workspace.path(_EVENTS_TABLE),
        workspace.output("progress"),
        workspace.checkpoint,
        workspace.report,
    )
    query.awaitTermination()
    return workspace.read_output("progress", PROGRESS_SCHEMA).select(
        fill_null(F.max("row_count"), 0).alias("row_count")
    )
