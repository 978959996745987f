"""Queries on polled BGP session states."""

from pyspark.sql import DataFrame, SparkSession

from peerscope.jobs import polls as jobs
from peerscope.operators import islands, polls, sessions
from peerscope.plans.workspace import Workspace
from peerscope.sources import state_files
from peerscope.streaming import subscriptions

_POLLS_TABLE = "state_polls"


def poll_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count neighbors by router, poll and state, including zero counts."""
    workspace = Workspace(spark, data_dir)
    return jobs.count_states(
        spark, workspace.path(_POLLS_TABLE), workspace.output("wide")
    )


def poll_state_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of the seven tracked states in each router's last 100 polls."""
    return polls.compute_state_histogram(Workspace(spark, data_dir).table(_POLLS_TABLE))


def session_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's uptime, state changes and drops to detect flapping."""
    return sessions.compute_availability(Workspace(spark, data_dir).table(_POLLS_TABLE))


def drops_with_device_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each session drop with the router's CPU load over the preceding 15 minutes."""
    workspace = Workspace(spark, data_dir)
    return sessions.with_device_load(
        sessions.find_drops(workspace.table(_POLLS_TABLE)),
        workspace.table("device_metrics"),
    )


def poll_update_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls whose state differs from the state last reported in the update log."""
    workspace = Workspace(spark, data_dir)
    return sessions.find_state_mismatches(
        workspace.table(_POLLS_TABLE), workspace.table("path_updates")
    )


def triage_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that are not currently established, with their latest name lookup, ping and admin status."""
    workspace = Workspace(spark, data_dir)
    return jobs.triage_neighbors(
        spark,
        workspace.path(_POLLS_TABLE),
        workspace.path("neighbor_probes"),
        workspace.report,
    )


def peering_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routers into connected components by shared peers to detect network partitions."""
    return islands.find_peering_islands(Workspace(spark, data_dir).table(_POLLS_TABLE))


def load_state_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pollers' CSV files into typed state rows."""
    return state_files.parse_state_csv(
        Workspace(spark, data_dir).files(state_files.STATE_CSV)
    )


def load_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pipe-delimited session logs into typed state rows."""
    return state_files.parse_status_log(
        Workspace(spark, data_dir).files(state_files.STATUS_LOG)
    )


def merge_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table from the polls, then upsert the pollers' CSV files and logs into it."""
    workspace = Workspace(spark, data_dir)
    files_path = workspace.path("device_files")
    history_path = workspace.output("history")
    jobs.merge_history(spark, history_path, poll_table=workspace.path(_POLLS_TABLE))
    return jobs.merge_history(
        spark, history_path, csv_files=files_path, log_files=files_path
    )


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all polls into a state table and return each session's latest state."""
    workspace = Workspace(spark, data_dir)
    table_path = workspace.output("latest_states")
    subscriptions.keep_latest_states(
        spark, workspace.path(_POLLS_TABLE), table_path, workspace.checkpoint
    ).awaitTermination()
    return subscriptions.read_latest_states(spark, table_path)
