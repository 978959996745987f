"""Queries on the snapshot topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, concat_ws, lit, transform

from peerscope.jobs import topics as jobs
from peerscope.operators import alerts, snapshot_messages
from peerscope.operators.staging import spread
from peerscope.plans.workspace import Workspace
from peerscope.schemas import TABLE_SCHEMAS
from peerscope.sources import topics
from peerscope.streaming import snapshots as streams

_MESSAGES_TABLE = "topic_messages"


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Workspace(spark, data_dir).messages(topics.SNAPSHOTS))


def _format_pairs(entries: str, key: str, value: str) -> Column:
    return array_join(
        transform(
            entries, lambda entry: concat_ws("", entry[key], lit("="), entry[value])
        ),
        ";",
    )


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize snapshots from all producers and return the router, UTC timestamp, and interface and neighbor counts."""
    workspace = Workspace(spark, data_dir)
    return jobs.normalize_snapshots(
        spark, workspace.path(_MESSAGES_TABLE), workspace.output("snapshots")
    ).select(
        "seq",
        "router",
        "ts",
        "time_defaulted",
        array_size("interfaces").alias("n_interfaces"),
        array_size("bgp_neighbors").alias("n_neighbors"),
    )


def live_state_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each session's timeline of state intervals for display on a dashboard."""
    return snapshot_messages.build_state_bands(_read_snapshots(spark, data_dir))


def recent_neighbor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors in the latest ten snapshots, including incomplete entries."""
    return snapshot_messages.get_recent_neighbors(
        Workspace(spark, data_dir).messages(topics.SNAPSHOTS)
    )


def recent_packet_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean input counter per interface and router over the latest ten snapshots."""
    workspace = Workspace(spark, data_dir)
    return jobs.packet_matrix(
        spark, workspace.path(_MESSAGES_TABLE), workspace.output("matrix")
    )


def snapshot_health_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's input total, neighbor-down flag and JSON detail using the SQL functions."""
    return alerts.snapshot_health(_read_snapshots(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each router's alerts into episodes with a start, an end and an alert count."""
    return alerts.build_alert_episodes(_read_snapshots(spark, data_dir))


def bgp_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return alerts for snapshots with a neighbor down or no input traffic."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.output_topic(topics.ALERTS)
    streams.raise_alerts(
        spark,
        workspace.path(_MESSAGES_TABLE),
        topic,
        workspace.checkpoint,
        workspace.report,
    ).awaitTermination()
    return alerts.decode_alerts(topic.read(spark)).select(
        "seq", "alert_ts", "router", "reason", "detail"
    )


def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the entire topic to a JSON archive and return the archived records."""
    workspace = Workspace(spark, data_dir)
    archive_path = workspace.output("archive")
    streams.archive_snapshots(
        spark, workspace.path(_MESSAGES_TABLE), archive_path, workspace.checkpoint
    ).awaitTermination()
    return spark.read.json(archive_path, snapshot_messages.ARCHIVE_SCHEMA).select(
        "seq",
        "ts",
        "router",
        _format_pairs("interfaces", "name", "in_packets").alias("interfaces"),
        _format_pairs("bgp_neighbors", "neighbor_ip", "state").alias("neighbors"),
    )


def ingest_bgp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic into a new stored snapshot table and return the table."""
    workspace = Workspace(spark, data_dir)
    table_name = "bgp_events"
    streams.ingest_snapshots(
        spark,
        workspace.path(_MESSAGES_TABLE),
        workspace.output(table_name),
        workspace.checkpoint,
    ).awaitTermination()
    return workspace.read_output(table_name, f"seq BIGINT, {TABLE_SCHEMAS[table_name]}")
