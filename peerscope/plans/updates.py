"""Queries on the update log."""

from pyspark.sql import DataFrame, SparkSession

from peerscope.jobs import files as file_jobs
from peerscope.jobs import updates as jobs
from peerscope.operators import readings, updates
from peerscope.operators.path_lists import Subscription
from peerscope.operators.router_snapshots import format_interfaces, format_neighbors
from peerscope.operators.staging import spread
from peerscope.plans.workspace import Workspace
from peerscope.streaming import subscriptions

SUBTREES = (
    "interfaces/interface[name=Ethernet1]",
    "network-instances/network-instance[name=default]/protocols/protocol[name=BGP]/bgp/neighbors/neighbor",
)
INSTANTS = ("2025-01-01T00:00:00Z", "2025-01-01T12:00:00Z", "2025-01-02T00:00:00Z")
HISTORY_RANGE = ("2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z")
PATH_LIST = (
    Subscription(
        "interfaces/interface[name=Ethernet1]/state/counters/in-octets", "sample"
    ),
    Subscription("interfaces/interface[name=Ethernet1]/state/oper-status"),
    Subscription("interfaces", "sample", suppress_redundant=True, heartbeat_seconds=30),
    Subscription("network-instances", heartbeat_seconds=30),
)

_UPDATES_TABLE = "path_updates"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Workspace(spark, data_dir).table(_UPDATES_TABLE))


def index_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path's origin, structure and normalized formats."""
    return updates.index_paths(_log(spark, data_dir))


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each update and delete with the neighbor or interface it refers to."""
    return updates.tag_entities(_log(spark, data_dir))


def select_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the state data of one interface and all BGP neighbors to JSON, and return the exported rows."""
    workspace = Workspace(spark, data_dir)
    return jobs.export_subtrees(
        spark,
        workspace.path(_UPDATES_TABLE),
        workspace.output("subtrees"),
        SUBTREES,
        data_type="state",
    )


def session_states_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every session state in the log to CSV, and return the exported rows."""
    workspace = Workspace(spark, data_dir)
    exported = jobs.export_session_states(
        spark, workspace.path(_UPDATES_TABLE), workspace.output("states")
    )
    return exported.select("seq", "router", "ts", "neighbor", "state")


def interface_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all interface octet counters, regardless of device encoding."""
    return readings.extract_counter_readings(_log(spark, data_dir))


def last_counter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 input counter readings per interface for charting."""
    return readings.last_counter_points(_log(spark, data_dir))


def interface_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic volume and rate per interface, accounting for counter resets."""
    return readings.compute_hourly_throughput(_log(spark, data_dir))


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the value of every path on every router at three past points in time."""
    return updates.get_state_as_of(_log(spark, data_dir), INSTANTS)


def history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one day of updates and deletes, numbered per router in event-time order."""
    return updates.history_range(_log(spark, data_dir), *HISTORY_RANGE)


def changes_with_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to each path's first value, its changes and one heartbeat per minute."""
    return updates.changes(_log(spark, data_dir))


def sample_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to one value per path every ten seconds, dropping unchanged values."""
    return updates.sample(_log(spark, data_dir))


def series_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time series cardinality per leaf name, for sizing subscriptions and stored state."""
    return updates.estimate_series_cardinality(_log(spark, data_dir))


def rebuild_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill router snapshots, applying late-arriving rows and deletes in device timestamp order."""
    workspace = Workspace(spark, data_dir)
    snapshots = jobs.backfill_snapshots(
        spark, workspace.path(_UPDATES_TABLE), workspace.output("snapshots")
    )
    return snapshots.select(
        "router", "snapshot_ts", format_neighbors(), format_interfaces()
    )


def load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device responses saved in three JSON dialects into a single table of updates."""
    workspace = Workspace(spark, data_dir)
    return file_jobs.load_captures(
        spark,
        workspace.path("device_files"),
        workspace.output("updates"),
        workspace.report,
    )


def subscribe_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire log and return each router's current path values."""
    workspace = Workspace(spark, data_dir)
    table_path = workspace.output("values")
    subscriptions.keep_current_values(
        spark, workspace.path(_UPDATES_TABLE), table_path, workspace.checkpoint
    ).awaitTermination()
    return subscriptions.read_current_values(spark, table_path)


def subscribe_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from an on-change subscription to session states and link states."""
    workspace = Workspace(spark, data_dir)
    source_path = workspace.path(_UPDATES_TABLE)
    events_path = workspace.output("events")
    subscriptions.subscribe_on_change(
        spark, source_path, events_path, workspace.checkpoint
    ).awaitTermination()
    return workspace.read_output("events", subscriptions.EVENT_SCHEMA)


def subscribe_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-second samples from a subscription to every interface's input counter."""
    workspace = Workspace(spark, data_dir)
    table_path = workspace.output("samples")
    subscriptions.subscribe_sampled(
        spark, workspace.path(_UPDATES_TABLE), table_path, workspace.checkpoint
    ).awaitTermination()
    return subscriptions.read_samples(spark, table_path)


def subscribe_path_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from one subscription to four sampled or on-change paths, two of them with a heartbeat."""
    workspace = Workspace(spark, data_dir)
    table_path = workspace.output("events")
    subscriptions.subscribe_path_list(
        spark,
        workspace.path(_UPDATES_TABLE),
        table_path,
        workspace.checkpoint,
        PATH_LIST,
    ).awaitTermination()
    return subscriptions.read_path_events(spark, table_path)
