"""Queries on device health samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from peerscope.jobs import metrics as jobs
from peerscope.operators import classifier, latency, metrics
from peerscope.plans.workspace import Workspace
from peerscope.schemas import TABLE_SCHEMAS

NOW = "2025-01-10T00:00:00Z"
HOT_RANGE = ("2025-01-01T00:00:00Z", "2025-01-01T04:00:00Z")
SCORE_FROM = "2025-01-02T00:00:00Z"

_METRICS_TABLE = "device_metrics"


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table(_METRICS_TABLE)


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 samples furthest above their device's p95 latency."""
    return latency.find_outliers(_read_metrics(spark, data_dir))


def latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's exact p95 latency."""
    return latency.compute_baseline(_read_metrics(spark, data_dir))


def latency_baseline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's p95 latency in a single pass."""
    return latency.compute_approximate_baseline(_read_metrics(spark, data_dir))


def latency_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each device's latency against CPU load to distinguish busy devices from slow network paths."""
    return latency.fit_load_model(_read_metrics(spark, data_dir))


def hot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 devices most often at or above 90 percent CPU."""
    return metrics.rank_hot_devices(_read_metrics(spark, data_dir))


def hot_samples_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 samples at or above 90 percent CPU within ``HOT_RANGE``."""
    return metrics.hot_samples_between(_read_metrics(spark, data_dir), *HOT_RANGE)


def top_cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest CPU samples at or above 95 percent."""
    return metrics.get_top_cpu_samples(_read_metrics(spark, data_dir))


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the metrics and snapshot tables, for validating a load."""
    workspace = Workspace(spark, data_dir)
    metrics_profile, snapshots_profile = (
        metrics.profile_table(workspace.table(name), name)
        for name in (_METRICS_TABLE, "bgp_events")
    )
    return metrics_profile.union(snapshots_profile)


def bgp_state_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the BGP state of later samples using a model trained on earlier ones."""
    return classifier.predict_bgp_state(_read_metrics(spark, data_dir), SCORE_FROM)


def load_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved metrics CSV files into a typed table."""
    workspace = Workspace(spark, data_dir)
    jobs.load_metrics(
        spark,
        workspace.path("device_files"),
        workspace.output(_METRICS_TABLE),
        workspace.report,
    )
    return workspace.read_output(
        _METRICS_TABLE, f"file_id BIGINT, line_no INT, {TABLE_SCHEMAS[_METRICS_TABLE]}"
    )


def append_shifted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy of the metrics with all samples appended again, time-shifted up to ``NOW``."""
    workspace = Workspace(spark, data_dir)
    workspace.table(_METRICS_TABLE).withColumn("shifted", lit(False)).write.parquet(
        workspace.output(_METRICS_TABLE)
    )
    jobs.append_shifted(spark, workspace.output(_METRICS_TABLE), NOW)
    return workspace.read_output(
        _METRICS_TABLE, f"{TABLE_SCHEMAS[_METRICS_TABLE]}, shifted BOOLEAN"
    )


def fill_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add recent synthetic samples to a working copy of the metrics and return only the generated rows."""
    workspace = Workspace(spark, data_dir)
    workspace.table(_METRICS_TABLE).write.parquet(workspace.output(_METRICS_TABLE))
    jobs.fill_metrics(spark, workspace.output(_METRICS_TABLE), NOW)
    return (
        workspace.read_output(
            _METRICS_TABLE, f"{TABLE_SCHEMAS[_METRICS_TABLE]}, generated BOOLEAN"
        )
        .filter("generated")
        .drop("generated")
    )
