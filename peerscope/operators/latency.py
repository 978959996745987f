"""Per-device latency baselines, outlier detection and regression of latency on load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    floor,
    isnotnull,
    percentile_approx,
    regr_intercept,
    regr_slope,
    when,
)

from peerscope.functions.numbers import is_finite
from peerscope.operators import ordered
from peerscope.operators.ranking import top_n
from peerscope.operators.staging import reshuffle_for_skew_join

QUANTILE = 0.95
_DECIMALS = 6


def _filter_valid_samples(metrics: DataFrame) -> DataFrame:
    return metrics.filter(isnotnull("device_id") & is_finite("latency_ms"))


def compute_baseline(metrics: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Compute each device's exact, linearly interpolated latency quantile, or null if it has no valid samples.

    Spark's ``percentile`` keeps all of a device's values in one task's memory. This builds a histogram
    instead and finds the target rank in its cumulative counts.
    """
    histogram = (
        metrics.filter(isnotnull("device_id"))
        .select(
            "device_id",
            when(is_finite("latency_ms"), col("latency_ms")).alias("latency"),
        )
        .groupBy("device_id", "latency")
        .agg(count("latency").alias("copies"))
    )
    cumulative_histogram = ordered.scan(
        histogram,
        ["device_id"],
        ["latency"],
        ordered.detect_hot_keys(metrics, ["device_id"]),
        up_to=ordered.running_sum("copies"),
        samples=ordered.group_sum("copies"),
        higher=ordered.lead("latency"),
    )
    latency = col("latency")
    cumulative_count = col("up_to")
    sample_count = col("samples")
    position = (sample_count - 1) * quantile
    rank = floor(position)
    contains_rank = (cumulative_count - col("copies") <= rank) & (
        rank < cumulative_count
    )
    needs_interpolation = (rank + 1 == cumulative_count) & (position > rank)
    value = when(
        needs_interpolation, latency + (position - rank) * (col("higher") - latency)
    ).otherwise(latency)
    return cumulative_histogram.filter(contains_rank | (sample_count == 0)).select(
        "device_id", "samples", value.alias("p95_lat")
    )


def compute_approximate_baseline(
    metrics: DataFrame, quantile: float = QUANTILE, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each device's latency quantile from a mergeable sketch of bounded size."""
    estimate = percentile_approx("latency_ms", quantile, int(1 / rank_error))
    return (
        _filter_valid_samples(metrics)
        .groupBy("device_id")
        .agg(count("*").alias("samples"), estimate.alias("p95_lat"))
    )


def find_outliers(
    metrics: DataFrame, quantile: float = QUANTILE, limit: int = 200
) -> DataFrame:
    """Return the samples that exceed their device's latency quantile by the largest margin."""
    samples = _filter_valid_samples(metrics).select(
        "ts", "device_id", "interface", "latency_ms"
    )
    thresholds = compute_baseline(samples, quantile).select(
        "device_id", F.round("p95_lat", _DECIMALS).alias("p95_lat")
    )
    outliers = samples.join(reshuffle_for_skew_join(thresholds), "device_id").filter(
        col("latency_ms") > col("p95_lat")
    )
    scored = outliers.select(*samples.columns, "p95_lat").withColumn(
        "excess", F.round(col("latency_ms") - col("p95_lat"), _DECIMALS)
    )
    tiebreakers = map(asc_nulls_last, ("device_id", "ts", "interface", "latency_ms"))
    return top_n(scored, limit, desc("excess"), *tiebreakers).drop("excess")


def fit_load_model(metrics: DataFrame) -> DataFrame:
    """Fit a least-squares regression of latency on CPU load per device, skipping devices with constant load."""
    fits = (
        _filter_valid_samples(metrics)
        .filter(isnotnull("cpu_usage"))
        .groupBy("device_id")
        .agg(
            count("*").alias("samples"),
            regr_intercept("latency_ms", "cpu_usage").alias("base_ms"),
            regr_slope("latency_ms", "cpu_usage").alias("ms_per_cpu"),
            (F.min("cpu_usage") < F.max("cpu_usage")).alias("varies"),
        )
    )
    return fits.filter("varies").drop("varies")
