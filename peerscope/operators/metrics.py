"""Reports on device health metrics, and helpers to shift timestamps and generate recent samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    desc_nulls_last,
    format_string,
    get,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from peerscope.functions.times import US_PER_SECOND, Instant, epoch_ns
from peerscope.operators.ranking import top_n

HOT_CPU_THRESHOLD = 90
PEAK_CPU_THRESHOLD = 95

# The values that generated samples are drawn from.
_GENERATED_DEVICE_COUNT = 50
_GENERATED_INTERFACES = ("eth0", "eth1", "xe-0/0/0", "xe-0/0/1")
BGP_LABELS = ("up", "down", "flap")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return a table's row count and its earliest and latest ``ts``."""
    return df.select(
        lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def rank_hot_devices(
    metrics: DataFrame, threshold: int = HOT_CPU_THRESHOLD, limit: int = 20
) -> DataFrame:
    """Rank devices by their number of samples at or above a CPU threshold, including devices with none."""
    counts = (
        metrics.filter(isnotnull("device_id"))
        .groupBy("device_id")
        .agg(count_if(col("cpu_usage") >= threshold).alias("hot_samples"))
    )
    return top_n(counts, limit, desc("hot_samples"), "device_id")


def hot_samples_between(
    metrics: DataFrame,
    start: Instant,
    end: Instant,
    threshold: int = HOT_CPU_THRESHOLD,
    limit: int = 200,
) -> DataFrame:
    """Return the latest samples at or above a CPU threshold within an inclusive time range."""
    start_us = -(-epoch_ns(start) // 1000)
    end_us = epoch_ns(end) // 1000
    in_range = col("ts").between(
        timestamp_micros(lit(start_us)), timestamp_micros(lit(end_us))
    )
    tiebreakers = (asc_nulls_last(name) for name in metrics.columns if name != "ts")
    return top_n(
        metrics.filter(in_range & (col("cpu_usage") >= threshold)),
        limit,
        desc("ts"),
        *tiebreakers,
    )


def get_top_cpu_samples(
    metrics: DataFrame, threshold: int = PEAK_CPU_THRESHOLD, limit: int = 200
) -> DataFrame:
    """Return the highest CPU samples at or above a threshold, breaking ties by latest timestamp."""
    peaks = metrics.filter(col("cpu_usage") >= threshold).select(
        "ts", "device_id", "interface", "cpu_usage"
    )
    tiebreakers = map(asc_nulls_last, ("device_id", "interface"))
    return top_n(peaks, limit, desc("cpu_usage"), desc_nulls_last("ts"), *tiebreakers)


def shift_timestamps(df: DataFrame, now: Instant) -> DataFrame:
    """Shift every ``ts`` by the same offset so that the latest equals ``now``."""
    max_ts_us = df.select(unix_micros(F.max("ts"))).scalar()
    return df.withColumn(
        "ts", timestamp_micros(unix_micros("ts") - max_ts_us + epoch_ns(now) // 1000)
    )


def generate_samples(
    spark: SparkSession, now: Instant, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate one synthetic sample per minute, going back from ``now``.

    Values are hashes of the seed and the row number, so they are deterministic regardless of partitioning.
    """

    def random_int(column: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}/{column}"), "id"), lit(upper_bound)).cast(
            "int"
        )

    def random_choice(column: str, choices: tuple[str, ...]) -> Column:
        return get(lit(list(choices)), random_int(column, len(choices)))

    columns = {
        "ts": timestamp_micros(
            epoch_ns(now) // 1000 - col("id") * (60 * US_PER_SECOND)
        ),
        "device_id": format_string(
            "router-%d", random_int("device_id", _GENERATED_DEVICE_COUNT) + 1
        ),
        "interface": random_choice("interface", _GENERATED_INTERFACES),
        "cpu_usage": random_int("cpu_usage", 100),
        "mem_usage": random_int("mem_usage", 100),
        "packet_loss": random_int("packet_loss", 5),
        "latency_ms": random_int("latency_ms", 200).cast("double"),
        "bgp_state": random_choice("bgp_state", BGP_LABELS),
    }
    return spark.range(count).withColumns(columns).drop("id")
