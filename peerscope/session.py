"""SparkSession setup and the configuration keys used by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
HOT_GROUP_ROWS_KEY = "spark.peerscope.hotGroupRows"
TASK_BYTES_KEY = "spark.peerscope.taskBytes"
MAX_FILES_PER_BATCH_KEY = "spark.peerscope.maxFilesPerBatch"
MAX_MESSAGES_PER_BATCH_KEY = "spark.peerscope.maxMessagesPerBatch"
BATCHES_PER_ARCHIVE_KEY = "spark.peerscope.collector.batchesPerArchive"
DATABASE_URL_KEY = "spark.peerscope.database.url"
DATABASE_USER_KEY = "spark.peerscope.database.user"
DATABASE_PASSWORD_KEY = "spark.peerscope.database.password"
DATABASE_CONNECTIONS_KEY = "spark.peerscope.database.connections"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_DEFAULT_TASK_BYTES = 4 << 20
# Multiples of the ``TASK_BYTES_KEY`` setting. Rows are larger in a shuffle than in Parquet.
_TASK_SIZE_MULTIPLIERS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2,
}
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and aggregation cost far more per shuffled byte than Spark's 1 MB default assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # By default Spark falls back to sort-based aggregation at 128 groups, but the lists collected here are short.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Python workers hold several copies of each Arrow batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # The legacy INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the jobs expect to an existing session."""
    for key, value in _SQL_SETTINGS.items():
        spark.conf.set(key, value)
    # With the default of 200 partitions, every task opens 200 files per shuffle, all on one machine.
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, 2 * spark.sparkContext.defaultParallelism
        )
    return spark


def size_tasks(spark: SparkSession, size_bytes: int) -> None:
    """Tune partition settings so that larger telemetry tables produce more tasks rather than larger ones.

    Paths and payloads compress so well that sorting or caching them takes 20x their on-disk size, which
    is gigabytes at Spark's default split size. Sizes are only lowered and partition counts only raised.
    The changes persist for the session because streams and lazy DataFrames are planned later.
    """
    task_bytes = get_int_setting(spark, TASK_BYTES_KEY, _DEFAULT_TASK_BYTES)
    parse_byte_size = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for key, multiplier in _TASK_SIZE_MULTIPLIERS.items():
        spark.conf.set(
            key, min(parse_byte_size(spark.conf.get(key)), multiplier * task_bytes)
        )
    # AQE coalesces small shuffle partitions but does not split large ones before a sort.
    required_partitions = 2 * size_bytes // task_bytes
    if required_partitions > (
        get_int_setting(spark, _INITIAL_PARTITIONS_KEY)
        or int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no remote executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "peerscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a configured session. Set the master and resources through ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    return configure(builder.getOrCreate())


def get_int_setting(
    spark: SparkSession, key: str, default: int | None = None
) -> int | None:
    """Return a session setting as an integer, or ``default`` if it is unset."""
    value = spark.conf.get(key, None)
    return default if value is None else int(value)
