"""The collector's log of all readings, used to replay sessions that resume or receive late data.

Each batch's readings are first written to an inbox. Every few batches they move to an *archive*, bucketed
by session, along with the compacted state of the active sessions. An index maps each session to its
archives. A replay reads only the session's bucket, starting from the latest state that is early enough.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from peerscope import storage
from peerscope.operators.ranking import newest
from peerscope.operators.router_snapshots import (
    ENTITY_KEYS,
    MARKER,
    READINGS_SCHEMA,
    SESSION_KEYS,
)
from peerscope.operators.staging import reshuffle_for_skew_join, stage
from peerscope.schemas import BATCH_COLUMN
from peerscope.session import BATCHES_PER_ARCHIVE_KEY, get_int_setting
from peerscope.sinks.batches import Batch, append_batch
from peerscope.sinks.upserts import UpsertTable

_BUCKETS = 32
_BATCHES_PER_ARCHIVE = 16
_INDEX_SCHEMA = "router STRING, session_id BIGINT, step STRING, start_us BIGINT, end_us BIGINT, through_us BIGINT"
_ARCHIVE_SCHEMA = f"{READINGS_SCHEMA}, step STRING, is_state BOOLEAN"


def _bucket_column() -> Column:
    return pmod(xxhash64(*SESSION_KEYS), lit(_BUCKETS)).alias("bucket")


class SessionLog:
    """Manages the inbox, archives and archive index inside a checkpoint. Steps are named like batches."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._inbox = f"{checkpoint}/inbox"
        self._archives = f"{checkpoint}/archives"
        self._index = UpsertTable(
            spark,
            f"{checkpoint}/index",
            _INDEX_SCHEMA,
            DataFrame.distinct,
            SESSION_KEYS,
        )
        self._own_batches: dict[str, storage.ManagedDirectory] = {}
        self.archived_step = (
            ""
            if self._index.is_new()
            else self._index.changes().agg(F.max("step")).first()[0] or ""
        )

    def add(self, readings: DataFrame, batch: Batch) -> None:
        """Append a batch's readings to the inbox."""
        if batch_dir := append_batch(readings, self._inbox, batch):
            self._own_batches[batch.name] = batch_dir

    def newest_batch(self) -> str:
        """Return the name of the latest batch in the inbox, or '' if it is empty."""
        return max(
            storage.glob_paths(self._spark, f"{self._inbox}/{BATCH_COLUMN}=*"),
            default="",
        ).rpartition("=")[2]

    def arrived(self, after_step: str, through_step: str) -> DataFrame:
        """Return the inbox readings for batches in the range (``after_step``, ``through_step``]."""
        return self._spark.read.schema(READINGS_SCHEMA).parquet(
            *self._batches(after_step, through_step)
        )

    def archive_if_due(self, step: str, state: DataFrame) -> None:
        """Move the inbox to an archive, along with the step's compacted state, once enough batches accumulate."""
        batches_per_archive = get_int_setting(
            self._spark, BATCHES_PER_ARCHIVE_KEY, _BATCHES_PER_ARCHIVE
        )
        if len(self._batches(self.archived_step, step)) < batches_per_archive:
            return
        readings = self.arrived(self.archived_step, step)
        compacted_state = newest(
            state.select(*readings.columns),
            [*SESSION_KEYS, *ENTITY_KEYS],
            ["seq", "pos"],
        )
        rows = readings.withColumn("is_state", lit(False)).union(
            compacted_state.withColumn("is_state", lit(True))
        )
        if not storage.exists(self._spark, f"{self._archives}/{step}"):
            with storage.committing(self._spark, f"{self._archives}/{step}") as archive:
                bucketed = rows.select(
                    "*", lit(step).alias("step"), _bucket_column()
                ).hint("rebalance", "bucket")
                bucketed.sortWithinPartitions(
                    "bucket", *SESSION_KEYS
                ).write.partitionBy("bucket").parquet(archive.path)
        markers = state.filter(col("kind") == MARKER).withColumn("step", lit(step))
        self._index.merge(markers.select(*self._index.changes().columns).distinct())
        self.archived_step = step
        for name in [name for name in self._own_batches if name <= step]:
            self._own_batches.pop(name).remove()

    def progress(self, sessions: DataFrame) -> DataFrame:
        """Return ``start_us``, ``end_us`` and ``through_us`` from each session's latest archive."""
        index_entries = self._index.changes().join(
            sessions, list(SESSION_KEYS), "left_semi"
        )
        return newest(index_entries, SESSION_KEYS, ["step"]).drop("step")

    def history(self, sessions: DataFrame, through_step: str) -> DataFrame:
        """Return the readings up to ``through_step`` needed to rebuild the sessions' snapshots after ``after_us``."""
        inbox_readings = self.arrived(self.archived_step, through_step).join(
            sessions, list(SESSION_KEYS), "left_semi"
        )
        if not self.archived_step:
            return inbox_readings
        index_entries = self._index.changes().join(
            sessions.select(*SESSION_KEYS, "after_us"), list(SESSION_KEYS)
        )
        base_steps = index_entries.groupBy(*SESSION_KEYS).agg(
            expr("max(if(end_us <= after_us, step, '')) AS base")
        )
        replay_entries = stage(
            index_entries.join(
                reshuffle_for_skew_join(base_steps), list(SESSION_KEYS)
            ).filter("step >= base")
        )
        # This collects only one row per partition directory to read.
        partitions = (
            replay_entries.select("step", _bucket_column()).distinct().collect()
        )
        paths = (
            f"{self._archives}/{step}/bucket={bucket}" for step, bucket in partitions
        )
        replay_keys = replay_entries.select(
            *SESSION_KEYS, "step", expr("step = base AS is_state")
        )
        archived_readings = (
            self._spark.read.schema(_ARCHIVE_SCHEMA)
            .parquet(*paths)
            .join(replay_keys, replay_keys.columns, "left_semi")
        )
        return inbox_readings.unionByName(archived_readings.drop("step", "is_state"))

    def _batches(self, after_step: str, through_step: str) -> list[str]:
        batch_paths = storage.glob_paths(self._spark, f"{self._inbox}/{BATCH_COLUMN}=*")
        return [
            path
            for path in batch_paths
            if after_step < path.rpartition("=")[2] <= through_step
        ]
