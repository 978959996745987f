"""Collector that aggregates a stream of subscription responses into a topic of full router snapshots.

An interval's snapshot is published once the collector's clock, as observed in the stream, passes the end
of the interval. Between batches, each active session retains only its latest reading per entity and its
open intervals. Idle sessions are evicted to the ``SessionLog`` until they resume. A final run publishes
only on completion, so each snapshot appears once regardless of response order or batch boundaries.

Late data is never dropped. When a reading arrives for a published interval, its session is replayed
from the log. Subsequent snapshots are republished as ``corrected``, and consumers should use the
highest ``revision`` for each session and timestamp.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from peerscope.functions.text import fill_null
from peerscope.functions.times import US_PER_SECOND
from peerscope.operators import ordered, router_snapshots
from peerscope.operators.messages import encode_messages
from peerscope.operators.ranking import newest
from peerscope.operators.router_snapshots import MARKER, SESSION_KEYS, Cadence
from peerscope.operators.staging import reshuffle_for_skew_join, stage, temporary_stages
from peerscope.sinks.batches import Batch
from peerscope.sources import topics
from peerscope.sources.tables import stream_table
from peerscope.sources.topics import Topic, open_topic
from peerscope.streaming.runner import CheckpointedState, start_foreach_batch
from peerscope.streaming.session_log import SessionLog
from peerscope.streaming.snapshots import raise_alerts

_MESSAGE_SCHEMA = """
    router STRING, session_id BIGINT, timestamp TIMESTAMP, revision BIGINT, withdrawn BOOLEAN,
    interfaces ARRAY<STRUCT<name: STRING, in_packets: DECIMAL(20,0), out_packets: DECIMAL(20,0)>>,
    bgp_neighbors ARRAY<STRUCT<neighbor_ip: STRING, state: STRING>>"""

_FLUSH_SUFFIX = "-flush"
_IDLE_TIMEOUT_US = 60 * US_PER_SECOND


class _Collector:
    """Incrementally merges logged readings into state and publishes snapshots as they become due.

    The state is the output of ``get_latest_per_tick``, plus each session's time range (``start_us``,
    ``end_us``), the tick range the step publishes (``after_us``, ``through_us``), and the session's previous
    progress (``old_start_us``, ``published_us``). If ``wait_seconds`` is None, only ``flush`` runs a step.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint: str,
        cadence: Cadence,
        wait_seconds: int | None,
    ):
        self._topic = topic
        self._log = SessionLog(spark, checkpoint)
        self._state = CheckpointedState(spark, checkpoint)
        self._cadence = cadence
        self._wait_seconds = wait_seconds

    def take(self, responses: DataFrame, batch: Batch) -> None:
        """Process one micro-batch, skipping it if a previous step already covered it."""
        if (last_step := self._finish_last_step()) >= batch.name:
            return
        self._log.add(router_snapshots.extract_session_readings(responses), batch)
        if self._wait_seconds is not None:
            clock_us = (
                self._log.arrived(last_step, batch.name).agg(F.max("at_us")).first()[0]
            )
            if clock_us is not None:
                self._step(
                    batch.name, last_step, clock_us - self._wait_seconds * US_PER_SECOND
                )

    def flush(self) -> None:
        """Publish all intervals that are still open."""
        with temporary_stages():
            last_step = self._finish_last_step()
            if (
                latest_batch := max(last_step, self._log.newest_batch())
            ) and not latest_batch.endswith(_FLUSH_SUFFIX):
                self._step(latest_batch + _FLUSH_SUFFIX, last_step, closed_us=None)

    def _step(self, step: str, last_step: str, closed_us: int | None) -> None:
        self._finish(
            step, self._state.save(step, self._advance(step, last_step, closed_us))
        )

    def _finish_last_step(self) -> str:
        """Complete the last step if a crash interrupted it, and return its name, or '' if there is none."""
        last_step = max(self._state.steps(), default="")
        if last_step and not self._state.is_done(last_step):
            self._finish(last_step, self._state.after(last_step))
        return last_step

    def _finish(self, step: str, state: DataFrame) -> None:
        """Publish and archive a step. Both depend only on the saved state, so retries produce the same output."""
        batch_number, stream_id = step.split("-", 1)
        due_ticks = state.filter("through_us > after_us")
        hot_keys = ordered.detect_hot_keys(state, SESSION_KEYS)
        messages = self._message_rows(
            router_snapshots.build_snapshots_from_ticks(
                due_ticks, self._cadence, hot_keys, "published_us"
            )
        )
        if self._cadence.timer:
            messages = messages.unionByName(
                self._withdrawals(state), allowMissingColumns=True
            )
        messages = messages.withColumn(
            "revision", lit(2 * int(batch_number) + step.endswith(_FLUSH_SUFFIX))
        )
        message_key = None if self._cadence.timer else col("router")
        self._topic.publish(
            encode_messages(messages, message_key), Batch(stream_id, int(batch_number))
        )
        self._log.archive_if_due(step, state)
        self._state.mark_done(step)

    def _advance(self, step: str, last_step: str, closed_us: int | None) -> DataFrame:
        """Compute a step's state. Ticks up to ``closed_us`` become due, or all ticks if it is None."""
        tick_after = self._cadence.tick_after
        step_us = self._cadence.step_us
        published_us = col("published_us")
        readings = self._readings_by_session(
            self._log.arrived(last_step, step), last_step
        )
        through_us = tick_after(col("end_us"))
        if closed_us is not None:
            if last_step == self._log.archived_step:
                is_idle = (
                    isnull("first_new_us")
                    & (through_us == published_us)
                    & (through_us < closed_us - _IDLE_TIMEOUT_US)
                )
                readings = readings.filter(~is_idle)
            through_us = least(
                through_us, tick_after(greatest(lit(closed_us), published_us)) - step_us
            )
        # Compact unchanged published ticks into the latest one, leaving one reading per entity.
        tick_us = greatest(
            tick_after(col("at_us")), tick_after(col("after_us")) - step_us
        )
        with_ticks = readings.withColumns(
            {"tick_us": tick_us, "through_us": through_us}
        )
        return router_snapshots.get_latest_per_tick(
            with_ticks.drop("first_new_us", "needs_log")
        )

    def _readings_by_session(
        self, new_readings: DataFrame, last_step: str
    ) -> DataFrame:
        """Return the new readings and any required earlier ones, joined with their session's progress."""
        if not last_step:
            return new_readings.join(
                reshuffle_for_skew_join(_get_session_progress(new_readings)),
                list(SESSION_KEYS),
            )
        prior_state = self._state.after(last_step)
        known_sessions = prior_state.filter(col("kind") == MARKER).select(
            *SESSION_KEYS, "start_us", "end_us", "through_us"
        )
        known_sessions = known_sessions.withColumn("is_held", lit(True))
        if self._log.archived_step:
            resumed_sessions = self._log.progress(
                new_readings.select(*SESSION_KEYS).subtract(
                    known_sessions.select(*SESSION_KEYS)
                )
            )
            known_sessions = known_sessions.unionByName(
                resumed_sessions.withColumn("is_held", lit(False))
            )
        sessions = stage(_get_session_progress(new_readings, known_sessions))
        readings = new_readings.union(prior_state.select(*new_readings.columns))
        if not (replay_sessions := sessions.filter("needs_log")).isEmpty():
            retained_state = prior_state.join(
                replay_sessions, list(SESSION_KEYS), "left_anti"
            ).select(*new_readings.columns)
            readings = new_readings.union(retained_state).unionByName(
                self._log.history(replay_sessions, last_step)
            )
        return readings.join(sessions, list(SESSION_KEYS))

    def _message_rows(self, snapshots: DataFrame) -> DataFrame:
        """Format snapshots for the topic. Timer snapshots omit output counters and use null for empty arrays."""
        if self._cadence.timer:
            input_counters = transform(
                "interfaces", lambda interface: interface.dropFields("out_packets")
            )
            array_columns = {
                "interfaces": input_counters,
                "bgp_neighbors": col("bgp_neighbors"),
            }
            snapshots = snapshots.withColumns(
                {name: _null_if_empty(column) for name, column in array_columns.items()}
            )
        is_corrected = fill_null(
            unix_micros("snapshot_ts") <= col("published_us"), False
        )
        flagged = snapshots.withColumn("corrected", is_corrected).drop("published_us")
        return flagged.withColumnRenamed("snapshot_ts", "timestamp")

    def _withdrawals(self, state: DataFrame) -> DataFrame:
        """Build retractions for published timer ticks when a late first response shifts a session's schedule."""
        step_us = self._cadence.step_us
        old_start_us = col("old_start_us")
        published_us = col("published_us")
        shifted_state = state.filter(
            ((old_start_us - col("start_us")) % step_us != 0)
            & (published_us > old_start_us)
        )
        sessions = shifted_state.groupBy(*SESSION_KEYS, old_start_us, published_us).agg(
            F.max("seq").alias("seq")
        )
        ticks = sessions.withColumn(
            "tick_us",
            explode(sequence(old_start_us + step_us, published_us, lit(step_us))),
        )
        retractions = ticks.select(
            *SESSION_KEYS, "seq", timestamp_micros("tick_us").alias("timestamp")
        )
        return retractions.withColumn("withdrawn", lit(True))


def _get_session_progress(
    new_readings: DataFrame, known_sessions: DataFrame | None = None
) -> DataFrame:
    """Return each session's progress and whether its new readings require a replay from the log."""
    time_ranges = new_readings.selectExpr(
        *SESSION_KEYS,
        "at_us AS start_us",
        "at_us AS end_us",
        "at_us AS first_new_us",
        "CAST(NULL AS BIGINT) AS through_us",
        "false AS is_held",
    )
    if known_sessions is not None:
        time_ranges = time_ranges.unionByName(known_sessions, allowMissingColumns=True)
    sessions = time_ranges.groupBy(*SESSION_KEYS).agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.min("first_new_us").alias("first_new_us"),
        F.min(when(isnull("first_new_us"), col("start_us"))).alias("old_start_us"),
        F.max("through_us").alias("published_us"),
        F.max("is_held").alias("is_held"),
    )
    needs_replay = isnotnull("published_us") & fill_null(
        expr("first_new_us < published_us OR NOT is_held"), False
    )
    after_us = least("published_us", "first_new_us")
    return sessions.withColumns({"needs_log": needs_replay, "after_us": after_us}).drop(
        "is_held"
    )


def _null_if_empty(array_column: Column) -> Column:
    return when(array_size(array_column) > 0, array_column)


def _start_collector(
    spark: SparkSession,
    source: str,
    topic: str | Topic,
    checkpoint: str,
    cadence: Cadence,
    wait_seconds: int,
    final: bool,
    follow: bool,
) -> StreamingQuery:
    if final and follow:
        raise ValueError("a source that is followed can't be final")
    output_topic = open_topic(topic, topics.SNAPSHOTS)
    output_topic.create(spark)
    collector = _Collector(
        spark, output_topic, checkpoint, cadence, None if final else wait_seconds
    )
    responses = stream_table(spark, source, "gnmi_responses")
    query = start_foreach_batch(
        responses, collector.take, checkpoint, follow, cadence.seconds
    )
    if final:
        query.awaitTermination()
        collector.flush()
    return query


def collect_snapshots(
    spark: SparkSession,
    source: str,
    topic: str | Topic,
    checkpoint: str,
    interval_seconds: int = 3,
    wait_seconds: int = 0,
    final: bool = False,
    follow: bool = False,
) -> StreamingQuery:
    """Publish each session's full state, keyed by router, for every interval in which it was active.

    An interval stays open for ``wait_seconds`` after it ends. ``final`` marks the source as
    complete, so open intervals are published too.
    """
    return _start_collector(
        spark,
        source,
        topic,
        checkpoint,
        Cadence(interval_seconds),
        wait_seconds,
        final,
        follow,
    )


def collect_timed_snapshots(
    spark: SparkSession,
    source: str,
    topic: str | Topic,
    checkpoint: str,
    interval_seconds: int = 5,
    wait_seconds: int = 0,
    final: bool = False,
    follow: bool = False,
) -> StreamingQuery:
    """Publish each session's neighbor states and input counters on a timer, including idle periods.

    Takes the same parameters as ``collect_snapshots``. Ticks in an idle period are published once the
    session's next response confirms that it was still connected.
    """
    cadence = Cadence(interval_seconds, timer=True)
    return _start_collector(
        spark, source, topic, checkpoint, cadence, wait_seconds, final, follow
    )


def read_published_snapshots(messages: DataFrame) -> DataFrame:
    """Decode a collector's messages into snapshots, applying corrections and retractions."""
    snapshots = messages.select(inline(array(from_json("payload", _MESSAGE_SCHEMA))))
    active_snapshots = newest(
        snapshots, [*SESSION_KEYS, "timestamp"], ["revision"]
    ).filter(isnull("withdrawn"))
    return active_snapshots.select(
        *SESSION_KEYS, "timestamp", "bgp_neighbors", "interfaces"
    )


def responses_to_alerts(
    spark: SparkSession,
    source: str,
    snapshot_topic: str | Topic,
    alert_topic: str | Topic,
    checkpoint: str,
    interval_seconds: int = 3,
    wait_seconds: int = 0,
    final: bool = False,
    follow: bool = False,
) -> list[StreamingQuery]:
    """Start the collector and the alert job that consumes its topic.

    Each has its own checkpoint. Snapshots corrected for late responses are re-evaluated and their alerts
    revised or retracted; ``alerts.get_active_alerts`` applies these changes when reading the alert topic.
    """
    collector_query = collect_snapshots(
        spark,
        source,
        snapshot_topic,
        f"{checkpoint}/snapshots",
        interval_seconds,
        wait_seconds,
        final,
        follow,
    )
    if not follow:
        collector_query.awaitTermination()
    alert_query = raise_alerts(
        spark,
        snapshot_topic,
        alert_topic,
        f"{checkpoint}/alerts",
        None,
        follow,
        revise=True,
    )
    return [collector_query, alert_query]
