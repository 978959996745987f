"""Streaming queries over the update and poll streams.

Arbitrarily late rows must still be processed, so results are upserted into tables instead of using a watermark.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from peerscope import storage
from peerscope.functions import paths
from peerscope.operators import path_lists, polls, updates
from peerscope.operators.path_lists import PathList, Subscription
from peerscope.operators.ranking import newest
from peerscope.operators.staging import reshuffle_for_skew_join, stage
from peerscope.operators.subtrees import DELETE, UPDATE, join_subtrees, surviving
from peerscope.operators.updates import EVENT_ORDER, SERIES_KEYS, PathRequest
from peerscope.schemas import TABLE_SCHEMAS
from peerscope.sinks.batches import Batch, append_batch
from peerscope.sinks.reports import format_report_lines, write_report
from peerscope.sinks.upserts import UpsertTable
from peerscope.sources.tables import stream_table
from peerscope.streaming.runner import start_foreach_batch

EVENT_SCHEMA = (
    "seq BIGINT, path STRING, router STRING, ts_ns BIGINT, event STRING, val STRING"
)
_SAMPLE_SCHEMA = "router STRING, path STRING, interval_start TIMESTAMP, ts_ns BIGINT, val STRING, seq BIGINT"
_STATE_SCHEMA = "router STRING, neighbor STRING, state STRING, ts TIMESTAMP, seq BIGINT"


def _value_table(spark: SparkSession, path: str) -> UpsertTable:
    resolve = partial(surviving, scope=["router"], order=EVENT_ORDER)
    return UpsertTable(spark, path, TABLE_SCHEMAS["path_updates"], resolve, ["router"])


def _sample_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, _SAMPLE_SCHEMA, updates.last_per_interval, ["interval_start"]
    )


def _state_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _STATE_SCHEMA, polls.latest_states, ["router"])


def _step_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, path_lists.STEP_SCHEMA, path_lists.resolve_steps, ["router"]
    )


def keep_current_values(
    spark: SparkSession, source: str, table: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Maintain a table of each router's current path values, applying updates and deletes in device time order."""
    target_table = _value_table(spark, table)

    def process_batch(path_updates: DataFrame, _) -> None:
        target_table.merge(
            newest(
                updates.get_timestamped_edits(path_updates, UPDATE, DELETE),
                [*SERIES_KEYS, "op"],
                EVENT_ORDER,
            )
        )

    return start_foreach_batch(
        stream_table(spark, source, "path_updates"), process_batch, checkpoint, follow
    )


def read_current_values(
    spark: SparkSession, table: str, request: PathRequest | None = None
) -> DataFrame:
    """Serve a ONCE or POLL request from the ``keep_current_values`` table, even while that job is running."""
    values = _value_table(spark, table).read().filter(col("op") == UPDATE)
    if request is not None:
        values = values.filter(request.covers())
    return values.select("router", "path", "val", *EVENT_ORDER)


def subscribe_on_change(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    leaves: Sequence[str] = ("session-state", "oper-status"),
    updates_only: bool = False,
    report: str | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Append an event whenever a path ending in one of ``leaves`` is created, changed or deleted.

    Rows are applied in ``seq`` order, and each batch consumes the entire backlog. Events cannot be retracted,
    so a row that arrives after a higher ``seq`` from the same router is skipped and reported, by default
    in ``<output>-out-of-order``. ``updates_only`` excludes initial values.
    """
    storage.make_dirs(spark, output)
    # State holds the latest event per path, plus a null-path row with each router's seq high-water mark.
    get_latest_events = partial(newest, keys=SERIES_KEYS, order=["seq"])
    state_table = UpsertTable(
        spark, f"{checkpoint}/held", EVENT_SCHEMA, get_latest_events, ["router"]
    )

    def drop_and_report_out_of_order(edits: DataFrame, batch: Batch) -> DataFrame:
        high_water_marks = (
            state_table.changes()
            .filter(isnull("path"))
            .groupBy("router")
            .agg(F.max("seq").alias("mark"))
        )
        edits_with_marks = edits.join(
            reshuffle_for_skew_join(high_water_marks), "router", "left"
        )
        template = "%s: seq %d came after %d and was not applied: %s %s"
        lines = format_report_lines(
            edits_with_marks.filter("seq <= mark"),
            template,
            "router",
            "seq",
            "mark",
            "op",
            "path",
        )
        write_report(lines, report or f"{output.rstrip('/')}-out-of-order", batch)
        return edits_with_marks.filter("mark IS NULL OR seq > mark").drop("mark")

    def get_prior_values(edits: DataFrame) -> DataFrame:
        affected_keys = reshuffle_for_skew_join(edits.select(*SERIES_KEYS).distinct())
        stored_events = state_table.changes().join(
            affected_keys.select("router").distinct(), "router", "left_semi"
        )
        return get_latest_events(join_subtrees(stored_events, affected_keys)).filter(
            col("event") != DELETE
        )

    def process_batch(path_updates: DataFrame, batch: Batch) -> None:
        edits = drop_and_report_out_of_order(
            stage(updates.filter_subscribed_edits(path_updates, leaves)), batch
        )
        prior_values = None if state_table.is_new() else get_prior_values(edits)
        events = stage(
            updates.extract_change_events(updates.track_changes(edits, prior_values))
        )
        append_batch(
            events.filter(col("event") != "initial") if updates_only else events,
            output,
            batch,
        )
        # Update state last: once the high-water marks advance, a retry of this batch skips all of its rows.
        high_water_marks = edits.groupBy("router").agg(F.max("seq").alias("seq"))
        state_table.merge(
            get_latest_events(events).unionByName(
                high_water_marks, allowMissingColumns=True
            )
        )

    return start_foreach_batch(
        stream_table(spark, source, "path_updates", whole_backlog=True),
        process_batch,
        checkpoint,
        follow,
    )


def subscribe_path_list(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    subscriptions: Sequence[str | Subscription],
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a table of events for multiple subscriptions, revising them when late rows arrive.

    Each subscription is a JSON object with a path and, optionally, mode (on_change or sample), sample_seconds,
    suppress_redundant and heartbeat_seconds. The list must not change for the lifetime of the table.
    """
    if not subscriptions:
        raise ValueError("name at least one subscription")
    path_list = PathList(list(map(Subscription.of, subscriptions)))
    target_table = _step_table(spark, table)

    def process_batch(path_updates: DataFrame, batch: Batch) -> None:
        steps = path_list.revised_steps(
            stage(path_list.edits(path_updates)),
            None if target_table.is_new() else target_table.changes(),
        )
        target_table.merge(
            steps.withColumn("revision", lit(batch.number).cast("bigint"))
        )

    return start_foreach_batch(
        stream_table(spark, source, "path_updates"), process_batch, checkpoint, follow
    )


def read_path_events(spark: SparkSession, table: str) -> DataFrame:
    """Read the current events from the table maintained by ``subscribe_path_list``."""
    return path_lists.get_subscriber_events(_step_table(spark, table).read())


def subscribe_sampled(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    subtree: str = "interfaces",
    leaves: Sequence[str] = ("in-octets",),
    interval_seconds: int = 10,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a table of the latest value per interval for each path in ``subtree`` ending in one of ``leaves``."""
    target_table = _sample_table(spark, table)

    def process_batch(path_updates: DataFrame, _) -> None:
        with_intervals = updates.with_interval_start(
            path_updates.filter(paths.ends_with_any(col("path"), leaves)),
            interval_seconds,
        )
        target_table.merge(
            updates.last_per_interval(
                with_intervals.filter(paths.in_subtrees(col("path"), [subtree]))
            )
        )

    return start_foreach_batch(
        stream_table(spark, source, "path_updates"), process_batch, checkpoint, follow
    )


def read_samples(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``subscribe_sampled``."""
    return _sample_table(spark, table).read().drop("seq")


def keep_latest_states(
    spark: SparkSession, source: str, table: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Maintain a table of the latest polled state for each BGP session."""
    target_table = _state_table(spark, table)

    def process_batch(state_polls: DataFrame, _) -> None:
        target_table.merge(polls.latest_states(state_polls))

    return start_foreach_batch(
        stream_table(spark, source, "state_polls"), process_batch, checkpoint, follow
    )


def read_latest_states(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``keep_latest_states``."""
    return _state_table(spark, table).read()
