"""Streaming jobs give the same rows across batches, restarts, repeated batches and disorder."""

import json
import random
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from peerscope import session
from peerscope.functions.times import iso_time
from peerscope.jobs.updates import convert_responses
from peerscope.operators import alerts, snapshot_messages, status
from peerscope.operators.router_snapshots import format_neighbors
from peerscope.operators.updates import PathRequest, get_state_as_of
from peerscope.plans.updates import PATH_LIST
from peerscope.schemas import TABLE_SCHEMAS
from peerscope.sources.tables import read_parquet, read_table
from peerscope.sources.topics import FolderTopic
from peerscope.streaming import collector, snapshots, subscriptions
from peerscope.streaming.files import follow_files
from peerscope.streaming.status import keep_history, publish_status
from tests import background, brute_force, odd_tables
from tests.helpers import (
    assert_rows_equal,
    load_tables,
    read_report_lines,
    create_isolated_session,
    collect_tuples,
    write_rows,
)

SCENARIOS: list[Callable] = []


def scenario(function: Callable) -> Callable:
    SCENARIOS.append(function)
    return function


@dataclass
class Feed:
    """A source folder that fills up bit by bit, and the places that one job writes to."""

    spark: SparkSession
    folder: Path
    tables: dict[str, list[dict]]
    arrived: dict[str, list[dict]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.source, self.table, self.checkpoint, self.report = (
            str(self.folder / name)
            for name in ("source", "table", "checkpoint", "report")
        )
        self.topic = FolderTopic(str(self.folder / "topic"), "output")
        self.into_table = (self.spark, self.source, self.table, self.checkpoint)
        self.into_topic = (self.spark, self.source, self.topic, self.checkpoint)

    def add(self, table: str, rows: list[dict]) -> None:
        so_far = self.arrived.setdefault(table, [])
        complete = self.folder / f"{len(so_far):06d}.parquet"
        write_rows(complete, table, rows)
        Path(self.source).mkdir(exist_ok=True)
        complete.rename(Path(self.source) / complete.name)
        so_far.extend(rows)

    def run_in_parts(
        self,
        table: str,
        job: Callable,
        order: str | None = "seq",
        after_each: Callable = lambda: None,
    ) -> None:
        """Deliver a table in three parts, shuffled if ``order`` is None, and restart the job for each.

        The second part's batch runs twice, as it would after a crash just before its commit.
        """
        rows = list(self.tables[table])
        random.Random(0).shuffle(rows)
        rows.sort(key=lambda row: row[order] if order else 0)
        for part in range(3):
            self.add(table, rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3])
            job().awaitTermination()
            after_each()
            if part == 1:
                commits = list(Path(self.checkpoint).rglob("commits/*1*"))
                assert commits
                for commit in commits:
                    commit.unlink()

    def expected(self, query: str) -> list[tuple]:
        return list(brute_force.REFERENCE_IMPLEMENTATIONS[query](self.arrived))

    def stored(self, schema: str) -> DataFrame:
        return read_parquet(self.spark, self.table, schema)

    def published(self) -> DataFrame:
        return self.topic.read(self.spark)


def _write_in_three_batches(feed: Feed, table: str) -> None:
    """Deliver a table at once, shuffled into files that a stream takes one at a time."""
    feed.spark.conf.set(session.MAX_FILES_PER_BATCH_KEY, "1")
    for part in range(3):
        feed.add(table, feed.tables[table][part::3])


@scenario
def a_crash_in_the_final_run_loses_no_snapshot(feed):
    class Unreachable(FolderTopic):
        def publish(self, messages, batch):
            raise ConnectionError("made-up crash")

    response = {"session_id": 1, "kind": "sync", "prefix": None}
    feed.add(
        "gnmi_responses", [{**response, "seq": 1, "received_at": 0, "router": "first"}]
    )
    collector.collect_snapshots(*feed.into_topic).awaitTermination()
    unreachable = Unreachable(feed.topic.path, feed.topic.name)
    with pytest.raises(ConnectionError):
        collector.collect_snapshots(
            feed.spark, feed.source, unreachable, feed.checkpoint, final=True
        )

    feed.add(
        "gnmi_responses",
        [{**response, "seq": 2, "received_at": 10**7, "router": "second"}],
    )
    collector.collect_snapshots(*feed.into_topic, final=True)
    assert_rows_equal(feed.published().select("msg_key"), [("first",), ("second",)])


@scenario
def archive_holds_each_message_once(feed):
    feed.run_in_parts(
        "topic_messages", lambda: snapshots.archive_snapshots(*feed.into_table), None
    )
    archived = feed.spark.read.json(feed.table, snapshot_messages.ARCHIVE_SCHEMA)
    assert_rows_equal(
        archived.select("seq", "ts", "router"),
        (row[:3] for row in feed.expected("archive_snapshots")),
    )


@scenario
def alert_topic_and_report_agree(feed):
    feed.run_in_parts(
        "topic_messages",
        lambda: snapshots.raise_alerts(*feed.into_topic, feed.report),
        None,
    )
    raised = alerts.decode_alerts(feed.published()).select(
        "seq", "alert_ts", "router", "reason", "detail"
    )
    assert_rows_equal(raised, feed.expected("bgp_alert_stream"))
    reported = sorted(
        line[line.index(' {"ts":') + 1 :]
        for line in read_report_lines(Path(feed.report))
    )
    assert reported == sorted(row[-1] for row in collect_tuples(raised))


@scenario
def ingested_table_is_counted_while_it_grows(feed):
    progress = str(feed.folder / "progress")
    sizes = []

    def ingest_and_count():
        snapshots.ingest_snapshots(
            feed.spark, feed.source, feed.table, f"{feed.checkpoint}/ingest"
        ).awaitTermination()
        sizes.append((len(feed.expected("ingest_bgp_events")),))
        return snapshots.watch_ingest(
            feed.spark, feed.table, progress, f"{feed.checkpoint}/watch", feed.report
        )

    feed.run_in_parts("topic_messages", ingest_and_count, None)
    assert_rows_equal(
        feed.stored(f"seq BIGINT, {TABLE_SCHEMAS['bgp_events']}"),
        feed.expected("ingest_bgp_events"),
    )
    assert (
        collect_tuples(
            read_parquet(feed.spark, progress, snapshots.PROGRESS_SCHEMA)
            .orderBy("checked_at")
            .select("row_count")
        )
        == sizes
    )
    assert read_report_lines(Path(feed.report))[-1].endswith(f"Z rows={sizes[-1][0]}")
    for file in Path(feed.table).rglob("*.parquet"):
        keys = collect_tuples(feed.spark.read.parquet(str(file)).select("router", "ts"))
        assert keys == sorted(keys)


@scenario
def ingest_can_reset_its_table_and_store_null_times(feed):
    for seq, reset in ((1, False), (2, True)):
        feed.add(
            "topic_messages",
            [
                {
                    "seq": seq,
                    "topic": "bgp-telemetry",
                    "broker_ts": 0,
                    "payload": '{"ts": "soon"}',
                }
            ],
        )
        snapshots.ingest_snapshots(*feed.into_table, reset, True).awaitTermination()
    assert collect_tuples(feed.stored("seq BIGINT, ts TIMESTAMP")) == [(2, None)]


@scenario
def current_values_ignore_delivery_order(feed):
    def check() -> None:
        assert_rows_equal(
            subscriptions.read_current_values(feed.spark, feed.table),
            feed.expected("subscribe_current_values"),
        )

    feed.run_in_parts(
        "path_updates",
        lambda: subscriptions.keep_current_values(*feed.into_table),
        None,
        check,
    )
    request = PathRequest(["interface"], prefix="interfaces", router="hub")
    wanted = [
        row
        for row in feed.expected("subscribe_current_values")
        if row[0] == "hub" and row[1].startswith("interfaces")
    ]
    assert wanted
    assert_rows_equal(
        subscriptions.read_current_values(feed.spark, feed.table, request), wanted
    )


@scenario
def held_values_survive_restarts(feed):
    feed.run_in_parts(
        "path_updates", lambda: subscriptions.subscribe_on_change(*feed.into_table)
    )
    assert_rows_equal(
        feed.stored(subscriptions.EVENT_SCHEMA), feed.expected("subscribe_on_change")
    )


@scenario
def changes_do_not_depend_on_files_and_a_straggler_is_reported(feed):
    _write_in_three_batches(feed, "path_updates")
    subscriptions.subscribe_on_change(
        *feed.into_table, report=feed.report
    ).awaitTermination()
    expected = feed.expected("subscribe_on_change")
    feed.add(
        "path_updates",
        [dict(seq=-99, router="hub", op="update", path="a/oper-status", val="1")],
    )
    subscriptions.subscribe_on_change(
        *feed.into_table, report=feed.report
    ).awaitTermination()
    assert_rows_equal(feed.stored(subscriptions.EVENT_SCHEMA), expected)
    [line] = read_report_lines(Path(feed.report))
    assert line.startswith("hub: seq -99 came after ")


@scenario
def late_rows_revise_the_events_of_a_path_list(feed):
    def check() -> None:
        assert_rows_equal(
            subscriptions.read_path_events(feed.spark, feed.table),
            feed.expected("subscribe_path_list"),
        )

    as_text = [json.dumps(vars(subscription)) for subscription in PATH_LIST]
    feed.run_in_parts(
        "path_updates",
        lambda: subscriptions.subscribe_path_list(*feed.into_table, as_text),
        None,
        check,
    )


@scenario
def a_batch_writes_no_more_when_the_table_is_a_hundred_times_larger(feed):
    def written(rows: int) -> int:
        start = len(feed.arrived.get("path_updates", ()))
        before = set(Path(feed.table).rglob("*.parquet"))
        update = {"router": "hub", "ts_ns": 0, "op": "update"}
        feed.add(
            "path_updates",
            [
                {**update, "seq": n, "path": f"a/b{n}"}
                for n in range(start, start + rows)
            ],
        )
        subscriptions.keep_current_values(*feed.into_table).awaitTermination()
        return sum(
            file.stat().st_size
            for file in set(Path(feed.table).rglob("*.parquet")) - before
        )

    _, early, _, late = map(written, (1000, 1000, 100_000, 1000))
    assert late < 1.5 * early


@scenario
def a_followed_subscription_can_leave_out_initial_values(feed):
    rows = sorted(feed.tables["path_updates"], key=lambda row: row["seq"])
    feed.add("path_updates", rows[:300])
    query = subscriptions.subscribe_on_change(
        *feed.into_table, updates_only=True, follow=True
    )
    try:
        query.processAllAvailable()
        feed.add("path_updates", rows[300:])
        query.processAllAvailable()
    finally:
        query.stop()
    expected = (
        row for row in feed.expected("subscribe_on_change") if row[4] != "initial"
    )
    assert_rows_equal(feed.stored(subscriptions.EVENT_SCHEMA), expected)


@scenario
def late_rows_revise_samples(feed):
    feed.run_in_parts(
        "path_updates", lambda: subscriptions.subscribe_sampled(*feed.into_table), None
    )
    assert_rows_equal(
        subscriptions.read_samples(feed.spark, feed.table),
        feed.expected("subscribe_sampled"),
    )


@scenario
def a_late_poll_never_replaces_a_newer_one(feed):
    feed.spark.conf.set(session.MAX_FILES_PER_BATCH_KEY, "1")
    for seq, (ts, state) in enumerate(
        ((5, "idle"), (9, " connect "), (7, "active"), (10, " "))
    ):
        feed.add(
            "state_polls",
            [{"seq": seq, "router": "r", "neighbor": "n", "ts": ts, "state": state}],
        )
    query = subscriptions.keep_latest_states(*feed.into_table)
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert collect_tuples(subscriptions.read_latest_states(feed.spark, feed.table)) == [
        ("r", "n", "CONNECT", 9, 1)
    ]


@scenario
def new_state_files_are_loaded_once(feed):
    device = Path(feed.source) / "edge 1"
    device.mkdir(parents=True)
    for state in ("IDLE", "ACTIVE"):
        (device / f"{state}.csv").write_text(
            f"timestamp,neighbor-ip,session-state\n2025-01-01T00:00:00Z,n,{state}\n"
        )
        follow_files(
            feed.spark, feed.source, "state_csv", feed.table, feed.checkpoint
        ).awaitTermination()
    expected = [
        ("edge 1", odd_tables.NEW_YEAR_US, state) for state in ("IDLE", "ACTIVE")
    ]
    assert_rows_equal(
        feed.stored("router STRING, ts TIMESTAMP, state STRING"), expected
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check(play: Callable) -> None:
        play(
            Feed(
                create_isolated_session(spark, {}),
                root / play.__name__,
                load_tables(odd_dir),
            )
        )

    with background.started(request, check) as futures:
        yield futures


@pytest.mark.parametrize("play", SCENARIOS)
def test_scenario(request, outcomes, play):
    outcomes[request.node.nodeid].result()
