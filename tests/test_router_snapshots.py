"""Tests that snapshot rebuilding applies expensive steps only to the rows that need them."""

import pytest

from peerscope import session
from peerscope.operators import ordered, router_snapshots
from peerscope.schemas import TABLE_SCHEMAS
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    create_isolated_session,
    collect_tuples,
)


def state(
    seq: int | None,
    router: str | None,
    ts_seconds: int,
    address: str,
    value: str = "UP",
) -> tuple:
    path = f"bgp/neighbor[neighbor-address={address}]/state/session-state"
    return seq, router, ts_seconds * 10**9, "update", path, f'"{value}"'


def delete(seq: int, router: str | None, ts_seconds: int, path: str | None) -> tuple:
    return seq, router, ts_seconds * 10**9, "delete", path, None


def run_snapshot_rebuild(spark, rows: list[tuple]):
    snapshots = router_snapshots.rebuild_snapshots(
        spark.createDataFrame(rows, TABLE_SCHEMAS["path_updates"])
    )
    return snapshots.select(
        "router",
        snapshots.snapshot_ts.cast("long"),
        "seq",
        router_snapshots.format_neighbors(),
    )


def test_only_readings_active_at_delete_time_are_matched_with_deletes(
    spark, monkeypatch
):
    matched_seqs = []
    original_with_next_delete = router_snapshots.with_next_delete

    def spy_with_next_delete(readings, *args):
        matched_seqs.extend(collect_tuples(readings.select("seq")))
        return original_with_next_delete(readings, *args)

    monkeypatch.setattr(router_snapshots, "with_next_delete", spy_with_next_delete)
    rows = [
        *(state(tick, "r", 3 * tick, "a") for tick in range(10)),
        delete(99, "r", 13, "bgp"),
    ]
    unaffected = (("r", 3 * tick + 3, tick, "a=UP") for tick in range(10) if tick != 4)
    assert_rows_equal(
        run_snapshot_rebuild(spark, rows), [*unaffected, ("r", 15, 99, "")]
    )
    assert matched_seqs == [(4,)]


@pytest.mark.parametrize(("neighbors", "ticks", "cut_scans"), [(30, 3, 0), (1, 60, 2)])
def test_skew_split_depends_on_tick_count_not_neighbor_count(
    spark, monkeypatch, neighbors, ticks, cut_scans
):
    calls = []
    original_with_carried = ordered._with_carried
    monkeypatch.setattr(
        ordered,
        "_with_carried",
        lambda *args: calls.append(args) or original_with_carried(*args),
    )
    rows = [
        state(tick * neighbors + n, "r", 3 * tick, f"n{n}")
        for tick in range(ticks)
        for n in range(neighbors)
    ]
    assert (
        run_snapshot_rebuild(
            create_isolated_session(spark, {session.HOT_GROUP_ROWS_KEY: 20}), rows
        ).count()
        == ticks
    )
    assert len(calls) == cut_scans


@pytest.mark.parametrize(
    "settings", [{}, {**LARGE_DATA_CONF, session.HOT_GROUP_ROWS_KEY: 1}]
)
def test_handles_null_keys_and_duplicate_rows(spark, settings):
    rows = [
        state(1, None, 0, "a"),
        state(2, None, 3, "b"),
        delete(3, None, 6, "bgp/neighbor[neighbor-address=a]/state/session-state"),
        state(None, "", 0, "c"),
        state(20, "r", 0, "a", "LATE"),
        state(4, "r", 1, "a"),
        delete(5, "r", 3, "bgp"),
        state(6, "r", 4, "b"),
        state(7, "r", 6, "a", "DOWN"),
        delete(8, "r", 9, "bgp/neighbor[neighbor-address=b]"),
        delete(9, "r", 12, None),
        (10, "r", None, "delete", "bgp", None),
    ]
    expected = [
        (None, 3, 1, "a=UP"),
        (None, 6, 2, "a=UP;b=UP"),
        (None, 9, 3, "b=UP"),
        ("", 3, None, "c=UP"),
        ("r", 3, 4, "a=UP"),
        ("r", 6, 6, "b=UP"),
        ("r", 9, 7, "a=DOWN;b=UP"),
        ("r", 12, 8, "a=DOWN"),
    ]
    assert_rows_equal(
        run_snapshot_rebuild(create_isolated_session(spark, settings), rows * 2),
        expected,
    )
