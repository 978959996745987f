"""Tests that the change request audit trail processes only the config captures it needs."""

import json

import pytest

from peerscope import session
from peerscope.operators import configs
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    create_isolated_session,
    collect_tuples,
)


def compute_request_diffs(spark, rows: list[tuple]):
    encoded_rows = [
        (*row, None if value is None else json.dumps(value)) for *row, value in rows
    ]
    schema = "seq BIGINT, device STRING, request_id BIGINT, op STRING, path STRING, val STRING"
    return configs.diff_requests(spark.createDataFrame(encoded_rows, schema))


def test_only_baseline_capture_is_matched_with_deletes(spark, monkeypatch):
    recorded_inputs = []
    original_with_next_delete = configs.with_next_delete

    def spy_with_next_delete(values_df, deletes_df, *args):
        recorded_inputs.extend(
            sorted(collect_tuples(df.select("request_id", "path")))
            for df in (values_df, deletes_df)
        )
        return original_with_next_delete(values_df, deletes_df, *args)

    monkeypatch.setattr(configs, "with_next_delete", spy_with_next_delete)
    captures = [
        (request_id, "d", request_id, "get", "/system", {"mtu": request_id})
        for request_id in (1, 2, 3, 5, 6)
    ]
    assert_rows_equal(
        compute_request_diffs(
            spark, [*captures, (4, "d", 4, "delete", "/system", None)]
        ),
        [("d", 4, "system/mtu", "-", "3")],
    )
    assert recorded_inputs == [[(3, "system/mtu")], [(4, "system")]]


@pytest.mark.parametrize(
    "settings", [{}, {**LARGE_DATA_CONF, session.HOT_GROUP_ROWS_KEY: 3}]
)
def test_handles_null_keys_duplicates_and_captures_between_requests(spark, settings):
    rows = [
        (1, None, 1, "update", "/a", "no device"),
        (2, "d", None, "get", "/", {"a": "first", "b": "not captured again"}),
        (3, "d", 1, "update", "/a", "second"),
        (None, "d", 1, "get", "/", {"a": "third"}),
        (5, "d", 2, "unknown", "/a", "ignored"),
        (6, "d", 3, None, "/a", "ignored"),
        (7, "d", 4, "replace", "/a", None),
        (8, "d", 5, "replace", "/", {"c": "kept"}),
        (9, "d", 6, "get", "/", {"c": "kept"}),
        (10, "d", 7, "get", "/", None),
        (11, "d", 8, "update", "/c", "kept"),
        (12, "never captured", 1, "update", "/a", "only"),
        (13, "never changed", 1, "get", "/a", "only"),
    ]
    expected = [
        ("d", 1, "a", "-", "first"),
        ("d", 1, "a", "+", "second"),
        ("d", 5, "a", "-", "third"),
        ("d", 5, "c", "+", "kept"),
        ("d", 8, "c", "+", "kept"),
        ("never captured", 1, "a", "+", "only"),
    ]
    assert_rows_equal(
        compute_request_diffs(create_isolated_session(spark, settings), rows * 2),
        expected,
    )
