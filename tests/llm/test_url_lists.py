"""Tests for URL allowlists and blocklists. All hosts and lists are synthetic."""

import random
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import timestamp_micros

from peerscope.llm import url_lists
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.samples import with_conflicting_columns

PATTERNS = [
    "example.org",
    "A.example.org.",
    "http://a.example.org/x/",
    "example.org/x/y",
    "example.net",
    "",
    None,
]
URLS = [
    *(
        f"https://{subdomain}example.org{path}"
        for subdomain in ("", "b.a.")
        for path in ("", "/x?y", "/xy", "//x/y/z")
    ),
    "http://example.org@Example.NET:80/#example.org",
    "https://notexample.org/x",
    "https://example.org" + "/x" * 5000,
    "",
    None,
]


def tables(spark, captures, entries):
    captures_df = spark.createDataFrame(
        captures, "page_id LONG, url STRING, fetched_at LONG"
    )
    entries_df = spark.createDataFrame(
        entries,
        "list_name STRING, pattern STRING, action STRING, listed_at LONG, expires_at LONG",
    )
    for df in (captures_df, entries_df):
        timestamp_cols = {
            name: timestamp_micros(name) for name in df.columns if name.endswith("_at")
        }
        yield with_conflicting_columns(df.withColumns(timestamp_cols))


def split_host_and_path(url: str | None) -> tuple[tuple, tuple]:
    parts = urlsplit(url if "://" in (url or "") else f"//{url or ''}")
    return tuple(filter(None, reversed((parts.hostname or "").split(".")))), tuple(
        filter(None, parts.path.split("/"))
    )


def reference_filter_decision(
    url: str | None, fetched_at: int | None, entries: list[tuple]
) -> tuple:
    (labels, path), latest = split_host_and_path(url), {}
    for list_name, pattern, action, listed_at, expires_at in entries:
        domain, prefix = split_host_and_path(pattern)
        is_match = (
            domain and labels[: len(domain)] == domain and path[: len(prefix)] == prefix
        )
        if (
            is_match
            and None not in (fetched_at, listed_at)
            and listed_at <= fetched_at
            and action in ("allow", "block", "remove")
        ):
            key, entry = (len(prefix), len(domain), list_name or ""), (
                listed_at,
                action,
                99 if expires_at is None else expires_at,
            )
            latest[key] = max(latest.get(key, entry), entry)
    active_actions = {
        key: action
        for key, (_, action, end) in latest.items()
        if action != "remove" and fetched_at < end
    }
    active_rules = [
        (*key[:2], action, key[2]) for key, action in active_actions.items()
    ]
    *_, action, list_name = max(active_rules, default=(None, None))
    return action == "block", len(active_rules), list_name, action


@pytest.mark.parametrize("session", ["spark", "cutting"])
def test_classify_urls_matches_brute_force(request, session):
    rng = random.Random(0)
    timestamps = [*range(8), None]
    actions = ["allow", "block", "block", "remove", "?", None]
    choices = (
        ["ads", "spam", None],
        PATTERNS,
        actions,
        timestamps,
        timestamps + [None] * 9,
    )
    entries = [tuple(map(rng.choice, choices)) for _ in range(70)]
    captures = [
        (i % 50 or None, url, fetched_at)
        for i, url in enumerate(URLS)
        for fetched_at in timestamps
    ]
    captures += captures[:20]
    classified_df = url_lists.classify_urls(
        *tables(request.getfixturevalue(session), captures, entries + entries[:9])
    )
    expected = [
        (*capture, *reference_filter_decision(*capture[1:], entries))
        for capture in captures
    ]
    assert {row[-1] for row in expected} == {"allow", "block", None}
    assert_rows_equal(classified_df.drop("pattern", "valid_from", "valid_to"), expected)


def test_paths_are_normalized_before_matching(spark):
    listed_paths = ["/x/y", "/caf%C3%A9", "/a+b", "/old/../100%", "/%E9"]
    blocked = [
        "/%78/y",
        "/x%2Fy",
        "/./x/./y",
        "/../x/y",
        "/a/b/c/../../%2e%2E/x/y",
        "/%78/y/%zz",
        "/%78/y/%FF",
    ]
    blocked += [
        "/café",
        "/caf%c3%a9",
        "/a%2Bb",
        "/100%25",
        "/%E9",
        "/a" * 100_000 + "/.." * 100_000 + "/x/y",
    ]
    allowed = [
        "/x/y/..",
        "/x/y/z/../../w",
        "/x/.../y",
        "/%2578/y",
        "/a%20b",
        "/old",
        "/%E8",
    ]
    captures = [
        (page_id, f"https://example.org{path}", 1)
        for page_id, path in enumerate(blocked + allowed)
    ]
    entries = [("ads", f"example.org{path}", "block", 0, None) for path in listed_paths]
    classified_df = url_lists.classify_urls(*tables(spark, captures, entries))
    assert_rows_equal(
        classified_df.select("page_id", "blocked"),
        enumerate([True] * len(blocked) + [False] * len(allowed)),
    )


def test_validity_intervals_are_disjoint(spark):
    events = [
        ("block", 1, None),
        ("remove", 3, None),
        ("block", 5, 7),
        ("allow", 8, 20),
        ("block", 9, None),
    ]
    _, entries_df = tables(
        spark, [], [("ads", "Example.org/", *event) for event in events]
    )
    expected = [("block", 1, 3), ("block", 5, 7), ("allow", 8, 9), ("block", 9, None)]
    assert_rows_equal(
        url_lists.validity_intervals(entries_df),
        [("ads", "example.org", *interval) for interval in expected],
    )


def test_empty_tables(spark):
    assert url_lists.classify_urls(
        *tables(spark, [], [("ads", "example.org", "block", 0, None)])
    ).isEmpty()
    assert collect_tuples(
        url_lists.classify_urls(*tables(spark, [(1, "example.org", 0)], [])).select(
            "blocked"
        )
    ) == [(False,)]
