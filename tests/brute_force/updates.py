"""Brute-force reference implementations of the update log queries."""

from itertools import pairwise

from tests.brute_force.formats import (
    WHITESPACE,
    format_canonical_path,
    parse_path_elements,
    group_by,
    extract_interface,
    is_in_subtree,
    iso_micros,
    load,
    extract_neighbor,
    parse_path,
    parse_reading,
    format_snapshot,
)

SECOND_NS = 10**9


def _get_path_updates(tables, *ops, timed=False):
    """Return rows for the given operations with parsed path elements, in arrival order.

    If ``timed``, drop rows without a timestamp or path and sort by event time first.
    """
    rows = [
        {**row, "elements": parse_path_elements(row["path"])}
        for row in tables["path_updates"]
        if row["op"] in ops
    ]
    if timed:
        rows = [row for row in rows if row["ts_ns"] is not None and row["elements"]]
    return sorted(rows, key=lambda row: (row["ts_ns"] if timed else 0, row["seq"]))


def _iter_readings(tables, *kinds, timed=False):
    for row in _get_path_updates(tables, "update", timed=timed):
        if (reading := parse_reading(row["elements"], load(row["val"]))) and reading[
            0
        ] in kinds:
            yield {**row, "kind": reading[0], "name": reading[1], "value": reading[2]}


def _series_key(row):
    return row["router"], format_canonical_path(row["elements"])


def _replay_updates(rows):
    for router_rows in group_by(rows, lambda row: row["router"]).values():
        state = {}
        for row in router_rows:
            if row["op"] == "update":
                state[row["elements"]] = row
            else:
                state = {
                    path: update
                    for path, update in state.items()
                    if not is_in_subtree(path, row["elements"])
                }
        yield from state.values()


def _sample_by_interval(rows):
    for (router, path), series in group_by(rows, _series_key).items():
        latest_by_interval = {
            row["ts_ns"] // (10 * SECOND_NS) * 10**7: row for row in series
        }
        yield [
            (router, path, start, row["ts_ns"], row["val"])
            for start, row in latest_by_interval.items()
        ]


def expected_index_paths(tables):
    for row in tables["path_updates"]:
        if row["path"] is not None:
            origin, elements = parse_path(row["path"])
            names = [name for name, _ in elements]
            segments = [
                name + (f"[{','.join(map('='.join, keys))}]" if keys else "")
                for name, keys in elements
            ]
            path_formats = [None] * 4
            if names:
                path_formats = [
                    names[-1],
                    format_canonical_path(elements),
                    "/".join(names),
                    "/" + "/".join(segments),
                ]
            yield row["seq"], origin, len(elements), sum(
                len(keys) for _, keys in elements
            ), *path_formats


def expected_tag_entities(tables):
    for row in _get_path_updates(tables, "update", "delete"):
        tags = [
            ("neighbor", extract_neighbor(row["elements"])),
            ("interface", extract_interface(row["elements"])),
        ]
        yield row["seq"], row["router"], *next(
            (tag for tag in tags if tag[1] is not None), ("unknown", "unknown")
        )


def expected_select_subtrees(tables):
    requests = [
        parse_path_elements("interfaces/interface[name=Ethernet1]"),
        parse_path_elements(
            "network-instances/network-instance[name=default]/protocols/protocol[name=BGP]/bgp/neighbors/neighbor"
        ),
    ]
    for row in _get_path_updates(tables, "update"):
        elements = row["elements"]
        matches = any(
            len(elements) >= len(request)
            and all(
                pattern[0] == element[0] and set(pattern[1]) <= set(element[1])
                for pattern, element in zip(request, elements)
            )
            for request in requests
        )
        if matches and any(name in ("state", "operational") for name, _ in elements):
            yield row["seq"], row["router"], row["ts_ns"], format_canonical_path(
                elements
            ), row["val"]


def expected_session_states_to_csv(tables):
    for row in _iter_readings(tables, "state"):
        ts = None if row["ts_ns"] is None else row["ts_ns"] // 1000
        yield row["seq"], row["router"], ts, row["name"], row["value"].upper()


def expected_interface_counters(tables):
    for row in _iter_readings(tables, "in", "out"):
        yield row["seq"], row["router"], row["ts_ns"], row["name"], row["kind"], row[
            "value"
        ]


def expected_last_counter_points(tables):
    for series_key, rows in group_by(
        _iter_readings(tables, "in"), lambda row: (row["router"], row["name"])
    ).items():
        for row_number, row in enumerate(rows[-50:], 1):
            yield *series_key, row_number, row["seq"], row["ts_ns"], row["value"]


def expected_interface_throughput(tables):
    readings = _iter_readings(tables, "in", "out", timed=True)
    for series_key, rows in group_by(
        readings, lambda row: (row["router"], row["name"], row["kind"])
    ).items():
        pairs = pairwise({row["ts_ns"]: row["value"] for row in rows}.items())
        for hour, hour_pairs in group_by(
            pairs, lambda pair: pair[1][0] // (3600 * SECOND_NS)
        ).items():
            valid_deltas = [
                (end - start, new - old)
                for (start, old), (end, new) in hour_pairs
                if new >= old
            ]
            elapsed = sum(delta[0] for delta in valid_deltas)
            octets = sum(delta[1] for delta in valid_deltas)
            rate = octets * 8e9 / elapsed if elapsed else None
            yield *series_key, hour * 3600 * 10**6, len(hour_pairs) - len(
                valid_deltas
            ), octets, elapsed, rate


def expected_state_as_of(tables):
    events = _get_path_updates(tables, "update", "delete", timed=True)
    for as_of_us in map(
        iso_micros,
        ("2025-01-01T00:00:00Z", "2025-01-01T12:00:00Z", "2025-01-02T00:00:00Z"),
    ):
        for row in _replay_updates(
            row for row in events if row["ts_ns"] <= as_of_us * 1000
        ):
            yield as_of_us, *_series_key(row), row["val"], row["ts_ns"]


def expected_subscribe_current_values(tables):
    for row in _replay_updates(
        _get_path_updates(tables, "update", "delete", timed=True)
    ):
        yield *_series_key(row), row["val"], row["ts_ns"], row["seq"]


def expected_history_range(tables):
    start, end = (
        iso_micros(day + "T00:00:00Z") * 1000 for day in ("2025-01-01", "2025-01-02")
    )
    rows = [
        row
        for row in _get_path_updates(tables, "update", "delete")
        if row["ts_ns"] is not None and start <= row["ts_ns"] < end
    ]
    for router, events in group_by(
        sorted(rows, key=lambda row: row["ts_ns"]), lambda row: row["router"]
    ).items():
        for row_number, row in enumerate(events, 1):
            yield router, row_number, row["seq"], row["ts_ns"], row[
                "op"
            ], format_canonical_path(row["elements"]) or None, row["val"]


def expected_changes_with_heartbeat(tables):
    for series_key, rows in group_by(
        _get_path_updates(tables, "update", timed=True), _series_key
    ).items():
        for prev, row in pairwise([None, *rows]):
            if prev is None:
                cause = "first"
            elif prev["val"] != row["val"]:
                cause = "change"
            elif prev["ts_ns"] // (60 * SECOND_NS) != row["ts_ns"] // (60 * SECOND_NS):
                cause = "heartbeat"
            else:
                continue
            yield row["seq"], *series_key, row["ts_ns"], row["val"], cause


def expected_sample_updates(tables):
    for samples in _sample_by_interval(_get_path_updates(tables, "update", timed=True)):
        yield from (
            sample
            for prev, sample in pairwise([None, *samples])
            if not prev or prev[-1] != sample[-1]
        )


def expected_subscribe_sampled(tables):
    rows = _get_path_updates(tables, "update", timed=True)
    matching_rows = (
        row
        for row in rows
        if (row["elements"][0][0], row["elements"][-1][0])
        == ("interfaces", "in-octets")
    )
    for samples in _sample_by_interval(matching_rows):
        yield from samples


def expected_subscribe_on_change(tables):
    for router, rows in group_by(
        _get_path_updates(tables, "update", "delete"), lambda row: row["router"]
    ).items():
        state = {}
        for row in rows:
            elements = row["elements"]
            if elements and row["op"] == "delete":
                for path in [path for path in state if is_in_subtree(path, elements)]:
                    del state[path]
                    yield row["seq"], format_canonical_path(path), router, row[
                        "ts_ns"
                    ], "delete", None
            elif elements and elements[-1][0] in ("session-state", "oper-status"):
                if elements not in state or state[elements] != row["val"]:
                    event = "change" if elements in state else "initial"
                    yield row["seq"], format_canonical_path(elements), router, row[
                        "ts_ns"
                    ], event, row["val"]
                state[elements] = row["val"]


def expected_rebuild_snapshots(tables):
    for router, rows in group_by(
        _get_path_updates(tables, "update", "delete", timed=True),
        lambda row: row["router"],
    ).items():
        state, snapshots = {}, {}
        for row in rows:
            if row["op"] == "delete":
                state = {
                    entity: entry
                    for entity, entry in state.items()
                    if not is_in_subtree(entry[0], row["elements"])
                }
            elif reading := parse_reading(row["elements"], load(row["val"])):
                state[reading[:2]] = (row["elements"], reading[2])
            else:
                continue
            snapshots[row["ts_ns"] // (3 * SECOND_NS) + 1] = {
                entity: value for entity, (_, value) in state.items()
            }
        for bucket, values in snapshots.items():
            yield router, bucket * 3 * 10**6, *format_snapshot(values)


def expected_poll_update_disagreements(tables):
    updates = group_by(
        _iter_readings(tables, "state", timed=True),
        lambda row: (row["router"], row["name"]),
    )
    for poll in tables["state_polls"]:
        state = (poll["state"] or "").strip(WHITESPACE).upper()
        if state and poll["ts"] is not None:
            prior_updates = [
                row
                for row in updates[poll["router"], poll["neighbor"]]
                if row["ts_ns"] <= poll["ts"] * 1000
            ]
            if (
                prior_updates
                and (reported := prior_updates[-1]["value"].strip(WHITESPACE).upper())
                != state
            ):
                yield poll["seq"], poll["router"], poll["neighbor"], poll[
                    "ts"
                ], state, reported, prior_updates[-1]["ts_ns"]


def exact_series_cardinality(tables):
    rows = (row for row in _get_path_updates(tables, "update") if row["elements"])
    updates_by_leaf = group_by(rows, lambda row: row["elements"][-1][0])
    return {
        leaf: (len(updates), len(set(map(_series_key, updates))))
        for leaf, updates in updates_by_leaf.items()
    }


def _iter_series_events(rows, sampled, emit_unchanged, emit_heartbeats):
    rows = (
        list({row["ts_ns"] // (10 * SECOND_NS): row for row in rows}.values())
        if sampled
        else rows
    )
    for prev, row in pairwise([{"op": None}, *rows]):
        if row["op"] == "delete":
            event = prev["op"] == "update" and "delete"
        elif prev["op"] != "update":
            event = "initial"
        elif row["val"] != prev["val"]:
            event = "change"
        elif emit_heartbeats and row["ts_ns"] // (30 * SECOND_NS) != prev["ts_ns"] // (
            30 * SECOND_NS
        ):
            event = "heartbeat"
        else:
            event = emit_unchanged and "sample"
        if event:
            yield row["seq"], row["ts_ns"], event, (
                None if event == "delete" else row["val"]
            )


def expected_subscribe_path_list(tables):
    subscriptions = [
        (
            "interfaces/interface[name=Ethernet1]/state/counters/in-octets",
            True,
            True,
            False,
        ),
        ("interfaces/interface[name=Ethernet1]/state/oper-status", False, False, False),
        ("interfaces", True, False, True),
        ("network-instances", False, False, True),
    ]
    deletes = group_by(
        _get_path_updates(tables, "delete", timed=True), lambda row: row["router"]
    )
    for (router, path), rows in group_by(
        _get_path_updates(tables, "update", timed=True), _series_key
    ).items():
        elements = rows[0]["elements"]
        changelog = rows + [
            row for row in deletes[router] if is_in_subtree(elements, row["elements"])
        ]
        changelog.sort(key=lambda row: (row["ts_ns"], row["seq"]))
        for subscription_id, (request_path, *settings) in enumerate(subscriptions, 1):
            request = parse_path_elements(request_path)
            if len(elements) >= len(request) and all(
                a[0] == b[0] and {*a[1]} <= {*b[1]} for a, b in zip(request, elements)
            ):
                yield from (
                    (subscription_id, router, path, *event)
                    for event in _iter_series_events(changelog, *settings)
                )
