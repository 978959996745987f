"""Reference implementations of the device configuration queries."""

from collections import Counter
from itertools import pairwise

from tests.brute_force.formats import (
    INVALID,
    WHITESPACE,
    JsonNumber,
    format_canonical_path,
    compact,
    parse_path_elements,
    group_by,
    is_in_subtree,
    load,
    extract_neighbor,
    text,
)


def _strip_module_prefix(name):
    return name.split(":", 1)[-1]


def _path(row):
    return tuple(
        (
            _strip_module_prefix(name),
            tuple(sorted((_strip_module_prefix(key), value) for key, value in keys)),
        )
        for name, keys in parse_path_elements(row["path"])
    )


def _flatten(path, value):
    if isinstance(value, dict):
        for name, item in value.items():
            yield from _flatten((*path, (_strip_module_prefix(name), ())), item)
    elif isinstance(value, list) and any(isinstance(entry, dict) for entry in value):
        for entry in (entry for entry in value if isinstance(entry, dict)):
            keys = dict(path[-1][1])
            keys.update(
                (_strip_module_prefix(name), text(item))
                for name, item in entry.items()
                if isinstance(item, str | bool | JsonNumber)
            )
            yield from _flatten(
                (*path[:-1], (path[-1][0], tuple(sorted(keys.items())))), entry
            )
    elif isinstance(value, list):
        if value:
            yield path, compact(value)
    elif value is not None and value is not INVALID:
        yield path, text(value)


def _iter_devices(tables):
    """Yield (device, log rows, captures), where captures are (request ID, leaves) pairs, oldest first."""
    log = sorted(tables["config_log"], key=lambda row: (row["request_id"], row["seq"]))
    for device, rows in group_by(log, lambda row: row["device"]).items():
        requests = group_by(
            (row for row in rows if row["op"] == "get"), lambda row: row["request_id"]
        )
        captures = [
            (
                request_id,
                dict(
                    leaf
                    for row in fragments
                    for leaf in _flatten(_path(row), load(row["val"]))
                ),
            )
            for request_id, fragments in requests.items()
        ]
        yield device, rows, captures


def _diff_leaves(before, after):
    for sign, leaves, other_leaves in (("-", before, after), ("+", after, before)):
        yield from (
            (format_canonical_path(path), sign, value)
            for path, value in leaves.items()
            if other_leaves.get(path) != value
        )


def _apply_requests(leaves, requests):
    after, op_order = dict(leaves), ["delete", "replace", "update"]
    changes = [row for row in requests if row["op"] in op_order]
    for row in sorted(
        changes,
        key=lambda row: (row["request_id"], op_order.index(row["op"]), row["seq"]),
    ):
        value = None if row["op"] == "delete" else load(row["val"])
        if row["op"] != "update" and value is not INVALID:
            after = {
                path: leaf
                for path, leaf in after.items()
                if not is_in_subtree(path, _path(row))
            }
        after.update(_flatten(_path(row), value))
    return after


def _iter_applied_configs(tables):
    for device, rows, captures in _iter_devices(tables):
        last_capture_id, before = captures[-1] if captures else (float("-inf"), {})
        yield device, before, _apply_requests(
            before, (row for row in rows if row["request_id"] > last_capture_id)
        )


def expected_config_request_diff(tables):
    for device, rows, captures in _iter_devices(tables):
        before = {}
        for request_id, request in group_by(
            rows, lambda row: row["request_id"]
        ).items():
            after = _apply_requests(before, request)
            yield from (
                (device, request_id, *diff) for diff in _diff_leaves(before, after)
            )
            before = dict(captures).get(request_id, after)


def expected_configured_peer_audit(tables):
    latest_configs = {
        device: captures[-1][1]
        for device, _, captures in _iter_devices(tables)
        if captures
    }
    configured_peers = {
        (device, extract_neighbor(path))
        for device, leaves in latest_configs.items()
        for path in leaves
    }
    valid_polls = [
        poll
        for poll in tables["state_polls"]
        if poll["ts"] is not None
        and poll["neighbor"] not in (None, "unknown")
        and (poll["state"] or "").strip(WHITESPACE)
    ]
    latest_polls = {
        (poll["router"], poll["neighbor"]): (
            poll["state"].strip(WHITESPACE).upper(),
            poll["ts"],
        )
        for poll in sorted(valid_polls, key=lambda poll: (poll["ts"], poll["seq"]))
    }
    for session in {
        session for session in configured_peers if session[1] is not None
    } | latest_polls.keys():
        state, ts = latest_polls.get(session, (None, None))
        findings = {
            "no_capture": session[0] not in latest_configs,
            "not_configured": session not in configured_peers,
            "never_polled": state is None,
            "down": state != "ESTABLISHED",
        }
        yield *session, next(filter(findings.get, findings), "ok"), state, ts


def expected_config_leaves(tables):
    for device, _, captures in _iter_devices(tables):
        for request_id, leaves in captures:
            yield from (
                (device, request_id, format_canonical_path(path), value)
                for path, value in leaves.items()
            )


def expected_config_diff(tables):
    for device, _, captures in _iter_devices(tables):
        for (_, before), (request_id, after) in pairwise(captures):
            yield from (
                (device, request_id, *diff) for diff in _diff_leaves(before, after)
            )


def expected_apply_config_changes(tables):
    for device, _, after in _iter_applied_configs(tables):
        yield from (
            (device, format_canonical_path(path), value)
            for path, value in after.items()
        )


def expected_config_change_preview(tables):
    for device, before, after in _iter_applied_configs(tables):
        yield from ((device, *diff) for diff in _diff_leaves(before, after))


def expected_config_drift(tables):
    latest_configs = {
        device: captures[-1][1]
        for device, _, captures in _iter_devices(tables)
        if captures
    }
    for (path, value), count in Counter(
        leaf for leaves in latest_configs.values() for leaf in leaves.items()
    ).items():
        for device, leaves in (
            latest_configs.items() if 2 * count > len(latest_configs) else ()
        ):
            if leaves.get(path) != value:
                yield device, format_canonical_path(path), value, leaves.get(
                    path
                ), count
