"""Reference implementations of the queries on raw gNMI subscription responses."""

import base64
import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.brute_force.formats import (
    INVALID,
    WHITESPACE,
    JsonNumber,
    format_canonical_path,
    compact,
    default,
    group_by,
    load,
    extract_neighbor,
    parse_reading,
    format_snapshot,
)

SECOND_US = 10**6


def _get_path_elements(message):
    elements = (message or {}).get("elem") or []
    return tuple(
        (element["name"], tuple(sorted(dict(element["key"] or ()).items())))
        for element in elements
    )


def _get_full_paths(response, name):
    entries = (response[name] or []) if response["kind"] == "update" else []
    return [
        _get_path_elements(response["prefix"]) + _get_path_elements(entry)
        for entry in entries
    ]


def _iter_updates(response):
    """Yield (position, full path, value type, value) for each update in a response."""
    for pos, elements in enumerate(_get_full_paths(response, "updates"), 1):
        fields = (response["updates"][pos - 1]["val"] or {}).items()
        yield pos, elements, *next(
            ((name[:-4], item) for name, item in fields if item is not None),
            ("none", None),
        )


def _iter_all_updates(tables):
    return (
        (response, *update)
        for response in tables["gnmi_responses"]
        for update in _iter_updates(response)
    )


def _to_number(kind, content):
    if kind == "decimal":
        return Decimal(content["digits"]).scaleb(-content["precision"])
    return Decimal(repr(content)) if kind == "double" else None


def _value_to_text(kind, content):
    if kind in ("json", "json_ietf"):
        value = load(content)
        return value if value is None or isinstance(value, str) else content or None
    if (number := _to_number(kind, content)) is not None:
        if not math.isfinite(number):
            return None
        return f"{number.quantize(Decimal('0.000001'), ROUND_HALF_UP, Context(prec=400)):zf}"
    if kind == "bytes":
        return base64.b64encode(content).decode()
    if kind in ("bool", "leaflist"):
        return compact(content)
    return None if content is None else str(content)


def _parse_typed_reading(elements, kind, content):
    if kind in ("json", "json_ietf"):
        return parse_reading(elements, load(content))
    if kind in ("int", "uint"):
        return parse_reading(elements, JsonNumber(str(content)))
    return parse_reading(elements, content) if kind in ("string", "ascii") else None


def _build_snapshots(tables, get_snapshot_times):
    responses = sorted(tables["gnmi_responses"], key=lambda response: response["seq"])
    for session, session_responses in group_by(
        responses, lambda response: (response["router"], response["session_id"])
    ).items():
        readings = [
            (response["received_at"], _parse_typed_reading(*update[1:]))
            for response in session_responses
            for update in _iter_updates(response)
        ]
        for snapshot_ts in get_snapshot_times(
            [response["received_at"] for response in session_responses]
        ):
            yield *session, snapshot_ts, {
                reading[:2]: reading[2]
                for ts, reading in readings
                if reading and ts < snapshot_ts
            }


def _bucket_ends(times):
    return {(ts // (3 * SECOND_US) + 1) * 3 * SECOND_US for ts in times}


def expected_flatten_notifications(tables):
    for response in tables["gnmi_responses"]:
        prefix = response["prefix"] or {}
        rows = [
            (op, path)
            for op in ("delete", "update")
            for path in _get_full_paths(response, op + "s")
        ]
        for pos, (op, path) in enumerate(
            [("sync", ())] if response["kind"] == "sync" else rows, 1
        ):
            metadata = (
                response["seq"],
                pos,
                response["router"],
                response["ts_ns"] or 0,
                op,
            )
            is_atomic = bool(response["is_atomic"])
            yield *metadata, prefix.get("origin"), prefix.get(
                "target"
            ), format_canonical_path(path) or None, is_atomic


def _value_to_json(kind, content):
    if kind in ("json", "json_ietf"):
        return (
            (compact(content) if load(content) is INVALID else content)
            if content
            else None
        )
    if (number := _to_number(kind, content)) is not None:
        fixed_point = f"{number.normalize():f}"
        return (
            (fixed_point if "." in fixed_point else f"{fixed_point}.0")
            if math.isfinite(number)
            else None
        )
    if kind in ("int", "uint"):
        return str(content)
    return (
        None
        if content is None
        else compact(base64.b64encode(content).decode() if kind == "bytes" else content)
    )


def expected_responses_to_update_log(tables):
    seq = 0
    for response in sorted(
        tables["gnmi_responses"], key=lambda response: response["seq"]
    ):
        ts_ns = response["ts_ns"]
        rows = [
            (ts_ns, "delete", path, None)
            for path in _get_full_paths(response, "deletes")
        ]
        rows += [
            (ts_ns, "update", path, _value_to_json(*value))
            for _, path, *value in _iter_updates(response)
        ]
        rows += [(None, "sync", (), None)] * (response["kind"] == "sync")
        for pos, (ts_ns, op, path, val) in enumerate(rows, 1):
            yield (seq := seq + 1), response[
                "router"
            ], ts_ns, op, format_canonical_path(path) or None, val, response["seq"], pos


def expected_decode_values(tables):
    for response, pos, _, kind, content in _iter_all_updates(tables):
        text_value = _value_to_text(kind, content)
        number = _to_number(kind, content)
        int_value = (
            int(text_value) if re.fullmatch("-?[0-9]{1,20}", text_value or "") else None
        )
        yield response["seq"], pos, kind, text_value, int_value, (
            None if number is None else float(number)
        )


def expected_neighbor_fields_to_csv(tables):
    for response, pos, elements, kind, content in _iter_all_updates(tables):
        field = "/".join(
            name for name, keys in elements if not keys and name != "neighbor"
        )
        if (
            extract_neighbor(elements)
            and field
            and (value := _value_to_text(kind, content))
        ):
            ts = (response["ts_ns"] or 0) // 10**9 * SECOND_US
            yield response["seq"], pos, response["router"], ts, extract_neighbor(
                elements
            ), field, value


def expected_merge_until_sync(tables):
    responses = sorted(
        (row for row in tables["gnmi_responses"] if row["kind"] in ("update", "sync")),
        key=lambda row: row["seq"],
    )
    subscriptions = group_by(
        responses, lambda row: (row["router"], row["session_id"], row["sub_mode"])
    )
    for (router, session, mode), subscription_responses in subscriptions.items():
        batch, wait_for_sync = [], mode in ("poll", "stream")
        for response in subscription_responses:
            batch.append(response)
            is_sync = response["kind"] == "sync"
            if wait_for_sync and not is_sync:
                continue
            updates = [row for row in batch if row["kind"] == "update"]
            paths = [
                format_canonical_path(path)
                for row in updates
                for path in _get_full_paths(row, "updates")
            ]
            prefixes = [
                None,
                *(
                    format_canonical_path(_get_path_elements(row["prefix"]))
                    for row in updates
                    if row["prefix"] is not None
                ),
            ]
            delete_count = sum(len(row["deletes"] or ()) for row in updates)
            ts_ns = (updates[-1]["ts_ns"] or 0) if updates else None
            metadata = (response["seq"], router, session, len(batch), is_sync)
            yield *metadata, len(paths), delete_count, ts_ns, prefixes[-1], ";".join(
                paths
            )
            batch, wait_for_sync = [], mode == "poll"


def _iter_state_updates(tables):
    for response, pos, elements, kind, content in _iter_all_updates(tables):
        if elements and elements[-1][0] == "session-state":
            ts_ns = response["ts_ns"] or 0
            yield (response["seq"], pos, f"bgp-{ts_ns}", ts_ns), elements, kind, (
                content if kind == "string" else None
            )


def expected_publish_status_events(tables):
    for metadata, elements, kind, state in _iter_state_updates(tables):
        type_tag = (
            None
            if kind == "none"
            else "".join(map(str.capitalize, kind.split("_"))) + "Val"
        )
        yield *metadata, format_canonical_path(elements), type_tag, state


def expected_publish_status_lines(tables):
    for metadata, elements, kind, state in _iter_state_updates(tables):
        if kind not in ("int", "uint", "bool", "double", "decimal", "leaflist"):
            yield *metadata, f"BGP_NEIGHBOR:{default(extract_neighbor(elements), 'unknown')} STATE:{state or ''}"


def expected_collect_router_snapshots(tables):
    for *key, readings in _build_snapshots(tables, _bucket_ends):
        yield *key, *format_snapshot(readings)


def expected_timed_router_snapshots(tables):
    step = 5 * SECOND_US
    for *key, readings in _build_snapshots(
        tables, lambda times: range(min(times) + step, max(times) + step + 1, step)
    ):
        entry_lists = (
            [
                f"{name}={value}"
                for (kind, name), value in sorted(readings.items())
                if kind == target_kind
            ]
            for target_kind in ("state", "in")
        )
        yield *key, *(";".join(entries) or None for entries in entry_lists)


def expected_responses_to_alerts(tables):
    for *key, readings in _build_snapshots(tables, _bucket_ends):
        down_count = sum(
            kind == "state" and value.strip(WHITESPACE).upper() != "ESTABLISHED"
            for (kind, _), value in readings.items()
        )
        inbound_total = sum(
            value
            for (kind, _), value in readings.items()
            if kind == "in" and value < 2**63
        )
        if down_count or not inbound_total:
            yield *key, (
                "neighbor_down" if down_count else "zero_in_packets"
            ), down_count, inbound_total
