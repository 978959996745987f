"""Reference implementations of the message topic queries."""

import re
from datetime import timedelta
from decimal import Decimal
from itertools import groupby, zip_longest

from tests.brute_force.formats import (
    EPOCH,
    INVALID,
    WHITESPACE,
    STATE_CODES,
    JsonNumber,
    compact,
    default,
    group_by,
    integer,
    iso_micros,
    items,
    load,
    get_nested,
    neighbor_sample,
    string,
    text,
)


def _parse_json_messages(tables, topic="bgp-telemetry"):
    records = sorted(
        (row for row in tables["topic_messages"] if row["topic"] == topic),
        key=lambda row: row["seq"],
    )
    return [
        (record, body)
        for record in records
        if isinstance(body := load(record["payload"]), dict)
    ]


def _get_time_field(body):
    return default(body.get("ts"), body.get("timestamp"))


def _parse_snapshot_time(body):
    value, ts = _get_time_field(body), None
    if isinstance(value, str):
        ts = int(value) * 10**6 if re.fullmatch("[0-9]+", value) else iso_micros(value)
    elif isinstance(value, JsonNumber) and re.fullmatch("[0-9]+", value.written):
        epoch_value = int(value.written)
        ts = epoch_value // 1000 if epoch_value > 10**12 else epoch_value * 10**6
    return ts if ts is not None and 0 <= ts < 253402300800 * 10**6 else None


def _get_router_name(body):
    return string(body.get("router")) or string(body.get("router_name")) or "unknown"


def _evaluate_health(body):
    """Return (total inbound packets, whether any neighbor is down, alert reason, detail JSON)."""
    interfaces = items(body.get("interfaces"))
    neighbors = items(body.get("bgp_neighbors"))
    inbound_total = sum(
        integer(get_nested(entry, "in_packets")) or 0 for entry in interfaces
    )
    has_down_neighbor = any(
        (string(get_nested(entry, "state")) or "").strip(WHITESPACE).upper()
        != "ESTABLISHED"
        for entry in neighbors
    )
    reason = (
        "neighbor_down"
        if has_down_neighbor
        else None if inbound_total else "zero_in_packets"
    )
    detail = {
        "ts": _get_time_field(body),
        "router": body.get("router"),
        "interfaces": interfaces,
        "bgp_neighbors": neighbors,
    }
    return inbound_total, has_down_neighbor, reason, compact(detail)


def _iter_consecutive_runs(rows):
    """Sort rows, group them into consecutive runs by their last field, and pair each run with the next (or None)."""
    runs = [list(run) for _, run in groupby(sorted(rows), key=lambda row: row[-1])]
    return zip_longest(runs, runs[1:])


def expected_decode_topic_messages(tables):
    for record in tables["topic_messages"]:
        if not isinstance(body := load(record["payload"]), dict):
            is_blank = not (record["payload"] or "").strip(WHITESPACE)
            error = (
                "empty" if is_blank else "not_json" if body is INVALID else "not_object"
            )
            yield record["seq"], record["topic"], error, record["payload"]


def expected_archive_snapshots(tables):
    def format_entries(entries, name, value_field, convert):
        pairs = (
            f"{text(get_nested(entry, name)) or ''}={default(convert(get_nested(entry, value_field)), '')}"
            for entry in items(entries)
        )
        return ";".join(pairs) if isinstance(entries, list) else None

    for record, body in _parse_json_messages(tables):
        interfaces = format_entries(
            body.get("interfaces"), "name", "in_packets", integer
        )
        neighbors = format_entries(
            body.get("bgp_neighbors"), "neighbor_ip", "state", text
        )
        yield record["seq"], text(_get_time_field(body)), text(
            body.get("router")
        ), interfaces, neighbors


def expected_bgp_alert_stream(tables):
    for record, body in _parse_json_messages(tables):
        _, _, reason, detail = _evaluate_health(body)
        broker_ts_iso = (
            f"{EPOCH + timedelta(microseconds=record['broker_ts']):%Y-%m-%dT%H:%M:%SZ}"
        )
        if reason:
            yield record["seq"], default(
                text(_get_time_field(body)), broker_ts_iso
            ), text(body.get("router")), reason, detail


def expected_snapshot_health_sql(tables):
    for record, body in _parse_json_messages(tables):
        inbound_total, has_down_neighbor, _, detail = _evaluate_health(body)
        yield record["seq"], text(
            body.get("router")
        ), inbound_total, has_down_neighbor, detail


def expected_alert_episodes(tables):
    for router, messages in group_by(
        _parse_json_messages(tables), lambda message: string(message[1].get("router"))
    ).items():
        rows = [
            (
                default(_parse_snapshot_time(body), record["broker_ts"]),
                record["seq"],
                _evaluate_health(body)[2],
            )
            for record, body in messages
        ]
        for run, next_run in _iter_consecutive_runs(rows):
            start_ts, seq, reason = run[0]
            if router and reason:
                yield seq, router, reason, start_ts, run[-1][0], (
                    next_run[0][0] if next_run else None
                ), len(run)


def expected_ingest_bgp_events(tables):
    for record, body in _parse_json_messages(tables):
        ts = _parse_snapshot_time(body)
        router, *serialized_lists = (
            default(text(body.get(name)), "")
            for name in ("router", "bgp_neighbors", "interfaces")
        )
        yield record["seq"], router, (
            record["broker_ts"] if ts is None else ts // 1000 * 1000
        ), *serialized_lists


def expected_normalize_snapshots(tables):
    for record, body in _parse_json_messages(tables):
        ts = _parse_snapshot_time(body)
        counts = (
            len(items(body.get(name))) for name in ("interfaces", "bgp_neighbors")
        )
        yield record["seq"], _get_router_name(body), default(
            ts, record["broker_ts"]
        ), ts is None, *counts


def expected_live_state_bands(tables):
    samples = [
        (
            _get_router_name(body),
            sample[0],
            default(_parse_snapshot_time(body), record["broker_ts"]),
            record["seq"],
            pos,
            sample[1],
        )
        for record, body in _parse_json_messages(tables)
        for pos, entry in enumerate(items(body.get("bgp_neighbors")))
        if (sample := neighbor_sample(entry)) and sample[1] in STATE_CODES
    ]
    for session, session_samples in group_by(
        samples, lambda sample: sample[:2]
    ).items():
        for run_number, (run, next_run) in enumerate(
            _iter_consecutive_runs(session_samples), 1
        ):
            state = run[0][-1]
            end_ts = next_run[0][2] if next_run else run[-1][2] + 10**6
            yield *session, run_number, state, STATE_CODES[state], run[0][
                2
            ], end_ts, len(run)


def _iter_recent_entries(tables, name):
    for record, body in _parse_json_messages(tables)[-10:]:
        for pos, entry in enumerate(items(body.get(name)), 1):
            if isinstance(entry, dict):
                yield record["seq"], pos, default(
                    text(body.get("router")), "N/A"
                ), body, entry


def expected_recent_neighbor_table(tables):
    for seq, pos, router, body, entry in _iter_recent_entries(tables, "bgp_neighbors"):
        ts, neighbor = (
            default(text(value), "N/A")
            for value in (_get_time_field(body), entry.get("neighbor_ip"))
        )
        yield seq, pos, router, ts, neighbor, default(
            text(entry.get("state")), "UNKNOWN"
        )


def expected_recent_packet_matrix(tables):
    samples = [
        (
            default(text(entry.get("name")), "N/A"),
            router,
            integer(entry.get("in_packets")) or 0,
        )
        for _, _, router, _, entry in _iter_recent_entries(tables, "interfaces")
    ]
    for interface in {sample[0] for sample in samples}:
        for router in {sample[1] for sample in samples}:
            values = [
                sample[2] for sample in samples if sample[:2] == (interface, router)
            ]
            yield interface, router, sum(values) / len(values) if values else 0.0


def _iter_cpu_samples(tables):
    for record, body in _parse_json_messages(tables, "telemetry-cpu"):
        value = body.get("cpu_percent")
        if isinstance(value, JsonNumber) or re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", string(value) or ""
        ):
            yield record, body, Decimal(text(value))


def expected_cpu_spike_relay(tables):
    for record, body, cpu_percent in _iter_cpu_samples(tables):
        if cpu_percent > 95:
            yield record["seq"], text(body.get("host")), float(cpu_percent), record[
                "payload"
            ]


def expected_cpu_spike_store(tables):
    for record, body, cpu_percent in _iter_cpu_samples(tables):
        int_fields = integer(body.get("timestamp")), integer(body["cpu_percent"])
        if cpu_percent > 95 and None not in int_fields:
            yield record["seq"], text(body.get("host")), *int_fields, default(
                text(body.get("reason")), "cpu>95"
            )


def expected_cpu_anomaly_stream(tables):
    """Yield the expected CPU anomalies, omitting the event ID because it can be any string."""
    for record, body, cpu_percent in _iter_cpu_samples(tables):
        if 95 <= cpu_percent < 2**63:
            ts_ms = default(integer(body.get("timestamp")), record["broker_ts"] // 1000)
            host = default(text(body.get("host")), "unknown")
            reason = default(text(body.get("reason")), "cpu>=95")
            yield record["seq"], host, ts_ms, int(cpu_percent), reason


def expected_export_anomalies_database(tables):
    for host, rows in group_by(
        expected_cpu_anomaly_stream(tables), lambda row: row[1]
    ).items():
        timestamps = [row[2] for row in rows]
        yield host, len(rows), min(timestamps), max(timestamps), max(
            row[3] for row in rows
        )


def _parse_status_point(record, body, neighbor, state):
    ts_ns = 0 if body.get("timestamp") is None else integer(body["timestamp"])
    if state.upper() in STATE_CODES and ts_ns is not None:
        yield record["seq"], ts_ns // 1000, neighbor, state.upper(), STATE_CODES[
            state.upper()
        ]


def expected_status_event_states(tables):
    for record, body in _parse_json_messages(tables, "bgp-status"):
        state = string(
            get_nested(load(string(body.get("value"))), "Value", "StringVal")
        )
        neighbor_elements = [
            None,
            *(
                element
                for element in items(get_nested(body, "path", "elem"))
                if get_nested(element, "name") == "neighbor"
            ),
        ]
        yield from _parse_status_point(
            record,
            body,
            default(
                text(get_nested(neighbor_elements[-1], "key", "neighbor-address")),
                "unknown",
            ),
            state or "",
        )


def expected_status_line_states(tables):
    for record, body in _parse_json_messages(tables, "bgp-status"):
        pattern = (
            f"BGP_NEIGHBOR:([^{WHITESPACE}]+)([{WHITESPACE}]+)STATE:([^{WHITESPACE}]+)"
        )
        if match := re.search(pattern, string(body.get("message")) or ""):
            for point in _parse_status_point(record, body, match[1], match[3]):
                yield *point, match.start() == 0 and match[2] == " "


def _iter_latest_points(points, size):
    for neighbor, neighbor_points in group_by(points, lambda point: point[2]).items():
        for row_number, point in enumerate(neighbor_points[-size:], 1):
            yield neighbor, row_number, *point[:2], *point[3:5]


def expected_status_event_history(tables):
    return _iter_latest_points(expected_status_event_states(tables), 100)


def expected_status_line_history(tables):
    return _iter_latest_points(expected_status_line_states(tables), 50)


def expected_recent_status_points(tables):
    for row_number, point in enumerate(
        list(expected_status_event_states(tables))[-50:], 1
    ):
        yield row_number, *point[:2], *point[3:]
