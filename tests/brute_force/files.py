"""Reference implementations of the device file queries."""

import re
from xml.etree import ElementTree

from tests.brute_force.formats import (
    DECODER,
    WHITESPACE,
    format_canonical_path,
    compact,
    default,
    parse_path_elements,
    group_by,
    integer,
    iso_micros,
    items,
    load,
    get_nested,
    parse_reading,
    text,
)

METRIC_NAMES = (
    "timestamp",
    "device_id",
    "interface",
    "cpu_usage",
    "mem_usage",
    "packet_loss",
    "latency_ms",
    "bgp_state",
)
SWITCH_LEAVES = ("name", "description", "speed", "mode", "access-vlan")


def _filter_files(tables, *kinds):
    return [
        file
        for file in tables["device_files"]
        if file["kind"] in kinds and file["content"] is not None
    ]


def _enumerate_lines(file):
    return enumerate(file["content"].replace("\r\n", "\n").split("\n"), 1)


def _parse_state_rows(tables, kind, split_line):
    for file in _filter_files(tables, kind):
        for line_number, line in _enumerate_lines(file):
            fields = split_line(line)
            if len(fields) == 3 and (ts := iso_micros(fields[0])) is not None:
                yield file["file_id"], line_number, file["device"], ts, fields[
                    1
                ] or None, fields[2] or None


def expected_load_state_csv(tables):
    return _parse_state_rows(tables, "state_csv", lambda line: line.split(","))


def expected_load_status_log(tables):
    return _parse_state_rows(
        tables,
        "status_log",
        lambda line: [field.strip(WHITESPACE) for field in line.split("|")],
    )


def expected_merge_state_history(tables):
    candidates = [
        (
            False,
            poll["seq"],
            0,
            poll["router"],
            poll["ts"],
            poll["neighbor"],
            poll["state"],
        )
        for poll in tables["state_polls"]
    ]
    candidates += [
        (True, *row)
        for row in (*expected_load_state_csv(tables), *expected_load_status_log(tables))
    ]
    valid_rows = (
        row for row in candidates if None not in row and row[-1].strip(WHITESPACE)
    )
    for (router, ts, neighbor), rows in group_by(
        valid_rows, lambda row: row[3:6]
    ).items():
        action = "inserted" if min(rows)[0] else "replaced" if max(rows)[0] else "kept"
        yield router, neighbor, ts, max(rows)[-1].strip(WHITESPACE).upper(), action


def _split_csv_line(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    raw_fields, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += char
    fields = []
    for raw in raw_fields:
        if (
            len(raw) > 1
            and raw[0] == raw[-1] == '"'
            and '"' not in raw[1:-1].replace('""', "")
        ):
            fields.append(raw[1:-1].replace('""', '"'))
        elif '"' in raw:
            return None
        else:
            fields.append(raw)
    return fields


def _parse_metric(name, field):
    if name == "timestamp":
        return iso_micros(field)
    if name == "latency_ms":
        return float(field) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field) else None
    if name in ("cpu_usage", "mem_usage", "packet_loss"):
        return (
            int(field)
            if re.fullmatch("-?[0-9]+", field) and -(2**31) <= int(field) < 2**31
            else None
        )
    return field or None


def expected_load_metrics_csv(tables):
    for file in _filter_files(tables, "metrics_csv"):
        (_, header_line), *records = _enumerate_lines(file)
        header = _split_csv_line(header_line) or []
        for line_number, line in records if set(METRIC_NAMES) <= set(header) else ():
            if len(fields := _split_csv_line(line) or []) == len(header):
                raw_values = [fields[header.index(name)] for name in METRIC_NAMES]
                values = list(map(_parse_metric, METRIC_NAMES, raw_values))
                if all(
                    value is not None
                    for value, field in zip(values, raw_values)
                    if field
                ):
                    yield file["file_id"], line_number, *values


def _unwrap_single_value(value):
    return (
        next(iter(value.values()))
        if isinstance(value, dict) and len(value) == 1
        else None
    )


def _parse_json_stream(content):
    objects = []
    while content := content.strip(WHITESPACE):
        try:
            value, end = DECODER.raw_decode(content)
        except ValueError:
            return []
        objects.append(value)
        content = content[end:]
    return objects


def _iter_captured_updates(file):
    """Yield (timestamp, path elements, value) for each update in a capture file."""
    if file["kind"] == "capture_client":
        for notification in items(
            get_nested(load(file["content"].partition("\n")[2]), "notification")
        ):
            for update in items(get_nested(notification, "update")):
                path = f"{notification.get('prefix') or ''}/{update.get('path') or ''}"
                yield notification.get("timestamp"), parse_path_elements(
                    path
                ), update.get("val")
    elif file["kind"] == "capture_cli":
        for notification in items(load(file["content"])):
            for update in items(get_nested(notification, "updates")):
                yield notification.get("timestamp"), parse_path_elements(
                    update.get("Path")
                ), _unwrap_single_value(update.get("values"))
    else:
        for update in _parse_json_stream(file["content"]):
            elements = items(get_nested(update, "path", "elem"))
            path = tuple(
                (element["name"], tuple(sorted((element.get("key") or {}).items())))
                for element in elements
            )
            yield None, path, _unwrap_single_value(get_nested(update, "val", "Value"))


def expected_load_captures(tables):
    for file in _filter_files(
        tables, "capture_client", "capture_cli", "capture_stream"
    ):
        for pos, (ts, elements, value) in enumerate(_iter_captured_updates(file), 1):
            scalar = None if isinstance(value, dict | list) else text(value)
            kind, _, state = parse_reading(elements, value) or (None, None, None)
            metadata = (
                file["file_id"],
                pos,
                file["device"],
                integer(ts) or 0,
                format_canonical_path(elements) or None,
            )
            yield *metadata, scalar, (
                state.upper() if kind == "state" else None
            ), compact(value)


def _iter_json_switches(tables):
    for file in _filter_files(tables, "switch_json"):
        if isinstance(document := load(file["content"]), dict):
            entries = enumerate(items(get_nested(document, "switch", "interface")), 1)
            hostname = default(
                text(get_nested(document, "switch", "hostname")), "(no hostname)"
            )
            yield file["file_id"], hostname, [
                (pos, entry) for pos, entry in entries if isinstance(entry, dict)
            ]


def expected_load_switch_json(tables):
    for file_id, hostname, entries in _iter_json_switches(tables):
        for pos, entry in entries:
            trunked_vlans = (
                None
                if entry.get("trunked-vlan") is None
                else compact(entry["trunked-vlan"])
            )
            yield file_id, pos, hostname, *(
                text(entry.get(name)) for name in SWITCH_LEAVES
            ), trunked_vlans


def _is_vlan(value):
    return 1 <= (integer(value) or 0) <= 4094


def _iter_validation_errors(entry):
    if not re.search(r"Ethernet0/[0-9]+\Z", text(entry.get("name")) or ""):
        yield "invalid_name"
    if not 4 <= len(text(entry.get("description")) or "") <= 50:
        yield "invalid_description"
    if entry.get("mode") not in ("access", "trunk"):
        yield "invalid_mode"
    if entry.get("speed") is None:
        yield "missing_speed"
    elif integer(entry["speed"]) is None:
        yield "speed_not_integer"
    elif integer(entry["speed"]) < 0:
        yield "negative_speed"
    if entry.get("mode") == "access" and not _is_vlan(vlan := entry.get("access-vlan")):
        yield "missing_access_vlan" if vlan is None else "invalid_access_vlan"
    vlans = entry.get("trunked-vlan")
    if entry.get("mode") == "trunk" and not (
        isinstance(vlans, list) and all(map(_is_vlan, vlans))
    ):
        yield "missing_trunked_vlan" if vlans is None else "invalid_trunked_vlan"


def expected_switch_audit(tables):
    for file_id, hostname, entries in _iter_json_switches(tables):
        yield from (
            (
                file_id,
                pos,
                hostname,
                text(entry.get("name")),
                ",".join(_iter_validation_errors(entry)),
            )
            for pos, entry in entries
        )


def expected_switch_audit_summary(tables):
    for file_id, hostname, entries in _iter_json_switches(tables):
        failed_count = sum(any(_iter_validation_errors(entry)) for _, entry in entries)
        yield file_id, hostname, len(entries), failed_count, failed_count == 0


def _get_child_texts(element, name):
    return [child.text or "" for child in element.findall("{*}" + name)]


def _iter_xml_interfaces(tables):
    for file in _filter_files(tables, "switch_xml"):
        try:
            root = ElementTree.fromstring(file["content"])
        except ElementTree.ParseError:
            continue
        switches = (
            root.findall("{*}switch") if root.tag.rpartition("}")[2] == "data" else []
        )
        switch_interfaces = [
            (switch, interface)
            for switch in switches
            for interface in switch.findall("{*}interface")
        ]
        for pos, (switch, interface) in enumerate(switch_interfaces, 1):
            leaves = [
                [*_get_child_texts(interface, name), None][0] for name in SWITCH_LEAVES
            ]
            hostname = [*_get_child_texts(switch, "hostname"), "(no hostname)"][0]
            yield file["file_id"], pos, hostname, *leaves, _get_child_texts(
                interface, "trunked-vlan"
            )


def expected_load_switch_xml(tables):
    for *fields, vlans in _iter_xml_interfaces(tables):
        yield *fields, ",".join(vlans) if vlans else None


def expected_switch_model_violations(tables):
    seen = set()
    for (
        file_id,
        pos,
        _,
        name,
        _,
        speed,
        mode,
        access_vlan,
        vlans,
    ) in _iter_xml_interfaces(tables):
        checks = {
            "duplicate_name": name is not None and (file_id, name) in seen,
            "duplicate_vlan": len(set(vlans)) < len(vlans),
            "access_vlan_wrong_mode": access_vlan is not None and mode != "access",
            "trunked_vlan_wrong_mode": vlans and mode != "trunk",
            "speed_not_uint32": speed is not None
            and not (re.fullmatch("[0-9]+", speed) and int(speed) < 2**32),
        }
        seen.add((file_id, name))
        yield from (
            (file_id, pos, violation, name)
            for violation, is_violated in checks.items()
            if is_violated
        )
