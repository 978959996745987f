"""Helpers for parsing and formatting individual JSON values, timestamps, gNMI paths and telemetry readings."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal

WHITESPACE = " \t\r\n"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
STATE_CODES = {"IDLE": 0, "ACTIVE": 1, "ESTABLISHED": 2}
INVALID = object()


@dataclass(frozen=True)
class JsonNumber:
    written: str


class JsonObject(dict):
    written = ""


class JsonArray(list):
    written = ""


class JsonString(str):
    written = ""


def _parse_string(text, start, strict):
    content, end = json.decoder.scanstring(text, start, strict)
    value = JsonString(content)
    value.written = text[start - 1 : end]
    return value, end


def _reject_constant(name):
    raise ValueError(name)


def _with_source_text(value_type, parse):
    def parse_with_source(text_and_start, *args):
        text, start = text_and_start
        value, end = parse(text_and_start, *args)
        value = value_type(value)
        value.written = text[start - 1 : end]
        return value, end

    return parse_with_source


DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_constant
)
DECODER.parse_object = _with_source_text(JsonObject, DECODER.parse_object)
DECODER.parse_array = _with_source_text(JsonArray, DECODER.parse_array)
DECODER.parse_string = _parse_string
DECODER.scan_once = json.scanner.py_make_scanner(DECODER)


def load(text):
    try:
        return DECODER.decode(text or "")
    except ValueError:
        return INVALID


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def items(value):
    return value if isinstance(value, list) else []


def string(value):
    return value if isinstance(value, str) else None


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, bool) else value.written


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(item)}" for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.written
        if isinstance(value, JsonNumber | JsonString)
        else json.dumps(value, ensure_ascii=False)
    )


def integer(value):
    if isinstance(value, JsonNumber):
        number = int(Decimal(value.written))
    elif isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        number = int(value)
    else:
        return None
    return number if -(2**63) <= number < 2**63 else None


def default(value, fallback):
    return fallback if value is None else value


def get_by_alias(entry, *aliases):
    for alias in aliases:
        value = get_nested(entry, alias)
        if (
            value is not None
            and value != ""
            and not (isinstance(value, JsonNumber) and Decimal(value.written) == 0)
        ):
            return value
    return None


def neighbor_sample(entry):
    address = string(
        get_by_alias(
            entry, "neighbor_ip", "neighbor-address", "ip", "neighbor", "neighbor_addr"
        )
    )
    state = string(get_by_alias(entry, "state", "session-state"))
    return (address, state.upper()) if address and state else None


def to_epoch_micros(dt):
    return (dt - EPOCH) // timedelta(microseconds=1)


def iso_micros(value):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
        value,
        re.ASCII,
    ):
        return None
    try:
        dt = datetime.fromisoformat(value)
    except ValueError:
        return None
    return to_epoch_micros(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def parse_path(path):
    """Parse a gNMI path into its origin and a tuple of (name, sorted key-value pairs) elements."""
    segments, in_brackets = [""], False
    for char in path or "":
        in_brackets = char == "[" or (in_brackets and char != "]")
        if char == "/" and not in_brackets:
            segments.append("")
        else:
            segments[-1] += char
    origin, elements = None, []
    for index, segment in enumerate(filter(None, segments)):
        name, *pairs = segment.split("[")
        if index == 0 and ":" in name:
            origin, name = name.split(":", 1)
        if name or pairs:
            elements.append(
                (name, tuple(sorted(tuple(pair[:-1].split("=", 1)) for pair in pairs)))
            )
    return origin or None, tuple(elements)


def parse_path_elements(path):
    return parse_path(path)[1]


def format_canonical_path(elements):
    return "/".join(
        name + "".join(f"[{key}={value}]" for key, value in keys)
        for name, keys in elements
    )


def is_in_subtree(elements, subtree):
    return elements[: len(subtree)] == subtree


def _find_key_value(elements, element_name, key):
    return next(
        (
            dict(keys)[key]
            for name, keys in elements
            if name == element_name and key in dict(keys)
        ),
        None,
    )


def extract_neighbor(elements):
    return _find_key_value(elements, "neighbor", "neighbor-address")


def extract_interface(elements):
    return (
        _find_key_value(elements, "interface", "name")
        if extract_neighbor(elements) is None
        else None
    )


def _get_by_local_name(value, name):
    members = value.items() if isinstance(value, dict) else ()
    return next((item for key, item in members if key.split(":", 1)[-1] == name), None)


def parse_reading(elements, value):
    """Parse an update into (kind, name, value), where kind is "state", "in" or "out"; return None for other updates."""
    if extract_neighbor(elements) is not None:
        leaf_state = string(value) if elements[-1][0] == "session-state" else None
        top_level_state = string(_get_by_local_name(value, "session-state"))
        nested_state = string(
            _get_by_local_name(_get_by_local_name(value, "state"), "session-state")
        )
        state = leaf_state or top_level_state or nested_state
        return ("state", extract_neighbor(elements), state) if state else None
    if extract_interface(elements) is not None and (leaf := elements[-1][0]) in (
        "in-octets",
        "out-octets",
    ):
        value = _get_by_local_name(value, leaf) if isinstance(value, dict) else value
        if (
            isinstance(value, str | JsonNumber)
            and re.fullmatch("[0-9]+", text(value))
            and int(text(value)) < 2**64
        ):
            return (
                leaf.removesuffix("-octets"),
                extract_interface(elements),
                int(text(value)),
            )
    return None


def format_snapshot(readings):
    """Format {(kind, name): value} readings as a snapshot's neighbor and interface strings."""
    neighbors = (
        f"{name}={state.upper()}"
        for (kind, name), state in sorted(readings.items())
        if kind == "state"
    )
    names = sorted({name for kind, name in readings if kind != "state"})
    interfaces = (
        f"{name}={readings.get(('in', name), 0)},{readings.get(('out', name), 0)}"
        for name in names
    )
    return ";".join(neighbors), ";".join(interfaces)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
