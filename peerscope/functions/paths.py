"""Telemetry paths such as ``oc:interfaces/interface[name=et-0/1]/state/in-octets``.

A path is elements separated by ``/``, each a name with any ``[key=value]`` pairs. Text before a
colon in the first name is the origin. The *canonical* spelling has no origin, no empty elements and
its keys sorted by name; it is what tables are joined and grouped on.

Paths come as text (the update log) or as arrays of ``(name, key)`` structs (raw responses).
Splitting a text path costs several times as much as a substring search, so the usual shapes avoid it.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    isnotnull,
    lit,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split_part,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from peerscope.functions.binding import let
from peerscope.functions.text import extract_first_group, null_if_empty

ORIGIN_PATTERN = r"\A/*+([^/\[:]*+):"
ELEMENT_PATTERN = r"(?:[^/\[]++|\[[^\]]*+\])++"
KEY_PATTERN = r"\[[^\]]*+\]"

# The list element and key that identify each entity type.
NEIGHBOR = ("neighbor", "neighbor-address")
INTERFACE = ("interface", "name")


def _substring_before(text: Column, separator: str) -> Column:
    return substring_index(text, separator, 1)


def _substring_after_last(text: Column, separator: str) -> Column:
    return substring_index(text, separator, -1)


def _split_elements(path: Column) -> Column:
    return regexp_extract_all(path, lit(ELEMENT_PATTERN), 0)


def _strip_origin(path: Column) -> Column:
    return regexp_replace(path, ORIGIN_PATTERN, "")


def _sort_element_keys(element: Column) -> Column:
    pairs = regexp_extract_all(element, lit(KEY_PATTERN), 0)
    keyed_pairs = transform(
        pairs, lambda pair: struct(_substring_before(pair, "="), pair.alias("pair"))
    )
    return concat(
        _substring_before(element, "["), array_join(sort_array(keyed_pairs)["pair"], "")
    )


def origin(path: Column) -> Column:
    """Return the origin of a path string, or null if it has none."""
    return when(
        path.contains(":"), null_if_empty(regexp_extract(path, ORIGIN_PATTERN, 1))
    )


def canonical(path: Column) -> Column:
    """Return the canonical form of a path string, or null if it has no elements."""

    def normalize(stripped: Column) -> Column:
        has_adjacent_keys = stripped.contains("][")
        has_more_adjacent_keys = has_adjacent_keys & (
            substring_index(stripped, "][", 2) != stripped
        )
        first = _substring_after_last(_substring_before(stripped, "]["), "[")
        second = _substring_before(_substring_after_last(stripped, "]["), "]")
        original_keys = format_string("[%s][%s]", first, second)
        swapped_keys = format_string("[%s][%s]", second, first)
        rebuilt_path = array_join(
            transform(_split_elements(stripped), _sort_element_keys), "/"
        )
        return (
            when(
                stripped.contains("//")
                | stripped.endswith("/")
                | has_more_adjacent_keys,
                rebuilt_path,
            )
            .when(
                has_adjacent_keys
                & (_substring_before(first, "=") > _substring_before(second, "=")),
                replace(stripped, original_keys, swapped_keys),
            )
            .when(stripped != "", stripped)
        )

    has_prefix = path.startswith("/") | _substring_before(path, "/").contains(":")
    return let(
        when(
            has_prefix, regexp_replace(path, rf"\A(?:{ORIGIN_PATTERN})?/*+", "")
        ).otherwise(path),
        normalize,
    )


def leaf(path: Column) -> Column:
    """Return the name of the last element in a path string, or null if it has none."""
    last_segment = _substring_after_last(path, "/")
    parsed_name = _substring_before(
        try_element_at(_split_elements(_strip_origin(path)), lit(-1)), "["
    )
    return when(last_segment.rlike(r"\A[^\]:]++\z"), last_segment).otherwise(
        parsed_name
    )


def extract_entity(path: Column, entity_type: tuple[str, str]) -> Column:
    """Return the first ``NEIGHBOR`` or ``INTERFACE`` identifier in a path string, or null."""
    element, key = entity_type
    key_prefix = f"[{key}="
    first_value = _substring_before(split_part(path, lit(key_prefix), lit(2)), "]")
    regex_value = extract_first_group(
        path,
        rf"(?:/|\A(?:/*+[^/\[:]*+:)?){element}(?:{KEY_PATTERN})*?\[{key}=([^\]]*+)\]",
    )
    entity_id = when(
        _substring_before(path, key_prefix).endswith(f"/{element}"), first_value
    ).otherwise(regex_value)
    return when(path.contains(f"{element}[") & path.contains(key_prefix), entity_id)


def ends_with_any(path: Column, names: Sequence[str]) -> Column:
    """Return whether the leaf name of a path string is in ``names``."""
    return reduce(or_, map(path.contains, names)) & leaf(path).isin(*names)


def strip_keys(canonical_path: Column) -> Column:
    """Remove all ``[key=value]`` pairs from a canonical path."""
    return regexp_replace(canonical_path, KEY_PATTERN, "")


def ancestors(canonical_path: Column) -> Column:
    """Return all ancestors of a canonical path, including the path itself."""
    return let(
        _split_elements(canonical_path),
        lambda elements: transform(
            elements, lambda _, index: array_join(F.slice(elements, 1, index + 1), "/")
        ),
    )


def in_subtrees(canonical_path: Column, subtrees: Sequence[str]) -> Column:
    """Return whether a path starts with any subtree's element names and matches all keys that subtree specifies."""

    def build_element_pattern(element: str) -> str:
        keys = sorted(
            re.findall(KEY_PATTERN, element), key=lambda pair: pair.partition("=")[0]
        )
        return (
            f"(?:{KEY_PATTERN})*".join(
                map(re.escape, (element.partition("[")[0], *keys, ""))
            )
            + r"(?:/|\z)"
        )

    patterns = (
        "".join(
            map(
                build_element_pattern,
                re.findall(ELEMENT_PATTERN, re.sub(ORIGIN_PATTERN, "", path)),
            )
        )
        for path in subtrees
    )
    return (
        canonical_path.rlike(rf"\A(?:{'|'.join(patterns)})") if subtrees else lit(False)
    )


def has_element(canonical_path: Column, names: Sequence[str]) -> Column:
    """Return whether a canonical path contains an element whose name is in ``names``."""
    return canonical_path.rlike(
        rf"\A(?:{ELEMENT_PATTERN}/)*?(?:{'|'.join(map(re.escape, names))})(?:[/\[]|\z)"
    )


def concat_paths(prefix: Column, entry_path: Column) -> Column:
    """Concatenate a structured prefix and entry path, treating null arrays as empty."""
    return flatten(array_compact(array(prefix, entry_path)))


def to_canonical_path(elements: Column) -> Column:
    """Format a structured path as a canonical path string, or '' if it has no elements."""

    def format_element(element: Column) -> Column:
        keys = sort_array(map_entries(element["key"]))
        pairs = transform(
            keys,
            lambda entry: concat(
                lit("["), entry["key"], lit("="), entry["value"], lit("]")
            ),
        )
        return concat_ws("", element["name"], pairs)

    return concat_ws("/", array_remove(transform(elements, format_element), ""))


def structured_leaf(elements: Column) -> Column:
    """Return the name of the last element in a structured path, or null if it has none."""
    return try_element_at(elements["name"], lit(-1))


def structured_entity(elements: Column, entity_type: tuple[str, str]) -> Column:
    """Return the first ``NEIGHBOR`` or ``INTERFACE`` identifier in a structured path, or null."""
    name, key = entity_type
    matches = F.filter(
        elements,
        lambda element: (element["name"] == name) & isnotnull(element["key"][key]),
    )
    return get(matches, 0)["key"][key]
