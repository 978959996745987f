"""Flatten JSON configuration fragments of any depth into leaves.

Spark expressions can't recurse, so this step runs in Python over Arrow batches, one fragment
at a time. All operations across fragments are left to Spark.
"""

import functools
import json
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from peerscope.functions.json_depth import STRING_TOKEN
from peerscope.functions.paths import ELEMENT_PATTERN, KEY_PATTERN, ORIGIN_PATTERN

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAVES_PER_BATCH = 4096


class JsonNumber(str):
    """A JSON number that preserves its source text."""


class _FragmentRoot(NamedTuple):
    """A fragment's canonical path, its element end offsets, and the path split into stem and trailing keys."""

    path: str
    ends: tuple[int, ...]
    stem: str
    keys: dict[str, str]


def strip_module_prefix(name: str) -> str:
    """Remove a name's module prefix."""
    return name[name.find(":") + 1 :]


def append_element(path: str, name: str) -> str:
    """Add an element to a path."""
    return f"{path}/{name}" if path and name else path or name


def append_keys(stem: str, keys: dict[str, str]) -> str:
    """Add keys to a path's last element."""
    return stem + "".join([f"[{name}={value}]" for name, value in sorted(keys.items())])


def elements(spelling: str) -> list[tuple[str, dict[str, str]]]:
    """Split a path string into names and keys, without module prefixes."""
    parsed_elements = []
    for element in re.findall(ELEMENT_PATTERN, re.sub(ORIGIN_PATTERN, "", spelling)):
        pairs = (pair[1:-1].partition("=") for pair in re.findall(KEY_PATTERN, element))
        parsed_elements.append(
            (
                strip_module_prefix(element.partition("[")[0]),
                {strip_module_prefix(name): value for name, _, value in pairs},
            )
        )
    return parsed_elements


def _parse_root_path(spelling: str) -> _FragmentRoot:
    root = _FragmentRoot("", (), "", {})
    for name, keys in elements(spelling):
        stem = append_element(root.path, name)
        path = append_keys(stem, keys)
        root = _FragmentRoot(path, (*root.ends, len(path)), stem, keys)
    return root


def _decode_level(text: str, containers: Sequence[Any] = ()) -> Any:
    """Decode JSON, replacing each NaN placeholder with the next container. Raise if no container is left."""
    remaining = list(reversed(containers))

    def next_container(name: str) -> Any:
        if not remaining:
            raise ValueError(f"{name} is not JSON")
        return remaining.pop()

    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=next_container,
    )


def _decode_bottom_up(text: str) -> Any:
    stack: list[tuple[list[str], list[Any]]] = [([], [])]
    for token in re.findall(rf'(?s){STRING_TOKEN}|[^"\[\]{{}}]++|.', text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, containers = stack.pop()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(_decode_level("".join(tokens), containers))
    tokens, containers = stack[-1]
    return _decode_level("".join(tokens), containers)


def decode(text: str | None) -> Any:
    """Decode strict JSON of any depth, preserving the text of numbers. Raise ``ValueError`` on invalid input."""
    try:
        return _decode_level(text or "")
    except RecursionError:
        return _decode_bottom_up(text)


def _to_compact_json(tree: Any) -> str:
    """Serialize a tree to compact JSON. Tuples on the stack hold punctuation tokens."""
    tokens, stack = [], [tree]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            items = [part for item in value for part in ((",",), item)]
            stack += reversed([("[",), *items[1:], ("]",)])
        elif isinstance(value, dict):
            members = [
                part
                for name, member in value.items()
                for part in ((",",), name, (":",), member)
            ]
            stack += reversed([("{",), *members[1:], ("}",)])
        elif isinstance(value, tuple):
            tokens += value
        else:
            tokens.append(
                value
                if isinstance(value, JsonNumber)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(tokens)


def leaf_text(value: Any) -> str:
    """Return strings unchanged and serialize any other value to JSON."""
    return value if isinstance(value, str) else _to_compact_json(value)


def _iter_leaves(
    root: _FragmentRoot, tree: Any
) -> Iterator[tuple[str, tuple[int, ...], str]]:
    """Yield each leaf's path, element end offsets and value, in document order."""
    stack = [(root.path, root.ends, tree)]
    while stack:
        path, ends, value = stack.pop()
        if isinstance(value, dict):
            for name, member in reversed(value.items()):
                child_path = append_element(path, strip_module_prefix(name))
                stack.append((child_path, (*ends, len(child_path)), member))
        elif isinstance(value, list) and (
            entries := [entry for entry in value if isinstance(entry, dict)]
        ):
            stem, path_keys = (root.stem, root.keys) if value is tree else (path, {})
            for entry in reversed(entries):
                scalars = (
                    (name, item)
                    for name, item in entry.items()
                    if isinstance(item, (str, bool))
                )
                child_path = append_keys(
                    stem,
                    path_keys
                    | {
                        strip_module_prefix(name): leaf_text(item)
                        for name, item in scalars
                    },
                )
                stack.append((child_path, (*ends[:-1], len(child_path)), entry))
        elif value is not None and value != []:
            yield path, ends, leaf_text(value)


def text_array(values: Sequence[str | None]) -> pa.Array:
    """Convert decoded strings to an Arrow array."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        # JSON can contain unpaired surrogates, which UTF-8 can't encode.
        return pa.array(
            [value and value.encode(errors="replace") for value in values], pa.string()
        )


def _iter_leaf_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    parse_root_cached = functools.cache(_parse_root_path)
    for row_index, (path, text) in enumerate(
        zip(batch["path"].to_pylist(), batch["val"].to_pylist())
    ):
        try:
            tree = decode(text)
        except ValueError:
            continue
        root = parse_root_cached(path)
        yield row_index, 0, root.path, root.ends, None
        for leaf_no, leaf in enumerate(_iter_leaves(root, tree), 1):
            yield row_index, leaf_no, *leaf


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(["path", "val"])
        leaves = _iter_leaf_rows(batch)
        while chunk := list(islice(leaves, _LEAVES_PER_BATCH)):
            row_indices, leaf_numbers, paths, ends, values = zip(*chunk)
            yield (
                passthrough.take(pa.array(row_indices, pa.int32()))
                .append_column("leaf_no", pa.array(leaf_numbers, pa.int32()))
                .append_column("path", text_array(paths))
                .append_column("ends", pa.array(ends, pa.list_(pa.int32())))
                .append_column("value", text_array(values))
            )


def flatten(fragments: DataFrame) -> DataFrame:
    """Explode each row's ``path`` and ``val`` into leaves; null or invalid JSON produces no rows.

    An array of objects is a list, whose entries are keyed by all their scalar members; any other
    array is one leaf. Module prefixes are removed from all names. ``leaf_no`` numbers a fragment's
    leaves from 1; number 0 has a null value and represents the fragment's root path. ``ends`` holds
    the end offset of each path element, since keys derived from values may contain any character.
    """
    schema = (
        StructType(list(fragments.drop("path", "val").schema))
        .add("leaf_no", IntegerType())
        .add("path", StringType())
        .add("ends", ArrayType(IntegerType()))
        .add("value", StringType())
    )
    return fragments.mapInArrow(_flatten_batches, schema)
