"""Flatten configuration fragments into node rows, using the names and list keys declared by a data model.

Unlike a leaf table, the output preserves each node's JSON type and any duplicates, which validation needs.
As in ``config_trees``, Python processes one fragment at a time and leaves all comparisons to Spark.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from peerscope.operators.config_trees import (
    JsonNumber,
    append_element,
    decode,
    elements,
    append_keys,
    leaf_text,
    text_array,
    strip_module_prefix,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODES_PER_BATCH = 4096
_JSON_TYPES = (
    (dict, "object"),
    (list, "array"),
    (bool, "boolean"),
    (str, "string"),
    (type(None), "null"),
)

# Maps each model node to its kind and list keys.
ModelStructure = Mapping[str, tuple[str, Sequence[str]]]


class _NodeRow(NamedTuple):
    """A flattened node. ``parent`` is the path of the enclosing object, or None for the root and array elements."""

    path: str
    node: str | None
    json_type: str | None = None
    value: str | None = None
    parent: str | None = None
    problem: str | None = None


class _PathEntry(dict):
    """A list entry built from a keyed element of a fragment's path. ``given`` holds that element's keys."""

    given: dict[str, str]


def _build_tree(path: str, value: Any) -> Any:
    for name, keys in reversed(elements(path)):
        if keys and isinstance(value, dict):
            value = _PathEntry(value)
            value.given = keys
        value = {name: [value] if keys else value}
    return value


def _build_node_row(
    path: str,
    node: str,
    value: Any,
    parent: str | None = None,
    problem: str | None = None,
) -> _NodeRow:
    if isinstance(value, JsonNumber):
        return _NodeRow(
            path,
            node,
            "integer" if value.lstrip("-").isdigit() else "number",
            value,
            parent,
            problem,
        )
    json_type = next(
        name for python_type, name in _JSON_TYPES if isinstance(value, python_type)
    )
    return _NodeRow(
        path,
        node,
        json_type,
        leaf_text(value) if isinstance(value, (str, bool)) else None,
        parent,
        problem,
    )


def _entries(
    path: str, entries: list, list_keys: Sequence[str]
) -> Iterator[tuple[str, Any, str | None]]:
    """Yield ``(path, entry, problem)`` for each list entry, where ``problem`` is a key validation error or None."""
    seen_paths = set()
    for entry in entries:
        if not isinstance(entry, dict):
            yield path, entry, None
            continue
        path_keys = getattr(entry, "given", {})
        leaf_values = {
            strip_module_prefix(name): leaf_text(item)
            for name, item in entry.items()
            if isinstance(item, (str, bool))
        }
        keys = {name: path_keys.get(name, leaf_values.get(name)) for name in list_keys}
        if None in keys.values():
            yield path, entry, "missing_key"
            continue
        entry_path = append_keys(path, keys)
        problems = {
            "unknown_key": path_keys.keys() - keys.keys(),
            "key_mismatch": any(
                leaf_values.get(name, value) != value for name, value in keys.items()
            ),
            "duplicate_key": entry_path in seen_paths,
        }
        seen_paths.add(entry_path)
        yield entry_path, entry, next(filter(problems.get, problems), None)


def _walk(tree: Any, structure: ModelStructure) -> Iterator[_NodeRow]:
    """Yield a row per node. Descendants of unknown or mistyped nodes cannot be validated and are skipped."""
    yield _build_node_row("", "", tree)
    stack = [("", "", tree)]
    while stack:
        parent, parent_node, members = stack.pop()
        for prefixed_name, value in (
            members.items() if isinstance(members, dict) else ()
        ):
            if value is None:
                continue
            name = strip_module_prefix(prefixed_name)
            path, node = append_element(parent, name), (
                append_element(parent_node, name) if name and "/" not in name else None
            )
            kind, list_keys = structure.get(node, (None, ()))
            yield _build_node_row(path, node, value, parent)
            if kind == "container":
                stack.append((path, node, value))
            elif kind == "list" and isinstance(value, list):
                for entry_path, entry, problem in _entries(path, value, list_keys):
                    yield _build_node_row(entry_path, node, entry, problem=problem)
                    stack.append((entry_path, node, entry))
            elif kind == "leaf-list" and isinstance(value, list):
                seen_rows = set()
                for row in (_build_node_row(path, node, item) for item in value):
                    yield (
                        row._replace(problem="repeated_item")
                        if row in seen_rows and row.value is not None
                        else row
                    )
                    seen_rows.add(row)


def _iter_fragment_rows(
    batch: pa.RecordBatch, structure: ModelStructure
) -> Iterator[tuple]:
    for fragment_index, (path, text) in enumerate(
        zip(batch["path"].to_pylist(), batch["val"].to_pylist())
    ):
        try:
            rows = _walk(_build_tree(path, decode(text)), structure)
        except ValueError:
            normalized_path = "/".join(
                append_keys(name, keys) for name, keys in elements(path)
            )
            rows = [
                _NodeRow("", "", "object"),
                _NodeRow(normalized_path, "", problem="unreadable_fragment"),
            ]
        yield from ((fragment_index, *row) for row in rows)


def _iter_node_batches(
    batches: Iterator[pa.RecordBatch], structure: ModelStructure
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(["path", "val"])
        rows = _iter_fragment_rows(batch, structure)
        while chunk := list(islice(rows, _NODES_PER_BATCH)):
            fragment_indices, *fields = zip(*chunk)
            columns = [
                *passthrough.take(pa.array(fragment_indices)).columns,
                *map(text_array, fields),
            ]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *_NodeRow._fields]
            )


def explode_nodes(fragments: DataFrame, structure: ModelStructure) -> DataFrame:
    """Build a tree with each fragment's ``val`` at its ``path``, and explode it into one row per node.

    Those two columns are replaced by the node's ``path``, its expected model ``node``, its ``json_type``, its
    ``value`` (scalars only), its ``parent`` path (object members only), and any ``problem`` with its keys.
    """
    node_fields = (StructField(name, StringType()) for name in _NodeRow._fields)
    schema = StructType([*fragments.drop("path", "val").schema, *node_fields])
    return fragments.mapInArrow(
        partial(_iter_node_batches, structure=structure), schema
    )
