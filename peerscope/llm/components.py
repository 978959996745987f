"""Distributed connected components for graphs that are too large for a single task."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, ifnull, inline, struct

from peerscope.operators.staging import reshuffle_for_skew_join, stage, temporary_stages

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place on pairs of indices. ``roots`` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    hashes = nodes.astype(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        hashes = ((hashes ^ (hashes >> 31)) + seed) * np.uint64(multiplier)
    return hashes


def _label_local_components(endpoints: np.ndarray, seed: int) -> pa.RecordBatch:
    _, first_indices, node_indices = np.unique(
        _priorities(endpoints.ravel(), seed), return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    roots = np.arange(len(first_indices))
    union_sets(roots, *node_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def _merge_edges(
    batches: Iterator[pa.RecordBatch], seed: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    endpoints = np.zeros((2, 0), np.int64)
    for batch in batches:
        endpoints = np.hstack(
            [endpoints, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
        )
        while endpoints.shape[1] >= at_once:
            yield _label_local_components(endpoints[:, :at_once], seed)
            endpoints = endpoints[:, at_once:]
    yield _label_local_components(endpoints, seed)


def _sort_edges_by_node(edges: DataFrame) -> DataFrame:
    symmetric_edges = inline(
        array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    )
    return edges.select(symmetric_edges).distinct().orderBy("a", "b")


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    next_mapping = later.select(col("node").alias("into"), col("into").alias("onward"))
    return earlier.join(next_mapping, "into", "left").select(
        "node", ifnull("onward", "into").alias("into")
    )


def connected_components(edges: DataFrame, links_at_once: int = 500_000) -> DataFrame:
    """Label each ``node`` in the integer edge list ``(a, b)`` with its ``component``, the smallest reachable node.

    In each iteration, every task contracts its edges into local components, each labeled by a random member.
    Local components that share a node form the next iteration's edges. If the edge count doesn't drop enough,
    the edges are sorted by node first, which ensures the graph shrinks by a constant factor. A high-degree
    node's edges may span many tasks, each of which emits the node once per chunk of ``links_at_once`` edges.
    """
    with temporary_stages() as stage_result:
        edges, mappings, prev_count = stage(edges.select("a", "b")), [], math.inf
        while edge_count := edges.count():
            edges, prev_count = (
                _sort_edges_by_node(edges) if edge_count > 0.8 * prev_count else edges
            ), edge_count
            merge_partition = partial(
                _merge_edges, seed=len(mappings), at_once=links_at_once
            )
            local_components = edges.mapInArrow(merge_partition, "node LONG, root LONG")
            local_components = stage(
                local_components.withColumn(
                    "into", F.min("root").over(Window.partitionBy("node"))
                )
            )
            mappings.append(
                local_components.filter(col("root") == col("into"))
                .select("node", "into")
                .distinct()
            )
            edges = (
                local_components.filter(col("root") != col("into"))
                .select("root", "into")
                .toDF("a", "b")
            )
        if not mappings:
            return edges.sparkSession.range(0).selectExpr(
                "id AS node", "id AS component"
            )
        members = stage(reduce(_compose_mappings, reversed(mappings)))
        component_ids = members.groupBy("into").agg(F.min("node").alias("component"))
        return stage_result(
            members.join(reshuffle_for_skew_join(component_ids), "into").select(
                "node", "component"
            )
        )
