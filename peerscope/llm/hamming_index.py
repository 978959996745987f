"""Find 64-bit fingerprints within a Hamming distance using a hierarchical index in Gray code order.

Adjacent codes in Gray order share many bits. Each internal node stores the bits common to its subtree,
and a search prunes the subtree once the accumulated distance exceeds the threshold (Tang et al.,
"Efficient processing of Hamming-distance-based similarity-search queries", EDBT 2015).

Similar fingerprints must also be colocated in one task. They match on all but a few bit blocks, so one
sorted table is built per combination of matching blocks, with those blocks moved to the front as the *key*.
Tables are split into segments whose size is bounded regardless of key skew. Each segment is searched
against itself; when a key spans several segments, Spark prunes the candidate segment pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, shiftrightunsigned

from peerscope.llm.components import union_sets
from peerscope.llm.texts import to_list_array, run_offsets
from peerscope.operators.staging import stage

_FANOUT = 4
_SEARCH_BATCH_SIZE = 1 << 16
_NODE_TYPE = "STRUCT<key: LONG, size: LONG, mask: LONG, pattern: LONG>"
_SEGMENT_SCHEMA = f"segment LONG, table_no LONG, codes ARRAY<LONG>, ids ARRAY<LONG>, head {_NODE_TYPE}, tail {_NODE_TYPE}"


class GrayIndex:
    """Tree index over Gray-ordered codes. Each node stores its subtree's common bits not covered by an ancestor."""

    def __init__(self, codes: np.ndarray):
        patterns = codes
        masks = np.full(len(codes), ~np.uint64(0))
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(patterns) > 1:
            parent_idx = np.arange(len(patterns)) // _FANOUT
            parent_patterns = patterns[::_FANOUT]
            parent_masks = np.bitwise_and.reduceat(
                masks & ~(patterns ^ parent_patterns[parent_idx]),
                np.arange(0, len(parent_idx), _FANOUT),
            )
            self._levels.append((patterns, masks & ~parent_masks[parent_idx]))
            patterns, masks = parent_patterns, parent_masks
        self._levels.append((patterns, masks))

    def search(
        self, probes: np.ndarray, max_distance: int, key_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield probe and code indices for pairs within ``max_distance`` that share their leading ``key_bits``."""
        key_mask = np.uint64((1 << 64) - (1 << 64 - key_bits))
        root_idx = np.zeros(len(probes), np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(probes)),
                root_idx,
                root_idx.astype(np.uint8),
            )
        ]
        while stack:
            level, probe_idx, node_idx, distance = stack.pop()
            patterns, masks = self._levels[level]
            diff_bits = (probes[probe_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distance <= max_distance) & (diff_bits & key_mask == 0)
            )
            if level == 0:
                yield probe_idx[candidates], node_idx[candidates]
                continue
            for start in range(0, len(candidates), _SEARCH_BATCH_SIZE):
                pair_idx = np.repeat(
                    candidates[start : start + _SEARCH_BATCH_SIZE], _FANOUT
                )
                child_idx = (
                    node_idx[pair_idx] * _FANOUT + np.arange(len(pair_idx)) % _FANOUT
                )
                exists = child_idx < len(self._levels[level - 1][0])
                stack.append(
                    (
                        level - 1,
                        probe_idx[pair_idx[exists]],
                        child_idx[exists],
                        distance[pair_idx[exists]],
                    )
                )


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, computed as a prefix XOR from the highest bit."""
    return reduce(
        lambda rank, shift: rank.bitwiseXOR(shiftrightunsigned(rank, shift)),
        (1, 2, 4, 8, 16, 32),
        code,
    )


def _permute_blocks(leading_blocks: tuple[int, ...], num_blocks: int) -> Column:
    terms, remaining_bits = [], 64
    for block in sorted(
        range(num_blocks), key=lambda block: block not in leading_blocks
    ):
        low = 64 * block // num_blocks
        high = 64 * (block + 1) // num_blocks
        remaining_bits -= high - low
        terms.append(
            f"shiftleft(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L, {remaining_bits})"
        )
    return expr(" | ".join(terms))


def _build_summary_node(codes: np.ndarray, key: np.int64) -> pa.Array:
    mask = ~np.bitwise_or.reduce(codes ^ codes[0])
    return pa.StructArray.from_arrays(
        [[key], [len(codes)], [mask], codes[:1]], ["key", "size", "mask", "pattern"]
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], key_bits: int, segment_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments numbered in sort order, each with summary nodes for its first and last keys."""
    segment_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        table_ids = batch["table_no"].to_numpy()
        for start, end in pairwise(
            np.union1d(
                run_offsets(table_ids), np.arange(0, len(table_ids), segment_size)
            )
        ):
            codes = batch["code"].to_numpy()[start:end]
            offsets = np.array([0, end - start])
            keys = codes >> 64 - key_bits
            segment_id += 1
            yield pa.record_batch(
                {
                    "segment": [segment_id],
                    "table_no": [int(table_ids[start])],
                    "codes": to_list_array(offsets, codes),
                    "ids": to_list_array(offsets, batch["id"][start:end]),
                    "head": _build_summary_node(codes[keys == keys[0]], keys[0]),
                    "tail": _build_summary_node(codes[keys == keys[-1]], keys[-1]),
                }
            )


def _cross_segment_searches(segments: DataFrame, max_distance: int) -> DataFrame:
    """Join each segment's tail to later segments' heads on key, pruning pairs that must exceed ``max_distance``."""
    tails = segments.select(
        col("segment").alias("earlier"), "table_no", "tail.key", "tail"
    )
    heads = segments.select(
        col("segment").alias("later"), "table_no", "head.key", "head"
    )
    lower_bound = expr(
        "bit_count((tail.pattern ^ head.pattern) & tail.mask & head.mask)"
    )
    candidates = (
        tails.join(heads, ["table_no", "key"])
        .filter("earlier < later")
        .filter(lower_bound <= max_distance)
    )
    tail_exprs = (
        f"slice({name}, -int(tail.size), int(tail.size)) AS {name}"
        for name in ("codes", "ids")
    )
    head_exprs = (
        f"slice({name}, 1, int(head.size)) AS probe_{name}" for name in ("codes", "ids")
    )
    indexed = segments.selectExpr("segment AS earlier", *tail_exprs)
    probes = segments.selectExpr("segment AS later", *head_exprs)
    searches = (
        candidates.select("earlier", "later")
        .join(indexed, "earlier")
        .join(probes, "later")
    )
    return searches.repartition("earlier", "later").drop("earlier", "later")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, key_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(
            *batch.select(["codes", "ids", "probe_codes", "probe_ids"]).columns
        ):
            codes, ids, probe_codes, probe_ids = (
                cell.values.to_numpy() for cell in row
            )
            nodes, node_idx = np.unique(
                np.concatenate([ids, probe_ids]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            index = GrayIndex(codes.view(np.uint64))
            for probe_idx, match_idx in index.search(
                probe_codes.view(np.uint64), max_distance, key_bits
            ):
                union_sets(roots, node_idx[len(ids) + probe_idx], node_idx[match_idx])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"a": nodes[roots][is_non_root], "b": nodes[is_non_root]}
            )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int = 2,
    segment_size: int = 8192,
) -> DataFrame:
    """Return edges connecting the ``id`` values of distinct ``fingerprint`` values within ``max_distance`` bits.

    Each search emits only a spanning forest, but the edges ``(a, b)`` give the same connected components
    as the full set of matching pairs. Increasing ``key_blocks`` builds more tables with longer keys, which
    pays off from about ten billion fingerprints. Neither it nor ``segment_size`` affects the components.
    """
    num_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or not 2 <= num_blocks <= 64:
        raise ValueError(
            "the distance and the key blocks must together make 2 to 64 blocks"
        )
    key_bits = key_blocks * (64 // num_blocks)
    permuted_codes = array(
        *(
            _permute_blocks(leading, num_blocks)
            for leading in combinations(range(num_blocks), key_blocks)
        )
    )
    entries = fingerprints.select(
        "id", posexplode(permuted_codes).alias("table_no", "code")
    )
    entries = entries.withColumn("rank", gray_rank(col("code"))).orderBy(
        "table_no", "rank"
    )
    split_partition = partial(
        _split_into_segments, key_bits=key_bits, segment_size=segment_size
    )
    segments = stage(entries.mapInArrow(split_partition, _SEGMENT_SCHEMA))
    self_searches = segments.selectExpr(
        "codes", "ids", "codes AS probe_codes", "ids AS probe_ids"
    )
    searches = self_searches.unionByName(
        _cross_segment_searches(segments, max_distance)
    )
    return searches.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance, key_bits=key_bits),
        "a LONG, b LONG",
    )
