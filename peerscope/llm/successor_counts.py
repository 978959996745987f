"""Successor word counts per context, sharded by word and packed into rows of many counts for shuffling.

All counts for a word are colocated in one shard, so a single task can compute its probability in any state.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerscope.llm.contexts import ContextTree, Tokens
from peerscope.llm.texts import (
    numbers_to_binary_array,
    flat_bytes,
    to_list_array,
    factorize_pairs,
    lengths_to_offsets,
    run_offsets,
)
from peerscope.llm.token_rows import NO_WORD

# Words are space-delimited, and ``fan`` is the number of (state, count) entries per word. Spark copies binary in bulk
# but arrays element by element, so integers are serialized as binary: 4 bytes each, or 8 for merged counts.
PACKED_COUNTS_SCHEMA = (
    "shard LONG, words STRING, fan BINARY, states BINARY, counts BINARY"
)
_STATE_BITS = 24
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def assign_shards(words: pa.Array, shards: int) -> np.ndarray:
    """Return each word's shard ID: the sum of the hashes of its 8-byte chunks, modulo ``shards``."""
    data, offsets = flat_bytes(words)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_offsets = lengths_to_offsets(np.diff(offsets) // 8 + 1)
    word_idx = np.repeat(np.arange(len(words)), np.diff(chunk_offsets))
    chunk_starts = (offsets - 8 * chunk_offsets)[word_idx] + 8 * np.arange(
        len(word_idx)
    )
    remaining_bytes = offsets[1:][word_idx] - chunk_starts
    chunks = byte_windows[chunk_starts] & _BYTE_PREFIX_MASKS.take(
        remaining_bytes, mode="clip"
    )
    hashes = (
        (chunks * _HASH_MULTIPLIER).byteswap() + remaining_bytes.view(np.uint64)
    ) * _HASH_MULTIPLIER >> 32
    return np.diff(lengths_to_offsets(hashes.view(np.int64))[chunk_offsets]) % shards


@dataclass(frozen=True)
class Counts:
    """Columnar ``(word, state, count)`` entries, where ``word`` is an index into ``words``."""

    words: pa.Array
    word: np.ndarray
    state: np.ndarray
    count: np.ndarray

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> "Counts":
        """Deserialize packed rows, concatenating their entries in order."""
        fanout, states, counts = (
            flat_bytes(batch[name])[0].view(np.int32)
            for name in ("fan", "states", "counts")
        )
        counts = counts if len(counts) == len(states) else counts.view(np.int64)
        return cls(
            pc.split_pattern(batch["words"], " ").flatten(),
            np.repeat(np.arange(len(fanout)), fanout),
            states,
            counts,
        )

    def pack(self, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize each run of words with the same shard ID into one row. Entries must be sorted by word."""
        fanout = np.bincount(self.word)
        word_offsets = run_offsets(shard_ids)
        entry_offsets = lengths_to_offsets(fanout)[word_offsets]
        return pa.record_batch(
            {
                "shard": shard_ids[word_offsets[:-1]],
                "words": pc.binary_join(to_list_array(word_offsets, self.words), " "),
                "fan": numbers_to_binary_array(word_offsets, fanout.astype(np.int32)),
                "states": numbers_to_binary_array(
                    entry_offsets, self.state.astype(np.int32)
                ),
                "counts": numbers_to_binary_array(entry_offsets, self.count),
            }
        )

    def with_suffixes(self, tree: ContextTree) -> "Counts":
        """Return the counts with each entry replicated for every shorter suffix of its context."""
        levels = [(self.word, self.state, self.count)]
        while (has_parent := levels[-1][1] > 0).any():
            word_ids, states, counts = (column[has_parent] for column in levels[-1])
            levels.append((word_ids, tree.parent[states], counts))
        return Counts(self.words, *map(np.concatenate, zip(*levels)))

    def plus(self, other: "Counts") -> "Counts":
        """Merge two tables by summing their counts. The result has distinct words and is sorted by word and state."""
        words = pa.concat_arrays([self.words, other.words]).dictionary_encode()
        word_ids = words.indices.to_numpy()[
            np.concatenate([self.word, other.word + len(self.words)])
        ]
        keys = entry_keys(
            word_ids, np.concatenate([self.state, other.state], dtype=np.int32)
        )
        counts = np.concatenate([self.count, other.count], dtype=np.int64)[
            np.argsort(keys)
        ]
        keys.sort()
        starts = run_offsets(keys)[:-1]
        return Counts(
            words.dictionary,
            *np.divmod(keys[starts], 1 << _STATE_BITS),
            np.add.reduceat(counts, starts),
        )


class ShardLookup:
    """Count and word code lookup for a shard's row, which must have distinct words and be sorted by word and state.

    ``codes`` are interleaved round-robin across shards and assigned by descending word frequency within each.
    """

    def __init__(self, row: pa.RecordBatch, shards: int):
        table = Counts.unpack(row)
        self._words = table.words
        # Append a sentinel entry that sorts last and represents all out-of-vocabulary words.
        self._keys = np.append(
            entry_keys(table.word, table.state), np.iinfo(np.int64).max
        )
        self._counts = np.append(table.count, 0)
        self.word_counts = np.append(table.count[table.state == 0], 0)
        frequency_order = np.argsort(-self.word_counts[:-1], kind="stable")
        self.codes = np.full(len(self.word_counts), NO_WORD)
        self.codes[frequency_order] = (
            NO_WORD
            + 1
            + row["shard"].to_numpy()
            + shards * np.arange(len(frequency_order))
        )

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's shard-local ID. Out-of-vocabulary words share a sentinel ID."""
        return pc.index_in(words, self._words).fill_null(len(self._words)).to_numpy()

    def counts(self, word_ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the count for each (word ID, state) pair, or 0 if the pair is unseen."""
        keys = entry_keys(word_ids, states)
        positions = np.searchsorted(self._keys, keys)
        return np.where(self._keys[positions] == keys, self._counts[positions], 0)


def empty_counts() -> Counts:
    """Return an empty counts table."""
    return Counts(pa.array([], pa.string()), *np.zeros((3, 0), np.int64))


def entry_keys(word_ids: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Build composite integer keys that sort by word, then state."""
    return word_ids.astype(np.int64) << _STATE_BITS | states


def count_successors(
    tokens: Tokens, states: np.ndarray, shards: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Count tokens by word and state. Return packed rows sorted by shard, and each token's entry index."""
    shard_ids = assign_shards(tokens.words, shards)
    shard_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
    )
    inverse_order = np.empty_like(shard_order)
    inverse_order[shard_order] = np.arange(len(inverse_order))
    word_ids = inverse_order[tokens.ids]
    entry_ids, entry_rows = factorize_pairs(word_ids, states)
    counts = Counts(
        tokens.words.take(shard_order),
        word_ids[entry_rows],
        states[entry_rows],
        np.bincount(entry_ids).astype(np.int32),
    )
    return counts.pack(shard_ids[shard_order]), entry_ids


def iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches into single-row batches."""
    return (
        batch[row_idx : row_idx + 1]
        for batch in batches
        for row_idx in range(len(batch))
    )


def iter_unpacked_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    """Lazily deserialize each packed row into ``Counts``."""
    return map(Counts.unpack, iter_single_row_batches(batches))
