"""Shared operator helpers for normalizing documents and processing text batches as flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ifnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

from peerscope.operators.staging import stage

SLICE_BYTES = 4 << 20


def select_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID and replacing null text with an empty string."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "ifnull(text, '') AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row that sorts first. Rows with a null ID are dropped.

    Duplicates are detected from the IDs alone, so full rows are neither shuffled nor sorted if there are none.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = stage(
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    first_rows = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(struct("*")).alias("row"))
    )
    return valid_docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        stage(first_rows.select("row.*"))
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove the documents whose ``doc_id`` is in ``excluded``.

    The IDs are staged so that Spark knows their size: it broadcasts a small set and shuffles the texts
    only for a large one.
    """
    return docs.join(stage(excluded.select("doc_id")), "doc_id", "left_anti")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's zero-based dense rank, and the index of one occurrence of each distinct pair.

    Each pair must fit in 62 bits.
    """
    keys = np.multiply(first, int(second.max(initial=0)) + 1, dtype=np.int64)
    keys += second
    index_bits = len(keys).bit_length()
    # NumPy's sort is several times faster than argsort, so pack the indices into the low bits when they fit.
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        keys <<= index_bits
        keys |= np.arange(len(keys))
        keys.sort()
        order = keys & ((1 << index_bits) - 1)
        keys >>= index_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_new = np.ones(len(keys), bool)
    codes = np.empty_like(order)
    is_new[1:] = keys[1:] != keys[:-1]
    codes[order] = np.cumsum(is_new, out=keys)
    codes -= 1
    return codes, order[np.flatnonzero(is_new)]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of a string or binary array, and the offsets of its elements."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View bytes as an Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def numbers_to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """View a numeric array as an Arrow binary array, split at the given element offsets."""
    return bytes_to_binary_array(values.view(np.uint8), offsets * values.itemsize)


@cache
def reuse_freed_memory() -> None:
    """Make the allocator reuse freed memory, avoiding page faults for each short-lived array.

    glibc malloc retains up to twice the size of the largest block it has freed, if that block was under 32 MB.
    """
    np.empty(31 << 20, np.uint8)


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    # Per-slice arrays live for milliseconds, so allocating huge pages for each costs more than it saves.
    np._core.multiarray._set_madvise_hugepage(False)
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return pairwise(run_offsets(np.r_[0, end_offsets][:-1] // slice_bytes).tolist())


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice's ``text`` exceeds ``slice_bytes`` by at most one row."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"], slice_bytes):
            yield batch[start:end]


def map_texts(
    text: Column | str,
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    data_type: str,
) -> Column:
    """Apply a transform to slices of a text column, treating null as empty.

    ``start`` is a factory that each task calls to create the transform.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = start()
        for texts in batches:
            for slice_start, slice_end in _slice_bounds(texts, SLICE_BYTES):
                yield transform(texts[slice_start:slice_end])

    return arrow_udf(transform_batches, data_type)(ifnull(text, lit("")))
