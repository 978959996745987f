"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer (a substring of ``k`` characters) is an anchor if its minimum-hash s-mer is its first or last.
Selection depends only on the k-mer itself, so an edit preserves all anchors it does not overlap, and
texts with ``2k - s - 1`` consecutive characters in common share an anchor. A fingerprint stores the
anchors' positions and hashes, which is enough to locate shared passages without the original texts.
"""

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from peerscope.functions.text import fill_null

ANCHOR_CHARS = 32
INNER_CHARS = 8

_ANCHOR_DTYPE = np.dtype([("position", "<u4"), ("hash", "<u4")])
# Two of the XXH32 prime constants.
_BASE, _MIXER = 0x9E3779B1, 0x85EBCA77
_PASSAGE_TYPE = pa.struct(
    [("start", pa.int64()), ("other_start", pa.int64()), ("length", pa.int64())]
)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 15)) * np.uint32(_MIXER)


def _rolling_hashes(code_points: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every window of ``window_size`` characters by repeatedly doubling the hashed span."""
    hashes, span = code_points, 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = hashes[:-step] * np.uint32(pow(_BASE, span, 1 << 32)) + hashes[step:]
        span += step
    return _mix_hashes(hashes)


def _rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def find_anchors(text: str, k: int = ANCHOR_CHARS, s: int = INNER_CHARS) -> np.ndarray:
    """Return each closed syncmer's position and hash. A text too short to have any is hashed as a single anchor."""
    if len(text) >= k:
        smer_hashes = _rolling_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"), s)
        min_hashes = _rolling_min(smer_hashes, k - s + 1)
        positions = np.flatnonzero(
            (smer_hashes[: len(min_hashes)] == min_hashes)
            | (smer_hashes[k - s :] == min_hashes)
        )
        if len(positions):
            anchors = np.empty(len(positions), _ANCHOR_DTYPE)
            hashes = smer_hashes[positions + (k - s)]
            for offset in range(0, k - s, s):
                hashes = _mix_hashes(hashes) + smer_hashes[positions + offset]
            anchors["position"], anchors["hash"] = positions, hashes
            return anchors
    return np.array([(0, xxhash.xxh32_intdigest(text.encode()))], _ANCHOR_DTYPE)


def _match_anchors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match the n-th occurrence of each hash in ``left`` to its n-th in ``right`` and return their positions."""
    left, right = (
        np.sort(anchors.view("<u8")).view(_ANCHOR_DTYPE) for anchors in (left, right)
    )
    left_hashes = left["hash"].copy()
    right_hashes = right["hash"].copy()
    right_idx = (
        np.searchsorted(right_hashes, left_hashes)
        + np.arange(len(left_hashes))
        - np.searchsorted(left_hashes, left_hashes)
    )
    is_match = (right_idx < len(right)) & (
        right_hashes.take(right_idx, mode="clip") == left_hashes
    )
    return left["position"][is_match], right["position"][right_idx[is_match]]


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    num_shared = len(_match_anchors(left, right)[0])
    return num_shared / (len(left) + len(right) - num_shared)


def _chain_anchors(
    left: np.ndarray, right: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """Chain overlapping or adjacent anchor matches that have the same offset between the two texts."""
    left_pos, right_pos = (
        positions.astype(np.int64) for positions in _match_anchors(left, right)
    )
    order = np.lexsort((left_pos, right_pos - left_pos))
    left_pos = left_pos[order]
    right_pos = right_pos[order]
    breaks = (
        np.flatnonzero((np.diff(right_pos - left_pos) != 0) | (np.diff(left_pos) > k))
        + 1
    )
    chains = zip(np.split(left_pos, breaks), np.split(right_pos, breaks))
    return sorted(
        (int(a[0]), int(b[0]), int(a[-1] - a[0]) + k) for a, b in chains if len(a) > 1
    )


def _encode_anchors(found: np.ndarray) -> bytes:
    return base64.b64encode(found.tobytes())


def _read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)


def fingerprint(
    text: Column | str, k: int = ANCHOR_CHARS, s: int = INNER_CHARS
) -> Column:
    """Return a text's base64-encoded anchors. Equal texts have equal fingerprints, and null is treated as empty."""
    return compare(text, [], k=k, s=s)["fingerprints"][0]


def compare(
    text: Column | str,
    others: Sequence[Column | str],
    num_fingerprints: int = 1,
    k: int = ANCHOR_CHARS,
    s: int = INNER_CHARS,
) -> Column:
    """Fingerprint ``text`` and compare it with each of ``others`` in the same row. Null is treated as empty.

    The result is a struct: ``fingerprints`` covers the first ``num_fingerprints`` inputs, starting with ``text``,
    and ``likeness`` holds the ``jaccard_similarity`` of ``text`` to each of ``others``.
    """
    if not 0 < s < k:
        raise ValueError("inner runs must be shorter than anchors")

    def compare_rows(*columns: pa.Array) -> pa.Array:
        fingerprints, similarities = [], []
        for row in zip(*columns):
            anchors = [find_anchors(cell.as_py(), k, s) for cell in row]
            fingerprints.append(list(map(_encode_anchors, anchors[:num_fingerprints])))
            similarities.append(
                [_jaccard_similarity(anchors[0], other) for other in anchors[1:]]
            )
        fields = [
            pa.array(fingerprints, pa.list_(pa.string())),
            pa.array(similarities, pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprints", "likeness"])

    compare_udf = arrow_udf(
        compare_rows, "STRUCT<fingerprints: ARRAY<STRING>, likeness: ARRAY<DOUBLE>>"
    )
    return compare_udf(*(fill_null(column, "") for column in (text, *others)))


def jaccard_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the multiset Jaccard similarity of two fingerprints' anchors, or null if either is null."""

    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [
                _jaccard_similarity(_read(a), _read(b)) if a and b else None
                for a, b in pairs
            ],
            pa.float64(),
        )

    return arrow_udf(score, "DOUBLE")(left_col, right_col)


def shared_passages(
    left_col: Column | str, right_col: Column | str, k: int = ANCHOR_CHARS
) -> Column:
    """Return the passages of two or more anchors shared by two fingerprints, or null if either is null.

    Each passage has a zero-based ``start`` in the left text, an ``other_start`` in the right text and a
    ``length``, all in code points.
    """

    def find_passages(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [
                _chain_anchors(_read(a), _read(b), k) if a and b else None
                for a, b in pairs
            ],
            pa.list_(_PASSAGE_TYPE),
        )

    return arrow_udf(
        find_passages, "ARRAY<STRUCT<start: LONG, other_start: LONG, length: LONG>>"
    )(left_col, right_col)
