"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

Each line is described by language-agnostic surface features of itself and its adjacent lines. A
document's score is the expected fraction of its characters that belong to good lines.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline_outer,
    isnotnull,
    lit,
    regexp_count,
    xxhash64,
)

from peerscope.llm.crf import fit, marginals
from peerscope.llm.texts import (
    select_documents,
    flat_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from peerscope.operators.staging import stage, temporary_stages

# Character classes whose ratios are used as features. Non-ASCII characters are counted by their UTF-8 lead byte.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
_BYTE_TO_CHAR_CLASS = np.select(
    [np.isin(range(256), list(char_class)) for char_class in _CHAR_CLASSES],
    range(len(_CHAR_CLASSES)),
    len(_CHAR_CLASSES),
)
_NUM_FEATURES = len(_CHAR_CLASSES) + 8
# Pseudocounts added to ratio denominators so that very short lines don't produce extreme values.
_PRIOR_CHARS, _PRIOR_WORDS = 20, 4


class _Lines(NamedTuple):
    """Document index, line number, character count and features for each non-blank line in a batch."""

    document: np.ndarray
    number: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def _count_duplicates(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count duplicate 32-bit values per group, excluding first occurrences."""
    keys = np.sort(group_ids << 32 | values)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_groups)


def _featurize_lines(texts: pa.Array) -> _Lines:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    nonblank_idx = np.flatnonzero(pc.binary_length(lines).to_numpy())
    doc_idx = pc.list_parent_indices(lines_by_doc).to_numpy()[nonblank_idx]
    lines = lines.take(nonblank_idx)
    num_lines = len(nonblank_idx)
    char_counts, (data, offsets) = pc.utf8_length(lines).to_numpy(), flat_bytes(lines)

    num_classes = len(_CHAR_CLASSES) + 1
    bin_idx = (
        np.repeat(np.arange(num_lines) * num_classes, np.diff(offsets))
        + _BYTE_TO_CHAR_CLASS[data]
    )
    class_counts = np.bincount(bin_idx, minlength=num_lines * num_classes).reshape(
        num_lines, num_classes
    )[:, :-1]

    words_by_line = pc.ascii_split_whitespace(lines)
    line_idx = pc.list_parent_indices(words_by_line).to_numpy()
    words = words_by_line.flatten()
    word_counts = np.bincount(line_idx, minlength=num_lines)
    word_ids = words.dictionary_encode().indices.to_numpy()
    consecutive_repeats = np.bincount(
        line_idx[1:][(word_ids[1:] == word_ids[:-1]) & (line_idx[1:] == line_idx[:-1])],
        minlength=num_lines,
    )
    short_word_counts = np.bincount(
        line_idx[pc.binary_length(words).to_numpy() <= 3], minlength=num_lines
    )
    _, unique_line_idx, line_frequencies = np.unique(
        doc_idx << 32 | lines.dictionary_encode().indices.to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    word_stats = np.column_stack(
        [
            consecutive_repeats,
            short_word_counts,
            _count_duplicates(line_idx, word_ids, num_lines),
        ]
    )
    features = np.column_stack(
        [
            class_counts / (char_counts[:, None] + _PRIOR_CHARS),
            word_stats / (word_counts[:, None] + _PRIOR_WORDS),
            np.log(char_counts),
            np.log((char_counts + _PRIOR_CHARS) / (word_counts + _PRIOR_WORDS)),
            line_frequencies[unique_line_idx] > 1,
            np.isin(data[offsets[:-1]], list(string.ascii_lowercase.encode())),
            np.isin(data[offsets[1:] - 1], list(b'.?"')),
        ]
    )
    return _Lines(
        doc_idx,
        nonblank_idx - lines_by_doc.offsets.to_numpy()[doc_idx],
        char_counts,
        features,
    )


def _group_by_text(
    lines: _Lines, texts: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [lines.number, *fields.values()], ["line_no", *fields]
    )
    return to_list_array(
        lengths_to_offsets(np.bincount(lines.document, minlength=texts)), entries
    )


def _line_features(texts: pa.Array) -> pa.Array:
    lines = _featurize_lines(texts)
    features = to_list_array(
        np.arange(len(lines.chars) + 1) * _NUM_FEATURES, lines.features.ravel()
    )
    return _group_by_text(lines, len(texts), features=features)


def _add_neighbor_features(features: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
    """Append a bias term and the features of the previous and next lines, each with a presence indicator."""
    current = np.column_stack([features, np.ones(len(chain_ids))])
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    same_chain = (chain_ids[1:] == chain_ids[:-1])[:, None]
    previous[1:], following[:-1] = current[:-1] * same_chain, current[1:] * same_chain
    return np.hstack([current, previous, following])


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization statistics and CRF parameters for line-level quality scoring."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def assess(self, text: Column | str) -> Column:
        """Return a quality ``score`` from 0 to 1 and the probability that each of the text's ``lines`` is ``good``.

        Blank lines are ignored, so null, empty or blank text has no lines and scores 0.
        """
        return_type = (
            "STRUCT<score: DOUBLE, lines: ARRAY<STRUCT<line_no: LONG, good: DOUBLE>>>"
        )
        return map_texts(text, lambda: self._assess, return_type)

    def _assess(self, texts: pa.Array) -> pa.Array:
        lines = _featurize_lines(texts)
        features = _add_neighbor_features(
            (lines.features - self.center) / self.spread, lines.document
        )
        good_probs = marginals(
            (features * self.weights).sum(axis=1), self.coupling, lines.document
        )
        good_chars = np.bincount(lines.document, good_probs * lines.chars, len(texts))
        total_chars = np.bincount(lines.document, lines.chars, len(texts))
        fields = [
            good_chars / np.maximum(total_chars, 1),
            _group_by_text(lines, len(texts), good=good_probs),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "lines"])


def _limit_sample_by_lines(sample: DataFrame, max_lines: int) -> DataFrame:
    """Select documents in ``draw`` order until ``max_lines`` is reached, always including the first of each label."""
    nonblank_count = F.sum(regexp_count("text", lit(r"\S[^\n]*"))).alias("lines")
    line_counts = (
        sample.groupBy("draw", "quality")
        .agg(nonblank_count)
        .filter("lines > 0")
        .collect()
    )
    selected_keys = []
    seen_labels = set()
    total_lines = 0
    for sample_key, label, num_lines in sorted(line_counts):
        if total_lines < max_lines or label not in seen_labels:
            selected_keys.append(sample_key)
            seen_labels.add(label)
            total_lines += num_lines
    keys_df = sample.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    return sample.join(broadcast(keys_df), "draw")


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 50_000,
) -> QualityModel:
    """Fit the model on documents whose ``quality`` in ``labels`` is 0 or 1; lines inherit the document label.

    Training uses a deterministic sample of at most ``max_documents`` complete documents. Sampling stops at
    the document that reaches ``max_lines``, then adds one document for any missing label. Documents are
    concatenated in pairs to form chains, so the CRF sees label transitions between lines.

    Null labels are ignored and conflicting labels resolve to 0. With no labels, every line scores 0.5.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = doc_labels.join(
        select_documents(docs), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    sample = select_documents(docs).join(
        broadcast(matched_labels.orderBy("draw").limit(max_documents)), "doc_id"
    )
    features_col = map_texts(
        "text",
        lambda: _line_features,
        "ARRAY<STRUCT<line_no: LONG, features: ARRAY<DOUBLE>>>",
    )
    with temporary_stages():
        lines = _limit_sample_by_lines(stage(sample), max_lines).select(
            "draw", "quality", inline_outer(features_col)
        )
        table = lines.filter(isnotnull("line_no")).toArrow()
    if not len(table):
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.zeros(3 * (_NUM_FEATURES + 1)),
            0.0,
        )

    table = table.sort_by([("draw", "ascending"), ("line_no", "ascending")])
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    chain_ids = np.unique(table["draw"].to_numpy(), return_inverse=True)[1] // 2
    features = _add_neighbor_features((features - mean) / std, chain_ids)
    return QualityModel(
        mean, std, *fit(features, table["quality"].to_numpy(), chain_ids)
    )
