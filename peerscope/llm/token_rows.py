"""Compact serialization of tokens for shuffles: dictionary-encoded words, with many tokens per row.

The encoding is lossless. Every word in a model's vocabulary has a unique code, and ``NO_WORD``
represents all out-of-vocabulary words.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from peerscope.llm.texts import (
    numbers_to_binary_array,
    lengths_to_offsets,
    reuse_freed_memory,
    run_offsets,
)

TOKEN_ROW_SCHEMA = "shard LONG, tokens LONG, numbers BINARY"
NO_WORD = 0


@dataclass(frozen=True)
class EncodedTokens:
    """A batch of tokens. Each token has one column of codes in ``words`` and one value in each of ``fields``."""

    words: np.ndarray
    fields: Mapping[str, np.ndarray]


def _concat_tokens(batches: list[EncodedTokens]) -> EncodedTokens:
    fields = {
        name: np.concatenate([batch.fields[name] for batch in batches])
        for name in batches[0].fields
    }
    return EncodedTokens(np.hstack([batch.words for batch in batches]), fields)


def rebatch_tokens(
    batches: Iterable[EncodedTokens], min_tokens: int
) -> Iterator[EncodedTokens]:
    """Concatenate consecutive batches until they reach ``min_tokens``. Never yields an empty batch."""
    pending, num_tokens = [], 0
    for batch in batches:
        pending.append(batch)
        num_tokens += batch.words.shape[1]
        if num_tokens >= min_tokens:
            yield _concat_tokens(pending)
            pending, num_tokens = [], 0
    if num_tokens:
        yield _concat_tokens(pending)


@dataclass(frozen=True)
class TokenLayout:
    """Serialized token layout: ``words`` codes per token, each less than ``codes``, and the dtypes of ``fields``.

    If ``chances`` is set, the ``chance`` field is included too. It is mostly zero, so it is stored sparsely.
    """

    words: int
    codes: int
    fields: Mapping[str, str]
    chances: bool = False

    @property
    def _types(self) -> Mapping[str, str]:
        return {**self.fields, "chance": "?"} if self.chances else self.fields

    @property
    def _code_type(self) -> str:
        return "<i4" if self.codes <= 1 << 31 else "<i8"

    def pack(self, tokens: EncodedTokens, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize tokens into one row per shard, preserving their order within each shard."""
        shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max()))
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(shard_ids[order])
        fields = {name: tokens.fields[name][order] for name in self._types}
        rows = self.cut(
            EncodedTokens(tokens.words.take(order, axis=1), fields), offsets
        )
        return pa.record_batch(
            {"shard": shard_ids[order[offsets[:-1]]].astype(np.int64), **rows}
        )

    def cut(
        self, tokens: EncodedTokens, offsets: np.ndarray | None = None
    ) -> dict[str, pa.Array]:
        """Serialize tokens into rows delimited by ``offsets``, or into a single row by default.

        Values are split into byte planes for better compression.
        """
        offsets = np.array([0, tokens.words.shape[1]]) if offsets is None else offsets
        words = np.ascontiguousarray(tokens.words, self._code_type)
        fields = {
            name: np.ascontiguousarray(tokens.fields[name], dtype)
            for name, dtype in self._types.items()
        }
        planes = np.stack(self._byte_ranks(EncodedTokens(words, fields)))
        codec = pa.Codec("zstd")
        blobs = [
            codec.compress(planes[:, start:end].copy().data, asbytes=True)
            for start, end in pairwise(offsets)
        ]
        rows = {
            "tokens": pa.array(np.diff(offsets)),
            "numbers": pa.array(blobs, pa.binary()),
        }
        if self.chances:
            nonzero = np.flatnonzero(fields["chance"])
            rows["chances"] = numbers_to_binary_array(
                np.searchsorted(nonzero, offsets), tokens.fields["chance"][nonzero]
            )
        return rows

    def unpack(self, rows: pa.RecordBatch | pa.Table) -> EncodedTokens:
        """Deserialize packed rows and concatenate their tokens in row order."""
        reuse_freed_memory()
        offsets = lengths_to_offsets(rows["tokens"].to_numpy()).tolist()
        codec = pa.Codec("zstd")
        fields = {
            name: np.empty(offsets[-1], dtype) for name, dtype in self._types.items()
        }
        tokens = EncodedTokens(
            np.zeros((self.words, offsets[-1]), self._code_type), fields
        )
        targets = self._byte_ranks(tokens)
        planes = np.empty((len(targets), offsets[-1]), np.uint8)
        for (start, end), blob in zip(pairwise(offsets), rows["numbers"]):
            decompressed = codec.decompress(
                blob.as_buffer(), (end - start) * len(targets)
            )
            planes[:, start:end] = np.frombuffer(decompressed, np.uint8).reshape(
                len(targets), -1
            )
        for target, plane in zip(targets, planes):
            target[:] = plane
        if self.chances:
            nonzero, fields["chance"] = np.flatnonzero(fields["chance"]), np.zeros(
                offsets[-1]
            )
            fields["chance"][nonzero] = np.frombuffer(
                b"".join(rows["chances"].to_pylist())
            )
        return tokens

    def _byte_ranks(self, tokens: EncodedTokens) -> list[np.ndarray]:
        """Return views of each column's byte planes (byte 0, byte 1, ...), omitting the codes' unused high bytes."""
        code_bytes = math.ceil(self.codes.bit_length() / 8)
        columns = [(codes, code_bytes) for codes in tokens.words] + [
            (field, None) for field in tokens.fields.values()
        ]
        return [
            plane
            for values, num_bytes in columns
            for plane in values[:, None].view(np.uint8).T[:num_bytes]
        ]
