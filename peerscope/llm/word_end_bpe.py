"""Fast BPE encoding for sequence packing: the same IDs as ``tokenizers``, at a fraction of the cost per word.

A tokenizer with an end-of-word suffix lowercases text and drops whitespace, so words can be encoded
independently. Most words are letters with optional trailing punctuation, and their merges are
vectorized. All other words, and all other tokenizer types, fall back to the ``tokenizers`` library.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from peerscope.llm.texts import bytes_to_binary_array, flat_bytes, lengths_to_offsets
from peerscope.llm.vocabulary import (
    BYTE_TO_UNICODE,
    ID_BYTES,
    LETTER_PATTERN,
    PUNCTUATION_PATTERN,
    Encoder,
    as_bytes,
    encode_by_words,
    encode_plain,
    build_word_encoder,
)

# Normalization and pre-tokenization settings of tokenizers with an end-of-word suffix.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_WORD_PATTERN = rf"^[ \n]*{LETTER_PATTERN}{{0,40}}{PUNCTUATION_PATTERN}{{0,10}}$"


class _Merges:
    """A tokenizer's BPE merge rules, stored as arrays."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pa.array(
            [vocabulary[first] << 32 | vocabulary[second] for first, second in merges]
        )
        self._merged = np.array(
            [vocabulary[first + second] for first, second in merges], np.int32
        )
        self._inner, self._final = (
            np.array(
                [
                    vocabulary[chr(BYTE_TO_UNICODE[byte]) + suffix]
                    for byte in range(256)
                ],
                np.int32,
            )
            for suffix in ("", model["end_of_word_suffix"])
        )

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(first.astype(np.int64) << 32 | second, self._pairs)
            .fill_null(len(self._pairs))
            .to_numpy()
        )

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces at once, repeatedly applying each piece's lowest-rank merge until none remain."""
        data, offsets = flat_bytes(pieces)
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        tokens = self._inner[data]
        is_last = np.zeros(len(data), bool)
        tokens[ends], is_last[ends] = self._final[data[ends]], True
        no_merge_rank = len(self._pairs)
        # Track the token positions in unfinished pieces, and the rank of merging each token with the next.
        positions = np.arange(len(data))
        ranks = np.where(
            is_last, no_merge_rank, self._ranks(tokens, np.roll(tokens, -1))
        )
        sizes = np.diff(ends, prepend=-1)
        while len(sizes):
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)),
                lengths_to_offsets(sizes)[:-1],
            )
            has_merge = best >> 32 < no_merge_rank
            merge_idx = best[has_merge] & 0xFFFFFFFF
            left = positions[merge_idx]
            right = positions[merge_idx + 1]
            tokens[left], is_last[left], tokens[right] = (
                self._merged[ranks[merge_idx]],
                is_last[right],
                -1,
            )
            changed_idx = np.r_[merge_idx - 1, merge_idx]
            new_right = np.r_[left, positions.take(merge_idx + 2, mode="clip")]
            new_left = positions[changed_idx]
            ranks[changed_idx] = np.where(
                is_last[new_left],
                no_merge_rank,
                self._ranks(tokens[new_left], tokens[new_right]),
            )
            is_active = np.repeat(has_merge, sizes)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            sizes = sizes[has_merge] - 1
        return bytes_to_binary_array(
            tokens[tokens >= 0].view(np.uint8),
            lengths_to_offsets(tokens >= 0)[offsets] * ID_BYTES,
        )


def _is_word_end_tokenizer(spec: dict) -> bool:
    model = spec["model"]
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRETOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            re.fullmatch(r"<\S+", token["content"]) for token in spec["added_tokens"]
        )
    )


def text_encoder_factory(tokenizer_json: str) -> Callable[[], Encoder]:
    """Return a factory that each task calls to create an encoder, which maps each text to its packed token IDs."""
    spec = json.loads(tokenizer_json)
    merges = _Merges(spec["model"]) if _is_word_end_tokenizer(spec) else None

    def create_encoder() -> Encoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_fallback(text: str) -> bytes:
            return as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

        if merges is None:
            return lambda texts: pa.array(
                list(map(encode_fallback, texts.to_pylist())), pa.binary()
            )

        def encode_vectorized(words: pa.Array) -> pa.Array:
            return encode_plain(
                pc.utf8_lower(pc.ascii_ltrim_whitespace(words)), merges.encode
            )

        encode_words = build_word_encoder(
            _PLAIN_WORD_PATTERN, encode_vectorized, encode_fallback
        )
        return lambda texts: encode_by_words(texts, encode_words)

    return create_encoder
