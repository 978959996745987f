"""Byte-level BPE tokenization that uses backtracking instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair.
The encoder therefore takes the longest token that an Aho-Corasick automaton matches at each position,
falls back to shorter ones while the pair is incompatible, and backtracks when none remain. A candidate
is never retried at the same position, so encoding takes linear time (van Antwerpen and Neubeck, 2024).
"""

import json
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from peerscope.llm.texts import (
    bytes_to_binary_array,
    flat_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from peerscope.llm.vocabulary import (
    BYTE_TO_UNICODE,
    ID_BYTES,
    LETTER_PATTERN,
    PUNCTUATION_PATTERN,
    Encoder,
    BoundedCache,
    as_bytes,
    encode_by_words,
    encode_plain,
    build_word_encoder,
)

# Byte-level pre-tokenizers split a matching word into at most two pieces and keep the leading space attached.
_PLAIN_WORD_PATTERN = f"^( ?{LETTER_PATTERN}+)?{PUNCTUATION_PATTERN}*$"
_UNICODE_TO_BYTE = {character: byte for byte, character in BYTE_TO_UNICODE.items()}
_BEFORE_MERGING = -1


def _parse_tokenizer(tokenizer_json: str) -> dict:
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            not re.fullmatch(r"<\S+", token["content"])
            for token in spec["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return spec


class BacktrackingEncoder:
    """BPE encoder for individual pre-tokenized pieces, represented as one character per byte."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        vocab_size = max(vocabulary.values()) + 1
        self._size = vocab_size
        self._rank = [_BEFORE_MERGING] * vocab_size
        self._halves: list[tuple[int, int] | None] = [None] * vocab_size
        self._merge_rank: dict[int, int] = {}
        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # A merge is unreachable if an earlier merge segments the same bytes differently.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left] * vocab_size + reachable[right])
            ):
                token = reachable[left + right] = vocabulary[left + right]
                self._rank[token], self._halves[token] = rank, (
                    reachable[left],
                    reachable[right],
                )
                self._merge_rank[reachable[left] * vocab_size + reachable[right]] = rank

        self._length = [0] * vocab_size
        self._shorter = [None] * vocab_size
        self._matcher = ahocorasick.Automaton()
        for text, token in reachable.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
            self._length[token] = len(text)
            self._matcher.add_word(
                text.translate(_UNICODE_TO_BYTE), (len(text) - 1, token)
            )
        self._matcher.make_automaton()
        self._compatible = BoundedCache(self._stay_apart)

    def _stay_apart(self, pair_key: int) -> bool:
        """Undo two tokens' merges, latest first, and return True if no merge across their boundary takes priority."""
        left, right = divmod(pair_key, self._size)
        rank, rank_limit = self._rank, math.inf
        while self._merge_rank.get(left * self._size + right, math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._halves[left][1]
            elif rank[right] == _BEFORE_MERGING:
                return True
            else:
                # When ranks tie, the leftmost merge is applied first.
                rank_limit = rank[right] + 1
                right = self._halves[right][0]
        return False

    def encode(self, piece: str) -> list[int]:
        """Return the same token IDs as applying the merges in rank order."""
        lengths = self._length
        prefix_tokens = self._shorter
        compatible = self._compatible
        vocab_size = self._size
        # The next token to try at each position; None means the candidates are exhausted.
        candidates = [0] * (len(piece) + 1)
        for end, (offset, token) in self._matcher.iter(piece):
            candidates[end - offset] = token
        tokens, position, piece_length = [], 0, len(piece)
        while position < piece_length:
            token = candidates[position]
            if token is None:
                position -= lengths[tokens.pop()]
                continue
            candidates[position] = prefix_tokens[token]
            if not tokens or compatible[tokens[-1] * vocab_size + token]:
                tokens.append(token)
                position += lengths[token]
        return tokens


def _build_text_encoder(spec: dict) -> Encoder:
    bpe_encode = BacktrackingEncoder(
        spec["model"]["vocab"], spec["model"]["merges"]
    ).encode
    encode_cached = BoundedCache(
        lambda piece: as_bytes(bpe_encode(piece.decode("latin-1")))
    ).__getitem__
    special_tokens = {
        token["content"]: as_bytes([token["id"]]) for token in spec["added_tokens"]
    }
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    # Use the library's pre-tokenizer: whether a rare character is a letter depends on its Unicode version.
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        return pa.array(
            list(map(encode_cached, pieces.to_numpy(zero_copy_only=False))), pa.binary()
        )

    def encode_part(part: str) -> bytes:
        return b"".join(
            [
                encode_cached(piece.translate(_UNICODE_TO_BYTE).encode("latin-1"))
                for piece, _ in pre_tokenize(part)
            ]
        )

    def encode_word(word: str) -> bytes:
        return b"".join(
            [
                special_tokens.get(part) or encode_part(part)
                for part in special_pattern.split(word)
            ]
        )

    encode_words = build_word_encoder(
        _PLAIN_WORD_PATTERN,
        lambda words: encode_plain(words, encode_pieces),
        encode_word,
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(encode_by_words(texts, encode_words))
        return to_list_array(offsets // ID_BYTES, data.view("<i4"))

    return encode_texts


def _build_text_decoder(spec: dict) -> Encoder:
    id_to_bytes = {
        token: text.translate(_UNICODE_TO_BYTE).encode("latin-1")
        for text, token in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    unknown_id = max(id_to_bytes) + 1
    # The Arrow array serves as an offset table: one buffer of token bytes plus each token's start offset.
    lookup_table = pa.array(
        [id_to_bytes.get(token, b"") for token in range(unknown_id + 1)],
        pa.large_binary(),
    )

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flat_bytes(
            lookup_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        texts = bytes_to_binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    return decode_lists


def encode(text: Column | str, tokenizer_json: str) -> Column:
    """Encode text as token IDs. ``tokenizer_json`` is the content of the tokenizer's JSON file.

    Null or empty text yields an empty array. Special tokens in the text map to their IDs; none are added.
    """
    spec = _parse_tokenizer(tokenizer_json)
    return map_texts(text, lambda: _build_text_encoder(spec), "ARRAY<INT>")


def decode(ids: Column | str, tokenizer_json: str) -> Column:
    """Decode an array of token IDs to text, including special tokens.

    A null array is treated as empty, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    spec = _parse_tokenizer(tokenizer_json)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_build_text_decoder(spec), batches)

    return arrow_udf(decode_batches, "STRING")(ids)


def round_trip(text: Column | str, tokenizer_json: str) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    spec = _parse_tokenizer(tokenizer_json)

    def build_round_trip() -> Encoder:
        encode_texts = _build_text_encoder(spec)
        decode_lists = _build_text_decoder(spec)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_lists(ids)], ["ids", "decoded"]
            )

        return encode_and_decode

    return map_texts(text, build_round_trip, "STRUCT<ids: ARRAY<INT>, decoded: STRING>")
