"""Load tokenizer files and encode a corpus by tokenizing only its distinct words.

The supported tokenizers never merge characters across the start of whitespace. A task therefore splits
its texts there, encodes each distinct word once, and reassembles the token IDs with vectorized operations.
Token IDs are serialized as little-endian uint32 values in a byte string.
"""

import os
import re
import sys
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerscope.llm.texts import bytes_to_binary_array, flat_bytes

ID_BYTES = 4
_MEMO_KEYS, _MEMO_KEY_BYTES = 500_000, 128

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)
}

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Latin, Greek and Cyrillic letters that are unchanged by normalization and lowercase to a single letter.
LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]"
# Punctuation that starts neither a contraction nor a special token.
_PUNCTUATION_CHARS = '!"#$%&()*+,-./:;=?@[\\]^_`{|}~'
PUNCTUATION_PATTERN = f"[{re.escape(_PUNCTUATION_CHARS)}]"

Encoder = Callable[[pa.Array], pa.Array]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON file. Relative names resolve against ``directory``, by default ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
        encoding="utf-8"
    )


def as_bytes(ids: list[int]) -> bytes:
    """Pack token IDs into a byte string."""
    return array("I", ids).tobytes()


class BoundedCache(dict):
    """Memoizes a function for small keys until full. Nothing is evicted, as frequent keys appear early in a corpus."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) < _MEMO_KEYS and sys.getsizeof(key) <= _MEMO_KEY_BYTES:
            self[key] = value
        return value


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed known not to follow whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode_by_words(texts: pa.Array, encode_words: Encoder) -> pa.Array:
    """Return each text's token IDs. ``encode_words`` receives the distinct words, including leading whitespace."""
    data, text_offsets = flat_bytes(texts)
    word_offsets = _word_offsets(data, text_offsets)
    words = bytes_to_binary_array(data, word_offsets).dictionary_encode()
    ids, id_offsets = flat_bytes(
        encode_words(words.dictionary.view(pa.string())).take(words.indices)
    )
    return bytes_to_binary_array(
        ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
    )


def encode_plain(words: pa.Array, encode_pieces: Encoder) -> pa.Array:
    """Encode each word as two pieces, letters and trailing punctuation, either of which may be empty."""
    data, offsets = flat_bytes(words)
    piece_offsets = np.repeat(offsets, 2)[:-1]
    piece_offsets[1::2] += pc.binary_length(
        pc.ascii_rtrim(words, _PUNCTUATION_CHARS)
    ).to_numpy()
    pieces = bytes_to_binary_array(data, piece_offsets).dictionary_encode()
    ids, id_offsets = flat_bytes(encode_pieces(pieces.dictionary).take(pieces.indices))
    return bytes_to_binary_array(ids, id_offsets[::2])


def build_word_encoder(
    plain_pattern: str, plain_encoder: Encoder, fallback_encoder: Callable[[str], bytes]
) -> Encoder:
    """Combine a vectorized encoder for words matching ``plain_pattern`` with a cached per-word fallback."""
    cache = BoundedCache(fallback_encoder)

    def encode_words(words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, plain_pattern).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = pa.array(
            [cache[word] for word in words.filter(~is_plain).to_pylist()], pa.binary()
        )
        indices = (
            np.where(
                is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [fallback_ids, plain_encoder(words.filter(is_plain))]
        ).take(indices)

    return encode_words
