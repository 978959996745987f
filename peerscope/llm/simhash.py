"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, STOC 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, ifnull

from peerscope.llm.components import connected_components
from peerscope.llm.hamming_index import find_near_duplicate_edges
from peerscope.llm.texts import select_documents, map_texts
from peerscope.operators.staging import stage, temporary_stages

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42
# Largest batch that cannot overflow a 16-bit counter.
_HASH_BATCH_SIZE = 0xFFFF


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a BIGINT: the bits set in more than half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Shingles are not deduplicated.
    Text with fewer than ``shingle_words`` words forms one shingle; null or blank text hashes to zero.
    """
    return map_texts(
        text, lambda: partial(_simhashes, shingle_words=shingle_words), "LONG"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, key_blocks: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and each
    connected component is identified by its minimum document ID. Fingerprints are deduplicated before
    the search. Duplicate input rows are preserved, and rows with a null ID are dropped.
    """
    fingerprints = stage(
        select_documents(docs).select(
            "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    with temporary_stages() as stage_result:
        distinct_fingerprints = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
        )
        components = connected_components(
            find_near_duplicate_edges(distinct_fingerprints, max_distance, key_blocks)
        )
        component_lookup = distinct_fingerprints.join(
            components, col("id") == col("node"), "left"
        )
        component_lookup = stage_result(
            component_lookup.select(
                "fingerprint", ifnull("component", "id").alias("component_id")
            )
        )
    fingerprint_hex = format_string("%016x", "fingerprint")
    return fingerprints.join(component_lookup, "fingerprint").select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
