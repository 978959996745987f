"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972), using Spark built-ins.

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each gets the ID of its last
occurrence as its content ID (the ``name`` column). Pairs of adjacent IDs then get new IDs, level by level,
until each document has a single ID. IDs match only if the bytes match, so hash collisions cannot cause
false duplicates, and no sorted row is larger than a block.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    expr,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from peerscope.functions.binding import let
from peerscope.llm.texts import select_documents, lower_ascii
from peerscope.operators import ordered
from peerscope.operators.staging import stage, temporary_stages

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

# The variant column is a checksum, used only to distinguish texts that incorrectly share a doc_id.
_DOCUMENT_KEYS = ("doc_id", "variant")
_OCCURRENCE_ID_SQL = "CAST(doc_id * 10000000000000000000BD + (shiftleft(variant, 31) + pos) AS DECIMAL(38, 0))"
# Below this many copies of a block (about 1 MB), splitting the key across tasks is not worthwhile.
_MIN_HOT_ROWS = 1000


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks; an empty text yields one block. The digest is set only on the first block."""

    def split_bytes(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(block_bytes))
        blocks = transform(starts, lambda start: substring(data, start, block_bytes))
        return struct(
            crc32(data).alias("variant"),
            sha2(data, 256).alias("digest"),
            blocks.alias("blocks"),
        )

    data = lower_ascii(col("text")).cast("binary")
    texts = select_documents(docs).select(
        "doc_id",
        octet_length("text").alias("bytes"),
        inline(array(let(data, split_bytes))),
    )
    blocks = texts.select(
        *_DOCUMENT_KEYS, "bytes", "digest", posexplode("blocks").alias("pos", "block")
    )
    return blocks.select(
        *_DOCUMENT_KEYS,
        "pos",
        expr(f"greatest(bytes - 1, 0) DIV {block_bytes}").alias("last_pos"),
        when(col("pos") == 0, col("digest")).alias("text_sha256"),
        "block",
    )


def _assign_content_ids(
    df: DataFrame, content_cols: Sequence[str], hot_keys: ordered.HotKeys
) -> DataFrame:
    """Replace the content columns with a content ID in ``name``. Hot keys are sorted in slices to limit skew."""
    content_id = ordered.group_max(expr(_OCCURRENCE_ID_SQL))
    return stage(
        ordered.scan(
            df, content_cols, ["doc_id", "pos"], hot_keys, name=content_id
        ).drop(*content_cols)
    )


def _pairs(content_ids: DataFrame) -> DataFrame:
    """Pair adjacent content IDs as ``left`` and ``right``; a trailing unpaired ID has a null ``right``."""
    is_left = col("pos") % 2 == 0
    parent_positions = (
        shiftright(col_name, 1).alias(col_name) for col_name in ("pos", "last_pos")
    )
    return content_ids.groupBy(*_DOCUMENT_KEYS, *parent_positions).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
        F.max("text_sha256").alias("text_sha256"),
    )


def compute_text_identities(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and a ``(level, name)`` key that matches if and only if the texts do."""
    with temporary_stages() as stage_result:
        hot_keys = ordered.detect_hot_keys(
            docs,
            ["block"],
            partial(_split_into_blocks, block_bytes=block_bytes),
            _MIN_HOT_ROWS,
        )
        content_ids, completed_dfs = (
            _assign_content_ids(
                _split_into_blocks(docs, block_bytes), ["block"], hot_keys
            ),
            [],
        )
        for level in count():
            completed_dfs.append(
                content_ids.filter("last_pos = 0").withColumn("level", lit(level))
            )
            pending_df = content_ids.filter("last_pos > 0")
            if pending_df.isEmpty():
                break
            # A pair is never more frequent than its left ID, so skip detection once a level has no hot keys.
            left_ids = pending_df.filter("pos % 2 = 0").selectExpr("name AS left")
            hot_keys = hot_keys and ordered.detect_hot_keys(
                left_ids, ["left"], min_rows=_MIN_HOT_ROWS
            )
            content_ids = _assign_content_ids(
                _pairs(pending_df), ["left", "right"], hot_keys
            )
        return stage_result(
            reduce(DataFrame.union, completed_dfs)
            .select("doc_id", "text_sha256", "level", "name")
            .distinct()
        )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group exact duplicates and mark the document with the highest ID in each group as the one to keep.

    Texts are compared after ASCII lowercasing, with null treated as empty. The result has
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the lowercased text.
    Rows with the same ID and text count as one document, and rows with a null ID are dropped.
    """
    group_aggs = {
        "keep_id": ordered.group_max("doc_id"),
        "group_size": ordered.group_sum(lit(1)),
    }
    identities = compute_text_identities(docs, block_bytes)
    key_cols = ["level", "name"]
    hot_keys = ordered.detect_hot_keys(identities, key_cols, min_rows=_MIN_HOT_ROWS)
    grouped_df = ordered.scan(identities, key_cols, ["doc_id"], hot_keys, **group_aggs)
    return grouped_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )
