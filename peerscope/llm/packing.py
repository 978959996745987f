"""Pack documents into training sequences by concatenating their token IDs and splitting at a fixed length.

The first pass tokenizes each document and records its offset within its partition. Prefix sums over the
partition totals convert these to global offsets, which the second pass uses to split at sequence
boundaries. Token IDs are never shuffled, and only the last sequence can be incomplete.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    struct,
    transform,
    unhex,
    when,
)

from peerscope.llm.texts import select_documents, lengths_to_offsets, slices
from peerscope.llm.vocabulary import ID_BYTES
from peerscope.llm.word_end_bpe import text_encoder_factory
from peerscope.operators.staging import stage

_SLICE_BYTES = 16 << 20
_ENCODED_SCHEMA = "doc_id LONG, ids BINARY, doc_tokens LONG, part LONG, before LONG"


def _encode_partition(
    batches: Iterator[pa.RecordBatch], start: Callable, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = start()
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for batch in slices(batches, _SLICE_BYTES):
        token_ids = pc.binary_join_element_wise(
            encode(batch["text"]), end_id.to_bytes(ID_BYTES, "little"), b""
        )
        token_counts = (
            pc.binary_length(token_ids).to_numpy().astype("int64") // ID_BYTES
        )
        offsets = total_tokens + lengths_to_offsets(token_counts)
        total_tokens = offsets[-1]
        yield pa.record_batch(
            [
                batch["doc_id"],
                token_ids,
                token_counts,
                pa.repeat(partition_id, len(batch)),
                offsets[:-1],
            ],
            ["doc_id", "ids", "doc_tokens", "part", "before"],
        )


def pack(
    docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into chunks that fill sequences of ``length`` tokens.

    ``tokenizer_json`` is the content of a tokenizer JSON file, and ``end_id`` is appended to each document.
    Each chunk has a ``doc_id``, a ``start`` within that document's ``doc_tokens``, a ``length``, its
    ``ids`` as little-endian 32-bit integers, and an ``offset`` within sequence ``sequence_id``.

    Null or empty text produces only the end token. Duplicate rows are each packed, and rows with a
    null ID are dropped. Documents are packed in read order.
    """
    encode = partial(
        _encode_partition, start=text_encoder_factory(tokenizer_json), end_id=end_id
    )
    encoded = stage(select_documents(docs).mapInArrow(encode, _ENCODED_SCHEMA))
    # The unpartitioned window only processes one row per first-pass partition.
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    base_offsets = partition_totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("base"),
    )
    with_offsets = encoded.join(stage(base_offsets), "part").selectExpr(
        "doc_id", "doc_tokens", "ids", "base + before AS first"
    )

    bounds_sql = f"""transform(sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length}), number -> struct(
        number AS sequence_id,
        greatest(number * {length} - first, 0) AS start,
        least((number + 1) * {length} - first, doc_tokens) AS stop))"""
    # Bind the token IDs to a lambda variable so they are read once per row rather than once per chunk.
    chunks_sql = f"""transform(array(ids), whole -> transform({bounds_sql}, cut -> struct(
        cut.start AS start,
        cut.stop - cut.start AS length,
        substring(whole, int(cut.start) * {ID_BYTES} + 1, int(cut.stop - cut.start) * {ID_BYTES}) AS ids,
        cut.sequence_id AS sequence_id,
        (first + cut.start) % {length} AS offset)))[0]"""
    return with_offsets.selectExpr("doc_id", "doc_tokens", f"inline({chunks_sql})")


def assemble_sequences(chunks: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Assemble the chunks returned by ``pack`` into one row per sequence.

    Each row has the token ``ids``, the non-padding count ``tokens``, and document ``boundaries`` for
    attention masking. A sequence is padded to ``length`` unless its token count is a power of two.
    """
    chunk_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        array_sort(collect_list(chunk_struct)).alias("pieces"),
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0).otherwise(length - col("tokens")).cast("int")
    )
    padding_hex = repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    ids_hex = array_join(transform("pieces", lambda chunk: F.hex(chunk["ids"])), "")
    boundaries = transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "tokens",
        unhex(concat(ids_hex, padding_hex)).alias("ids"),
        boundaries.alias("boundaries"),
    )
