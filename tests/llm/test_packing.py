import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from peerscope.llm.packing import pack, assemble_sequences
from peerscope.llm.vocabulary import read_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text


def numbers(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_reconstruct_documents_and_fill_sequences(spark, name):
    unicode_text = "".join(
        f"A{chr(code)} {chr(code)}1{chr(code)}'s\n" for code in range(0x3100)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        generate_text(1, 50_000),
        *[generate_text(2, 90)] * 5,
    ]
    tokenizer = read_tokenizer(name)
    chunks = pack(
        create_documents_df(spark, [*enumerate(texts), (None, "no id")]),
        tokenizer,
        end_id=1,
        length=100,
    ).collect()

    tokens_by_doc, position = defaultdict(list), 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 100)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= 100 - chunk.offset
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += numbers(chunk.ids)
        position += chunk.length
    expected = Tokenizer.from_str(tokenizer).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(expected)
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)


@pytest.mark.parametrize(("words", "last"), [(5, 4), (6, 8)])
def test_packs_duplicate_rows_and_pads_last_sequence_unless_length_is_power_of_two(
    spark, words, last
):
    chunks_df = pack(
        create_documents_df(spark, [(1, "a " * words)] * 2),
        read_tokenizer("word_bpe_49k.json"),
        end_id=1,
        length=8,
    )
    first, second = (
        assemble_sequences(chunks_df, pad_id=0, length=8)
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = ([320] * words + [1]) * 2
    assert numbers(first.ids) + numbers(second.ids) == token_ids + [0] * (
        8 + last - len(token_ids)
    )
    assert [tuple(boundary) for boundary in first.boundaries] == [
        (0, words + 1, 1, 0),
        (words + 1, 7 - words, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(
        create_documents_df(spark, []), read_tokenizer("word_bpe_49k.json"), end_id=1
    ).isEmpty()
