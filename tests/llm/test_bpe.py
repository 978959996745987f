import hashlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from peerscope.llm import bpe, queries
from peerscope.llm.vocabulary import read_tokenizer
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer("byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("abc", max_size=40),
)
def test_backtracking_matches_standard_bpe_for_any_merges(merge_indices, text):
    tokens, merges = ["a", "b", "c"], []
    for left, right in merge_indices:
        merge = (tokens[left % len(tokens)], tokens[right % len(tokens)])
        if "".join(merge) not in tokens and len("".join(merge)) < 20:
            tokens.append("".join(merge))
            merges.append(merge)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    expected = [token.id for token in models.BPE(vocabulary, merges).tokenize(text)]
    assert bpe.BacktrackingEncoder(vocabulary, merges).encode(text) == expected


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, tokenizer):
    unicode_texts = [
        "".join(f"a{chr(code)} {chr(code)}1{chr(code)}\n " for code in range(0x3100))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *unicode_texts,
        generate_text(1, 200_000),
        generate_text(2, 20_000).replace(" ", ""),
    ]
    encoded_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "ids", bpe.encode("text", tokenizer)
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    for text, ids, decoded in collect_tuples(
        encoded_df.select("text", "ids", bpe.decode("ids", tokenizer))
    ):
        assert (
            ids == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == (text or "")


def test_decodes_edge_case_token_ids(spark, tokenizer):
    id_lists = [None, [], [None, -1, 10**6, 0], [50256], [127], [127, 0, 162, 245]]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids ARRAY<INT>"
    ).select(bpe.decode("ids", tokenizer))
    lossy_texts = Tokenizer.from_str(tokenizer).decode_batch(id_lists[4:])
    assert [text for (text,) in collect_tuples(decoded_df.coalesce(1))] == [
        "",
        "",
        "!",
        "<|endoftext|>",
        *lossy_texts,
    ]


def test_round_trip_handles_empty_input_and_null_text(spark, tokenizer):
    assert (
        collect_tuples(
            create_documents_df(spark, [], 1).select(bpe.round_trip("text", tokenizer))
        )
        == []
    )
    result_df = create_documents_df(spark, [(1, None)], 1).select(
        bpe.round_trip("text", tokenizer)
    )
    assert collect_tuples(result_df) == [({"ids": [], "decoded": ""},)]


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode("text", read_tokenizer("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, fleet_dir, tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer)

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            reference_tokenizer.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = collect_tuples(
        pq.read_table(f"{fleet_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_rows_equal(
        queries.token_round_trips(spark, fleet_dir),
        (build_expected_row(*doc) for doc in docs),
    )
