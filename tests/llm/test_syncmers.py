from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from peerscope.llm import syncmers
from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text


def reference_anchors(text: str, k: int, s: int) -> list[int]:
    def hash_smer(smer: str) -> int:
        return syncmers._rolling_hashes(np.array(list(map(ord, smer)), np.uint32), s)[0]

    smer_hashes = [
        hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(text) - k + 1)
    )
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@given(
    st.text("abé😀", max_size=60), st.sampled_from([(7, 3), (12, 4), (6, 5), (5, 1)])
)
def test_find_anchors_returns_closed_syncmers(text, sizes):
    anchors = syncmers.find_anchors(text, *sizes)
    expected_positions = reference_anchors(text, *sizes)
    assert anchors["position"].tolist() == (expected_positions or [0])
    kmer_hashes = {
        (text[start : start + sizes[0]], value) for start, value in anchors.tolist()
    }
    assert (
        len(kmer_hashes)
        == len({kmer for kmer, _ in kmer_hashes})
        == len({value for _, value in kmer_hashes})
    )


@given(st.text(max_size=50), st.text(min_size=55, max_size=70), st.text(max_size=50))
def test_anchors_are_context_independent(prefix, shared, suffix):
    shifted_anchors = {
        (start + len(prefix), value)
        for start, value in syncmers.find_anchors(shared).tolist()
    }
    assert shifted_anchors <= set(
        syncmers.find_anchors(prefix + shared + suffix).tolist()
    )


def test_similarity_is_multiset_jaccard_of_anchors(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    pairs = [(text, text or "") for text in texts] + [
        (generate_text(2, 300), generate_text(2, n) + generate_text(3, 99))
        for n in (0, 150)
    ]
    df = spark.createDataFrame(pairs, "text STRING, other STRING").coalesce(1)
    left = syncmers.fingerprint("text")
    right = syncmers.fingerprint("other")
    actual = collect_tuples(
        df.select(
            left == right,
            syncmers.jaccard_similarity(left, right),
            syncmers.compare("text", ["other"]),
        )
    )
    assert [row[:2] for row in actual[:-1]] == [(True, 1.0)] * len(texts) + [
        (False, 0.0)
    ]
    a, b = (
        Counter(text[start : start + 32] for start in reference_anchors(text, 32, 8))
        for text in pairs[-1]
    )
    assert 0.2 < actual[-1][1] == (a & b).total() / (a | b).total()
    assert all(
        comparison["likeness"] == [similarity] for _, similarity, comparison in actual
    )


def test_shared_passages_are_located(spark):
    passage = generate_text(1, 100)
    text = generate_text(2, 80) + passage + generate_text(3, 40)
    other = "é" * 7 + passage + generate_text(4, 90)
    df = spark.createDataFrame(
        [(text, other, None)], "text STRING, other STRING, missing STRING"
    ).coalesce(1)
    left = syncmers.fingerprint("text")
    passage_cols = (
        syncmers.shared_passages(left, right)
        for right in (syncmers.fingerprint("other"), "missing")
    )
    [(start, other_start, length)], null_result = df.select(*passage_cols).first()
    assert text[start : start + length] == other[other_start : other_start + length]
    assert length > len(passage) - 50 and null_result is None


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            create_documents_df(spark, []).select(syncmers.fingerprint("text"))
        )
        == []
    )
