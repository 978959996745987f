import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, split

from peerscope.llm import queries, suffix_tree
from peerscope.llm.texts import factorize_pairs
from peerscope.llm.token_rows import EncodedTokens, TokenLayout
from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)

WEIGHTS = (0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.98)


def extract_context_token_pairs(text: str | None, depth: int):
    tokens = [""] * depth + split_words(text) + [""]
    return [
        (tuple(tokens[i - depth : i]), tokens[i]) for i in range(depth, len(tokens))
    ]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, depth: int, naming_cost: float):
        self.depth = depth
        self.after = defaultdict(Counter)
        self.weight = {}
        for history, word in (
            pair for text in texts for pair in extract_context_token_pairs(text, depth)
        ):
            for start in range(depth + 1):
                self.after[history[start:]][word] += 1
        self.total = {context: counts.total() for context, counts in self.after.items()}
        for context in sorted(self.after.keys() - {()}, key=len):
            gain, weight = max(
                (self.gain(context, weight), weight) for weight in WEIGHTS
            )
            if gain > 0.01 * self.total[context] + naming_cost:
                self.weight[context] = weight

    def gain(self, context, weight: float) -> float:
        return sum(
            count
            * math.log(
                self.chance(context, word, 1, weight)
                / self.chance(context[1:], word, 1)
            )
            for word, count in self.after[context].items()
        )

    def chance(
        self, context, word: str, left_out: int = 0, weight: float | None = None
    ) -> float:
        if not context:
            unigrams = self.after[()]
            return (unigrams[word] - left_out + 0.5) / (
                self.total[()] - left_out + 0.5 * (len(unigrams) + 1)
            )
        weight = weight or self.weight.get(context)
        backoff_prob = self.chance(context[1:], word, left_out)
        if not weight:
            return backoff_prob
        context_prob = (self.after[context][word] - left_out) / max(
            self.total[context] - left_out, 1
        )
        return weight * context_prob + (1 - weight) * backoff_prob

    def row(self, doc_id: int, text: str | None) -> tuple:
        pairs = extract_context_token_pairs(text, self.depth)
        known_count = sum(word in self.after[()] for _, word in pairs)
        base_score = sum(math.log10(self.chance((), word)) for _, word in pairs)
        return (
            doc_id,
            len(pairs),
            known_count,
            base_score,
            sum(math.log10(self.chance(*pair)) for pair in pairs),
        )


def generate_markov_text(seed: int, num_phrases: int) -> str:
    """Generate text where each word depends on up to three preceding words and a third of the words are "the"."""
    rng = random.Random(seed)
    phrases = ["red the the fox", "old the the owl", "The end", "a red door"]
    return " ".join(
        f"{rng.choice(phrases)} {generate_text(rng.random(), 1)}"
        for _ in range(num_phrases)
    )


def test_scores_match_brute_force(spark):
    corpus = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(seed, 40) for seed in range(30)),
        generate_markov_text(0, 40),
        generate_markov_text(99, 3000),
    ]
    docs = list(
        enumerate([*corpus, generate_markov_text(100, 50), "never seen the fox"])
    )
    reference = ReferenceSuffixTree(corpus, depth=3, naming_cost=-math.log(0.002))
    assert {len(context) for context in reference.weight} == {1, 2, 3}
    model = suffix_tree.train(
        create_documents_df(spark, enumerate(corpus)),
        3,
        broadcast_share=0.002,
        naming_cost=-math.log(0.002),
    )
    rare_count = (
        model.branches.select(inline(arrays_zip("states", split("tails", "\n"))))
        .distinct()
        .count()
    )
    assert (
        model.sharding.salts
        and rare_count
        and (model.shape.weights > 0).sum() + rare_count == len(reference.weight)
    )
    assert_rows_equal(
        model.score(create_documents_df(spark, [*docs, (None, "no id")], 2)),
        (reference.row(*doc) for doc in docs),
    )
    assert_rows_equal(
        model.score(create_documents_df(spark, docs), tokens_at_once=7),
        (reference.row(*doc) for doc in docs),
    )
    duplicate_scores_df = model.score(create_documents_df(spark, [(1, "red fox")] * 2))
    assert_rows_equal(
        duplicate_scores_df,
        [(1, *(2 * value for value in reference.row(1, "red fox")[1:]))],
    )


@pytest.mark.parametrize(("depth", "broadcast_share"), [(1, 0.01), (4, 0.01), (3, 1)])
def test_scoring_uses_rare_contexts_regardless_of_broadcast_share(
    spark, depth, broadcast_share
):
    corpus = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(seed, 40) for seed in range(20)),
        *["quartz sphinx"] * 2,
    ]
    docs = list(
        enumerate(
            [
                *corpus,
                "a quartz sphinx",
                "quartz fox",
                "quartz unheard",
                generate_markov_text(100, 50),
            ]
        )
    )
    reference = ReferenceSuffixTree(corpus, depth, naming_cost=-math.log(2e-5))
    assert (
        reference.total[("quartz",)] == 2
        and reference.chance(("quartz",), "sphinx") > 0.9
    )
    model = suffix_tree.train(
        create_documents_df(spark, enumerate(corpus)), depth, broadcast_share
    )
    assert_rows_equal(
        model.score(create_documents_df(spark, docs)),
        (reference.row(*doc) for doc in docs),
    )


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_batched_token_processing_cleans_up_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_TOKENS_WORTH_A_WAVE", 1500, raising=False)
    monkeypatch.setattr(suffix_tree, "_LEXICON_WORDS", 32, raising=False)
    corpus = [
        *(generate_markov_text(seed, 40) for seed in range(20)),
        *[generate_text(1, 60, vocabulary=10**6)] * 3,
    ]
    docs = [
        (-(2**63), corpus[0]),
        (2**63 - 1, corpus[-1]),
        (0, None),
        (1, generate_markov_text(100, 400)),
    ]
    reference = ReferenceSuffixTree(corpus, depth=3, naming_cost=-math.log(2e-5))
    files_before = list_shuffle_files(spark)
    model = suffix_tree.train(
        create_documents_df(spark, enumerate(corpus)), broadcast_share=0.05
    )
    scores_df = model.score(create_documents_df(spark, docs))
    assert_rows_equal(scores_df, (reference.row(*doc) for doc in docs))
    assert list_shuffle_files(spark) <= files_before
    assert len({Path(file).parent for file in model.branches.inputFiles()}) == 4


def test_scoring_deduplicates_word_lookups_per_slice_and_sends_each_token_once(
    spark, monkeypatch
):
    original_serve = suffix_tree._serve
    lookup_counts = Counter()

    def serve_spy(table_df, requests_df, *args):
        lookup_counts[
            "branches" if "tails" in table_df.columns else "words"
        ] += requests_df.agg(F.sum("tokens")).first()[0]
        return original_serve(table_df, requests_df, *args)

    corpus = [generate_markov_text(seed, 40) for seed in range(5)]
    text = "red the the fox " * 500
    reference = ReferenceSuffixTree(corpus, depth=3, naming_cost=-math.log(2e-5))
    model = suffix_tree.train(create_documents_df(spark, enumerate(corpus)))
    monkeypatch.setattr(suffix_tree, "_serve", serve_spy)
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, text)])), [reference.row(1, text)]
    )
    assert lookup_counts == {"words": 4, "branches": 2001}


def test_train_returns_scores_for_training_documents(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_TOKENS_WORTH_A_WAVE", 3000)
    monkeypatch.setattr(suffix_tree, "_LEXICON_WORDS", 32)
    corpus = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(seed, 40) for seed in range(20)),
        *[generate_text(1, 60, vocabulary=10**6)] * 3,
    ]
    reference = ReferenceSuffixTree(corpus, depth=3, naming_cost=-math.log(2e-5))
    files_before = list_shuffle_files(spark)
    model = suffix_tree.train(
        create_documents_df(spark, enumerate(corpus)),
        broadcast_share=0.05,
        scoring=True,
    )
    assert (
        model.shape.weights.any()
        and len({Path(file).parent for file in model.branches.inputFiles()}) > 1
    )
    assert_rows_equal(
        model.training_scores, (reference.row(*doc) for doc in enumerate(corpus))
    )
    assert list_shuffle_files(spark) <= files_before


def test_query_sends_each_token_once_with_nulls_and_duplicate_ids(
    spark, monkeypatch, tmp_path
):
    original_send = suffix_tree._TokenRouter.send
    sent_counts = []

    def send_spy(router, encoded_df):
        sent_counts.append(encoded_df.agg(F.sum("tokens")).first()[0])
        return original_send(router, encoded_df)

    def is_held_out(doc_id: int) -> bool:
        return crc32(str(doc_id).encode()) % 5 == 1

    docs = list(
        enumerate(
            [None, "", " ", *(generate_markov_text(seed, 20) for seed in range(20))]
        )
    )
    create_documents_df(spark, [*docs, *docs, (None, "no id")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    reference = ReferenceSuffixTree(
        [text for doc_id, text in docs * 2 if not is_held_out(doc_id)],
        3,
        -math.log(2e-5),
    )
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            2 * token_count,
            2 * known_count,
            reference.total[()],
            2 * base_score,
            2 * score,
        )
        for doc_id, token_count, known_count, base_score, score in (
            reference.row(*doc) for doc in docs
        )
    ]
    monkeypatch.setattr(suffix_tree._TokenRouter, "send", send_spy)
    assert_rows_equal(queries.language_model_scores(spark, str(tmp_path)), expected)
    assert sum(sent_counts) == sum(row[2] for row in expected)


@pytest.mark.parametrize("codes", [2**31, 2**31 + 1, 2**36])
def test_pack_unpack_preserves_large_token_codes(codes):
    layout = TokenLayout(2, codes, {}, chances=True)
    tokens = EncodedTokens(
        np.array([[codes - 1, 1, 2], [3, codes - 1, 0]]),
        {"chance": np.array([0, 0.2, 0.3])},
    )
    unpacked = layout.unpack(layout.pack(tokens, np.array([300, 7, 300])))
    assert unpacked.words.tolist() == [[1, codes - 1, 2], [codes - 1, 3, 0]]
    assert unpacked.fields["chance"].tolist() == [0.2, 0, 0.3]


@pytest.mark.parametrize("large", [9, 2**31 - 1])
def test_factorize_pairs_assigns_sorted_codes_without_overflow(large):
    first = np.array([large, 0, large, large], np.int32)
    second = np.array([large, large, 0, large], np.int32)
    codes, unique_indices = factorize_pairs(first, second)
    assert codes.tolist() == [2, 0, 1, 2] and codes[unique_indices].tolist() == [
        0,
        1,
        2,
    ]


def test_model_trained_on_empty_corpus_can_score(spark):
    model = suffix_tree.train(create_documents_df(spark, []))
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, "two words")])),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_training_scores_are_empty_for_empty_corpus(spark):
    assert suffix_tree.train(
        create_documents_df(spark, []), scoring=True
    ).training_scores.isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, fleet_dir):
    held_out_df = queries.language_model_scores(spark, fleet_dir).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
