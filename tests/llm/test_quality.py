import itertools
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from peerscope.llm import crf, quality, queries
from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text


def brute_force_marginals(emissions: np.ndarray, coupling: float) -> np.ndarray:
    labelings = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
    weights = np.exp(
        labelings @ emissions + coupling * (np.diff(labelings) == 0).sum(axis=1)
    )
    return weights @ labelings / weights.sum()


def clean(seed: int, lines: int = 4) -> str:
    return "\n".join(
        f"{generate_text(100 * seed + line_no, 30).capitalize()}."
        for line_no in range(lines)
    )


def junk(seed: int, lines: int = 4) -> str:
    """Generate deliberately corrupted text."""
    text = clean(seed, lines)
    return random.Random(seed).choice(
        [text.replace(" ", "$$$ "), text.upper().replace(" ", "!! ")]
    )


@pytest.mark.parametrize("coupling", [0.0, 1.5, -2.0, 9.0])
def test_marginals_match_brute_force(coupling):
    chains = [np.random.default_rng(size).normal(0, 3, size) for size in (1, 7, 2, 11)]
    chain_ids = np.repeat(np.arange(4), list(map(len, chains)))
    expected = np.concatenate(
        [brute_force_marginals(emissions, coupling) for emissions in chains]
    )
    assert crf.marginals(np.concatenate(chains), coupling, chain_ids) == pytest.approx(
        expected, abs=1e-9
    )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    labelings = np.array(list(itertools.product((0, 1), repeat=4)))
    features = rng.normal(size=(3000, 4, 2))
    scores = features @ [1.0, -0.5] @ labelings.T + 1.2 * (np.diff(labelings) == 0).sum(
        axis=1
    )
    labels = labelings[(scores + rng.gumbel(size=scores.shape)).argmax(axis=1)]
    weights, coupling = crf.fit(
        features.reshape(-1, 2), labels.ravel(), np.arange(12_000) // 4
    )
    assert [*weights, coupling] == pytest.approx([1.0, -0.5, 1.2], abs=0.1)


def test_classifies_lines_and_weights_scores_by_length(spark):
    docs_df = create_documents_df(
        spark,
        ((seed, junk(seed) if seed % 3 == 0 else clean(seed)) for seed in range(120)),
    )
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(130)),
        (1, None),
        (None, 0),
        (0, 1),
        (2, 1),
    ]
    model = quality.train(
        docs_df,
        spark.createDataFrame(labels, "doc_id LONG, quality INT"),
        max_documents=100,
    )

    mixed_text = f"{clean(500, 6)}\n\n{junk(501, 2)}"
    texts = [mixed_text, clean(502, 5000), junk(503), *EDGE_CASE_TEXTS, mixed_text]
    results = [
        row
        for (row,) in collect_tuples(
            create_documents_df(spark, enumerate(texts), 1).select(model.assess("text"))
        )
    ]
    predictions = {line["line_no"]: line["good"] > 0.5 for line in results[0]["lines"]}
    assert predictions == {line_no: line_no < 6 for line_no in (0, 1, 2, 3, 4, 5, 7, 8)}
    lengths = [len(line) for line in mixed_text.split("\n") if line]
    assert results[0]["score"] == pytest.approx(
        np.average([line["good"] for line in results[0]["lines"]], weights=lengths)
    )
    assert (
        results[1]["score"] > 0.9
        and results[2]["score"] < 0.1
        and results[0] == results[-1]
    )
    assert [row["score"] for row in results[3:6]] == [0, 0, 0] and all(
        0 <= row["score"] <= 1 for row in results
    )
    assert collect_tuples(
        create_documents_df(spark, [(1, None)]).select(model.assess("text")["score"])
    ) == [(0,)]


@pytest.mark.parametrize("max_lines", [10, 400])
def test_learns_from_corrupted_lines_late_in_long_documents(spark, max_lines):
    # The synthetic documents share a clean prefix; low-quality ones are corrupted only after it.
    docs_df = create_documents_df(
        spark,
        (
            (seed, f"{clean(99, 10)}\n{(junk, clean)[seed % 2](seed, 30)}")
            for seed in range(40)
        ),
    )
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(40)], "doc_id LONG, quality INT"
    )
    with mock.patch.object(quality, "fit", wraps=crf.fit) as fit_spy:
        model = quality.train(docs_df, labels_df, max_lines=max_lines)
    lines_by_label = np.bincount(fit_spy.call_args.args[1], minlength=2)
    assert (
        lines_by_label.all()
        and not (lines_by_label % 40).any()
        and lines_by_label.sum() == max(max_lines, 80)
    )
    scores = dict(
        collect_tuples(docs_df.select("doc_id", model.assess("text")["score"]))
    )
    low_quality_mean, high_quality_mean = (
        np.mean([scores[seed] for seed in range(label, 40, 2)]) for label in (0, 1)
    )
    assert high_quality_mean > low_quality_mean + 0.3


def test_score_defaults_to_one_half_without_labels(spark):
    model = quality.train(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id LONG, quality INT"),
    )
    assert collect_tuples(
        create_documents_df(spark, [(1, "Any\ntext")]).select(
            model.assess("text")["score"]
        )
    ) == [(0.5,)]
    assert (
        collect_tuples(create_documents_df(spark, []).select(model.assess("text")))
        == []
    )


def test_held_out_recall_per_class(spark, fleet_dir):
    labelled_df = queries.quality_scores(spark, fleet_dir).join(
        queries.read_corpus(spark, fleet_dir, "labels"), "doc_id"
    )
    recall_df = (
        labelled_df.filter("held_out")
        .groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
    )
    assert min(dict(collect_tuples(recall_df))[label] for label in (0, 1)) >= 0.9
