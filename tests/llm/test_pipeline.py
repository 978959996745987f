from itertools import combinations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from peerscope.llm import queries
from tests.helpers import collect_tuples
from tests.llm.samples import (
    reference_connected_components,
    ascii_lower,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_simhash

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_removes_only_expected_documents(spark, fleet_dir):
    labels = dict(
        collect_tuples(
            pq.read_table(f"{fleet_dir}/labels.parquet", columns=["doc_id", "quality"])
        )
    )
    rows = [
        row
        for row in collect_tuples(pq.read_table(f"{fleet_dir}/documents.parquet"))
        if row[0] in labels
    ]
    high_quality_rows = [row for row in rows if labels[row[0]]]
    longest = max(high_quality_rows, key=lambda row: row[4])
    # Add synthetic duplicates and null or empty texts.
    texts = [longest[1], longest[1] + " More.", None, ""]
    rows += [
        longest,
        *((10**6 + n, text, None, None, None) for n, text in enumerate(texts)),
        (None, *longest[1:]),
    ]

    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = with_conflicting_columns(
            spark.createDataFrame(rows, queries.TABLES["documents"])
        )
        result_df = stage(spark, docs_df, fleet_dir)
        assert result_df.columns == COLUMNS or stage is corpus_pipeline.pack_sequences
        results.append(rows := collect_tuples(result_df))
    accepted, exact_deduped, near_deduped, packed = (
        {row[0]: row[1] for row in stage_rows if row[0] is not None}
        for stage_rows in results
    )

    assert (
        len(
            accepted.keys() ^ {*(row[0] for row in high_quality_rows), 10**6, 10**6 + 1}
        )
        <= 4
    )
    assert sorted(row[0] for row in results[1]) == sorted(
        {ascii_lower(accepted[doc_id]): doc_id for doc_id in sorted(accepted)}.values()
    )
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in exact_deduped.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert (
        near_deduped.keys()
        == set(reference_connected_components(fingerprints, edges).values())
        == packed.keys()
    )
    assert (
        longest[0] not in exact_deduped
        and 10**6 + 1 in exact_deduped.keys() - near_deduped.keys()
    )


@pytest.mark.parametrize(
    "drop_copies", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_does_not_deduplicate_against_dropped_rows(spark, fleet_dir, drop_copies):
    rows = [
        (1, "alder"),
        (1, "willow"),
        (2, "willow"),
        (3, "birch"),
        (3, "birch"),
        (3, "willow"),
        (None, "oak"),
    ]
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], queries.TABLES["documents"]
    )
    deduped_df = drop_copies(spark, docs_df, fleet_dir)
    assert sorted(collect_tuples(deduped_df.select("doc_id", "text"))) == [
        (1, "alder"),
        (2, "willow"),
        (3, "birch"),
    ]


def test_removes_small_duplicate_set_without_shuffling_documents(spark, fleet_dir):
    deduped_df = corpus_pipeline.drop_near_copies(
        spark, queries.read_corpus(spark, fleet_dir, "documents"), fleet_dir
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "partitioning(" not in plan.lower()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table in ("documents", "labels"):
        spark.createDataFrame([], queries.TABLES[table]).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
