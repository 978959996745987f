import hashlib
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq

from peerscope.llm import queries
from peerscope.llm.block_naming import EXACT_DUPLICATES_SQL, find_exact_duplicates
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ascii_lower,
    generate_text,
)


def expected(rows):
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].add(doc_id)
    for text, ids in ids_by_text.items():
        for doc_id in ids:
            yield doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(1, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        long_text,
        long_text.title(),
        long_text + "!",
        "!" + long_text[1:],
    ]
    rows = [
        *enumerate(texts),
        (2**63 - 1, "one"),
        (-(2**63), long_text),
        (3, "one"),
        (4, "another text, same id"),
    ]
    assert_rows_equal(
        find_exact_duplicates(
            create_documents_df(spark, [*rows, (None, "one")]), block_bytes=30_000
        ),
        expected(rows),
    )


def test_handles_skewed_blocks_shared_prefixes_and_reordered_blocks(cutting):
    texts = ["aabbcc"] * 30 + [
        "aabb",
        "bbaa",
        "aa",
        "aaaa",
        "aabbc",
        "aabbccaa",
        "aaé",
        "aaÉ",
        "AAé",
        "aabbcc",
    ]
    rows = [*enumerate(texts), (0, "aabbcc")]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(cutting, rows), block_bytes=2),
        expected(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, fleet_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{fleet_dir}/documents.parquet")
        )
        expected_table = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_rows_equal(
        queries.exact_duplicate_groups(spark, fleet_dir), collect_tuples(expected_table)
    )
