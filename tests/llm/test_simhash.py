import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql.functions import col, shiftrightunsigned

from peerscope.llm.components import connected_components
from peerscope.llm.hamming_index import GrayIndex, gray_rank, find_near_duplicate_edges
from peerscope.llm.simhash import find_near_duplicates
from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    create_documents_df,
    generate_text,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(codes: dict[int, int], max_distance: int):
    return (
        (a, b)
        for a, b in combinations(codes, 2)
        if (codes[a] ^ codes[b]).bit_count() <= max_distance
    )


def generate_clustered_codes(num_clusters: int, cluster_size: int) -> list[int]:
    rng = random.Random(1)
    centers = [
        0,
        (1 << 64) - 1,
        *(rng.getrandbits(64) for _ in range(num_clusters - 2)),
    ]
    bit_flips = (
        rng.sample(range(64), rng.randrange(2, 6))
        for _ in range(num_clusters * cluster_size)
    )
    return sorted(
        {
            centers[n % num_clusters] ^ sum(1 << bit for bit in bits)
            for n, bits in enumerate(bit_flips)
        }
    )


def test_near_duplicate_groups_match_brute_force(spark):
    edited_texts = [
        generate_text(1, 600) + " " + generate_text(seed, seed) for seed in range(2, 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *[generate_text(99, 30)] * 40,
        generate_text(99, 30).title(),
        generate_text(5, 70_000),
    ]
    rows = [(7 - 3 * index, text) for index, text in enumerate(texts)]
    codes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        codes, find_pairs_within_distance(codes, 4)
    )
    assert len(set(component_ids.values())) < len(set(codes.values()))
    rows.append(rows[-2])
    expected = [
        (doc_id, f"{codes[doc_id]:016x}", component_ids[doc_id]) for doc_id, _ in rows
    ]
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, [*rows, (None, "no id")])),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_gray_rank_inverts_gray_code(spark):
    gray_code = col("id").bitwiseXOR(shiftrightunsigned("id", 1))
    assert spark.range(-300, 300).filter(gray_rank(gray_code) != col("id")).isEmpty()


def test_index_search_matches_brute_force_hamming_search():
    codes = np.array(generate_clustered_codes(7, 100), np.uint64)
    actual_pairs = {
        pair for hits in GrayIndex(codes).search(codes, 4) for pair in zip(*hits)
    }
    assert actual_pairs == set(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4))
    )


def test_preserves_connectivity_when_key_spans_multiple_segments(cutting):
    codes = dict(enumerate(generate_clustered_codes(3, 90)))
    signed_codes = [
        (node_id, code - (code >> 63 << 64)) for node_id, code in codes.items()
    ]
    edges = collect_tuples(
        find_near_duplicate_edges(
            cutting.createDataFrame(signed_codes, "id LONG, fingerprint LONG"),
            4,
            segment_size=5,
        )
    )
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(codes, find_pairs_within_distance(codes, 4))


def test_finds_components_of_chain_and_star_graphs_across_partitions(cutting):
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
        *[(1002, 1001)] * 9,
    ]
    components_df = connected_components(
        cutting.createDataFrame(edges, "a LONG, b LONG"), links_at_once=100
    )
    assert_rows_equal(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
