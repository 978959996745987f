"""CLI tests for the corpus jobs. All texts, chat turns and blocklist entries are synthetic."""

from datetime import UTC, datetime

import pytest
from tokenizers import Tokenizer

from peerscope.llm import jobs, queries
from peerscope.llm.vocabulary import read_tokenizer
from tests.helpers import assert_rows_equal
from tests.llm.test_quality import clean, junk

TEXTS = ["a red fox", "A Red Fox", "a  red fox", None]


@pytest.fixture
def saved(spark, tmp_path):
    def write_table(name: str, rows, schema: str) -> str:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, **options):
        output_path = str(tmp_path / command)
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        jobs.main([command, f"--table={output_path}", *flags])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def docs(saved) -> str:
    return saved("docs", enumerate(TEXTS), "doc_id INT, text STRING")


def test_finds_exact_and_near_duplicates(run, docs):
    assert_rows_equal(
        run("find-exact-copies", source=docs).select("doc_id", "keep_id"),
        enumerate([1, 1, 2, 3]),
    )
    assert_rows_equal(
        run("find-near-copies", source=docs).select("doc_id", "component_id"),
        enumerate([0, 0, 0, 3]),
    )
    assert (
        run("fingerprint-documents", source=docs)
        .select("fingerprint")
        .distinct()
        .count()
        == 4
    )


def test_scores_documents_with_separate_training_corpus(run, docs, saved):
    training_path = saved("training", [(1, "a fox")], "doc_id LONG, text STRING")
    scores_df = run("score-documents", source=docs, training=training_path, max_depth=1)
    assert_rows_equal(scores_df.select("doc_id", "n_known"), enumerate([3, 3, 3, 1]))


def test_encodes_and_packs_documents(run, docs):
    tokenizer_name = "byte_bpe_50k.json"
    ids = [
        encoding.ids
        for encoding in Tokenizer.from_str(read_tokenizer(tokenizer_name)).encode_batch(
            [text or "" for text in TEXTS]
        )
    ]
    assert dict(
        run("encode-documents", source=docs, tokenizer=tokenizer_name).collect()
    ) == dict(enumerate(ids))
    num_full, remainder = divmod(sum(map(len, ids)) + len(ids), 4)
    packed_df = run(
        "pack-documents", source=docs, tokenizer=tokenizer_name, end_id=50256, length=4
    )
    assert_rows_equal(
        packed_df.select("sequence_id", "tokens"),
        enumerate([4] * num_full + [remainder]),
    )


def test_filters_low_quality_documents_and_preserves_columns(run, saved):
    rows = [
        (seed, clean(seed) if seed % 2 else junk(seed), "web") for seed in range(60)
    ]
    source_path = saved("docs", rows, "doc_id LONG, text STRING, score STRING")
    labels_path = saved(
        "labels", ((seed, seed % 2) for seed in range(50)), "doc_id LONG, quality INT"
    )
    assert_rows_equal(
        run("filter-quality", source=source_path, labels=labels_path), rows[1::2]
    )


def test_archives_and_loads_pages(run, saved, tmp_path):
    source_path = saved(
        "pages", [(1, "https://example.org/", "<p>")], queries.TABLES["pages"]
    )
    jobs.main(
        [
            "archive-pages",
            f"--source={source_path}",
            f"--folder={tmp_path / 'archives'}",
        ]
    )
    assert_rows_equal(
        run("load-archives", source=tmp_path / "archives").select("payload"),
        [(b"<p>",)],
    )


def test_applies_url_blocklist_as_of_fetch_time(run, saved):
    before, listed_at, after = (
        datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3)
    )
    captures = [(1, "https://example.org/", before), (2, "https://example.org/", after)]
    source_path = saved(
        "captures", captures, "page_id LONG, url STRING, fetched_at TIMESTAMP"
    )
    schema = "list_name STRING, pattern STRING, action STRING, listed_at TIMESTAMP, expires_at TIMESTAMP"
    entries_path = saved(
        "entries", [("spam", "example.org", "block", listed_at, None)], schema
    )
    assert_rows_equal(
        run("judge-urls", source=source_path, entries=entries_path).select(
            "page_id", "blocked"
        ),
        [(1, False), (2, True)],
    )


def test_formats_chats(run, saved):
    source_path = saved(
        "turns",
        [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")],
        queries.TABLES["conversations"],
    )
    assert_rows_equal(
        run("format-chats", source=source_path).select("text"),
        [("<s>[INST]Hi[/INST][REPLY]Hello</s>",)],
    )
