"""Corpus processing jobs that write a table or directory. Each is a subcommand of ``python -m peerscope.llm``."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from peerscope import cli
from peerscope.llm import (
    block_naming,
    bpe,
    chat,
    packing,
    quality,
    simhash,
    suffix_tree,
    syncmers,
    url_lists,
    warc,
)
from peerscope.llm.queries import QUALITY_THRESHOLD
from peerscope.llm.vocabulary import read_tokenizer
from peerscope.operators.staging import spread
from peerscope.sinks.tables import write_table


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path))


def filter_quality(
    spark: SparkSession,
    source: str,
    labels: str,
    table: str,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Train a line-level quality model on labelled documents and write all documents that meet ``threshold``."""
    model = quality.train(spark.read.parquet(source), spark.read.parquet(labels))
    return write_table(
        _read(spark, source).filter(model.assess("text")["score"] >= threshold), table
    )


def find_exact_copies(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Write each document's exact-duplicate group size and canonical document, ignoring ASCII case."""
    return write_table(block_naming.find_exact_duplicates(_read(spark, source)), table)


def find_near_copies(
    spark: SparkSession,
    source: str,
    table: str,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 2,
) -> DataFrame:
    """Write each document's SimHash and near-duplicate group."""
    return write_table(
        simhash.find_near_duplicates(
            _read(spark, source), shingle_words, max_distance, key_blocks
        ),
        table,
    )


def fingerprint_documents(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Write each document's syncmer fingerprint, used to locate shared passages without the original text."""
    return write_table(
        _read(spark, source).select(
            "doc_id", syncmers.fingerprint("text").alias("fingerprint")
        ),
        table,
    )


def score_documents(
    spark: SparkSession, source: str, training: str, table: str, max_depth: int = 3
) -> DataFrame:
    """Write each document's log probability under a suffix tree model fitted to the training documents."""
    model = suffix_tree.train(_read(spark, training), max_depth)
    return write_table(model.score(_read(spark, source)), table)


def judge_urls(spark: SparkSession, source: str, entries: str, table: str) -> DataFrame:
    """Write each capture's classification according to the URL list entries valid at fetch time."""
    return write_table(
        url_lists.classify_urls(_read(spark, source), spark.read.parquet(entries)),
        table,
    )


def archive_pages(
    spark: SparkSession, source: str, folder: str, min_revisit_bytes: int = 0
) -> None:
    """Write pages to Zstandard WARC archives with the current timestamp, deduplicating payloads."""
    warc.write_archives(
        spark.read.parquet(source), folder, datetime.now(UTC), min_revisit_bytes
    )


def load_archives(
    spark: SparkSession, source: str, table: str, keep_damaged: bool = False
) -> DataFrame:
    """Load Zstandard WARC records into a table. Corrupt records fail the job unless kept as error rows."""
    return write_table(
        warc.read_archives(spark, source, strict=not keep_damaged), table
    )


def format_chats(
    spark: SparkSession,
    source: str,
    table: str,
    max_tokens: int = 2048,
    history_tokens: int = 512,
) -> DataFrame:
    """Write conversations as training windows of complete turns, with loss masks."""
    return write_table(
        chat.format_windows(spark.read.parquet(source), max_tokens, history_tokens),
        table,
    )


def encode_documents(
    spark: SparkSession, source: str, table: str, tokenizer: str
) -> DataFrame:
    """Write each document's byte-level BPE token IDs, using the given tokenizer JSON file."""
    token_ids = bpe.encode("text", read_tokenizer(tokenizer))
    return write_table(
        _read(spark, source).select("doc_id", token_ids.alias("ids")), table
    )


def pack_documents(
    spark: SparkSession,
    source: str,
    table: str,
    tokenizer: str,
    end_id: int,
    pad_id: int = 0,
    length: int = 2048,
) -> DataFrame:
    """Write documents as packed fixed-length training sequences, with document boundaries."""
    chunks = packing.pack(
        _read(spark, source), read_tokenizer(tokenizer), end_id, length
    )
    return write_table(packing.assemble_sequences(chunks, pad_id, length), table)


JOBS = (
    filter_quality,
    find_exact_copies,
    find_near_copies,
    fingerprint_documents,
    score_documents,
    judge_urls,
    archive_pages,
    load_archives,
    format_chats,
    encode_documents,
    pack_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    cli.main(
        argv, cli.job_parser("peerscope.llm", "Prepare a text corpus on Spark.", JOBS)
    )
