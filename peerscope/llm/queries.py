"""Predefined corpus queries over a directory of ``documents``, ``labels``, ``pages`` and ``conversations`` tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from peerscope.functions.binding import bind_columns
from peerscope.llm import (
    block_naming,
    bpe,
    packing,
    quality,
    simhash,
    suffix_tree,
    warc,
)
from peerscope.llm.vocabulary import read_tokenizer
from peerscope.operators.staging import spread
from peerscope.plans.workspace import Workspace
from peerscope.sources.tables import read_parquet

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
QUALITY_THRESHOLD = 0.3
_QUALITY_TEST_FOLD, _LANGUAGE_TEST_FOLD = 0, 1


def read_corpus(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read one of the corpus tables."""
    return read_parquet(spark, Workspace(spark, sf_dir).path(table), TABLES[table])


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_corpus(spark, sf_dir, "documents"))


def _in_fold(fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == fold


def train_quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Train the line-level quality model on labelled documents, holding out one of five folds."""
    train_labels = read_corpus(spark, sf_dir, "labels").filter(
        ~_in_fold(_QUALITY_TEST_FOLD)
    )
    return quality.train(read_corpus(spark, sf_dir, "documents"), train_labels)


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences using the word-end tokenizer, with a checksum per chunk."""
    chunks = packing.pack(
        docs, read_tokenizer("word_bpe_49k.json"), end_id=1, length=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (Hamming distance <= 4 per edge)."""
    return simhash.find_near_duplicates(
        _read_documents(spark, sf_dir), shingle_words=4, max_distance=4
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and canonical document, ignoring ASCII case."""
    return block_naming.find_exact_duplicates(_read_documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_training_documents(_read_documents(spark, sf_dir)).drop("ids")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree model trained on four of five folds."""
    docs = _read_documents(spark, sf_dir)
    is_held_out = _in_fold(_LANGUAGE_TEST_FOLD)
    model = suffix_tree.train(docs.filter(~is_held_out), scoring=True)
    train_tokens = lit(model.shape.tokens).cast("long").alias("train_tokens")
    scores = model.training_scores.unionByName(
        model.score(docs.filter(is_held_out))
    ).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back as a page index."""
    archive_dir = Workspace(spark, sf_dir).output("archives")
    warc.write_archives(
        read_corpus(spark, sf_dir, "pages"),
        archive_dir,
        datetime.now(UTC),
        min_revisit_bytes=0,
    )
    return warc.page_index(warc.read_archives(spark, archive_dir, payloads=False))


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token IDs and decoded text."""
    round_trip = bpe.round_trip("text", read_tokenizer("byte_bpe_50k.json"))
    return bind_columns(_read_documents(spark, sf_dir), trip=round_trip).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1, predicted label and held-out flag."""
    scored = bind_columns(
        _read_documents(spark, sf_dir),
        score=train_quality_model(spark, sf_dir).assess("text")["score"],
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(_QUALITY_TEST_FOLD).alias("held_out"), "score", predicted
    )
