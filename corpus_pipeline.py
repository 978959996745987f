"""Build training sequences from raw documents: quality filtering, exact and near deduplication, then packing.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last return the columns of ``documents``. Null
text is treated as empty and rejected by the quality stage; other nulls pass through. The deduplication
stages drop rows with a null id. They also deduplicate by id first, keeping the first row in sort order,
so a document is only ever dropped as a duplicate of one that is retained.
"""

from pyspark.sql import DataFrame, SparkSession

from peerscope.llm import block_naming, queries, simhash
from peerscope.llm.texts import deduplicate_by_id, exclude_ids
from peerscope.operators.staging import spread, stage, temporary_stages
from peerscope.session import configure

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_output_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return docs.select(*_COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the line-level quality model, trained on the labelled documents in ``sf_dir``."""
    score = queries.train_quality_model(spark, sf_dir).assess("text")["score"]
    return spread(_select_output_columns(spark, docs)).filter(
        score >= queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the highest id."""
    docs = deduplicate_by_id(_select_output_columns(spark, docs))
    return exclude_ids(
        docs, block_naming.find_exact_duplicates(spread(docs)).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster."""
    docs = deduplicate_by_id(_select_output_columns(spark, docs))
    clusters_df = simhash.find_near_duplicates(
        spread(docs), shingle_words=4, max_distance=4
    )
    return exclude_ids(docs, clusters_df.filter("doc_id != component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the segments of the packed training sequences, with their ids."""
    return queries.pack_training_documents(spread(_select_output_columns(spark, docs)))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with temporary_stages() as persist_result:
        for stage_fn in filter_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
