"""Sample corpora and test helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  MiXed   Case\n\nwith\tspace \n",
    "ÉCOLE école İstanbul ΟΔΟΣ ǅ J̌ é straße",
    "no  break  space　\n\x85 \x1c\x1d and\x00nul",
    "it's they'LL 'tis 12345 ½ ٣ x²",
    "日本語のテキスト 👩‍👩‍👧 \U00011de0 ՘a \U0010ffff",
    "a  <|endoftext|> b\n <|startoftext|><|endoftext|><|ENDOFTEXT|> <|endof",
    "a" * 3000 + " " * 100 + "=" * 500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "fingerprint component_id block pos name score ids part shard first payload digest host tokens".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 300) -> str:
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "ion", "st", "ou", "le", "mi", "ré", "to"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, with the conflicting columns added."""
    docs_df = spark.createDataFrame(list(rows), "doc_id LONG, text STRING")
    return with_conflicting_columns(docs_df.coalesce(num_partitions))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the minimum node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
