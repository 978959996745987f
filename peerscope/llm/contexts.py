"""Find frequent contexts for a word-level suffix tree and map each token to its context state."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from peerscope.llm.texts import (
    factorize_pairs,
    lengths_to_offsets,
    reuse_freed_memory,
    slices,
)
from peerscope.operators.staging import stage, temporary_stages


class Tokens:
    """A batch of texts tokenized into ASCII-lowercased words, with an empty string as the end-of-text token.

    ``ids`` index into the distinct ``words``, and ``sizes`` holds the token count of each text.
    """

    def __init__(self, texts: pa.Array):
        reuse_freed_memory()
        normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        terminated = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.binary_join_element_wise(normalized, "", " "),
        )
        word_lists = pc.ascii_split_whitespace(terminated)
        encoded = word_lists.flatten().dictionary_encode()
        self.words = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.sizes = word_lists.value_lengths().to_numpy().astype(np.int64)

    def histories(self, depth: int) -> Iterator[np.ndarray]:
        """Yield the token IDs at lags 1 to ``depth``, left-padding each text with the end-of-text token."""
        lagged_ids = self.ids
        starts = lengths_to_offsets(self.sizes)[:-1]
        for _ in range(depth):
            lagged_ids = np.roll(lagged_ids, 1)
            lagged_ids[starts] = self.ids[-1]
            yield lagged_ids


class ContextTree:
    """Suffix tree of contexts as numbered states. A parent drops its child's oldest word; state 0 is empty.

    A context is a space-separated string of words, ordered from most recent to oldest.
    """

    def __init__(self, contexts: Iterable[str]):
        context_paths = [tuple(context.split(" ")) for context in contexts]
        paths = [
            (),
            *sorted(
                {
                    path[: length + 1]
                    for path in context_paths
                    for length in range(len(path))
                }
            ),
        ]
        path_to_state = {path: state for state, path in enumerate(paths)}
        self.size = len(paths)
        self.depth = np.array([len(path) for path in paths])
        self.parent = np.array([path_to_state[path[:-1]] for path in paths])
        edge_labels = pa.array(
            [path[-1] for path in paths[1:]], pa.string()
        ).dictionary_encode()
        self._words = edge_labels.dictionary
        self._edges = pa.array(self.parent[1:] << 32 | edge_labels.indices.to_numpy())

    def states(self, tokens: Tokens) -> np.ndarray:
        """Return each token's state: the longest context in the tree that is a suffix of its history."""
        word_ids = pc.index_in(tokens.words, self._words).fill_null(-1).to_numpy()
        states = np.zeros(len(tokens.ids), np.int64)
        active_indices = np.arange(len(tokens.ids))
        for lagged_ids in tokens.histories(self.depth.max()):
            active_indices = active_indices[word_ids[lagged_ids[active_indices]] >= 0]
            edge_indices = pc.index_in(
                states[active_indices] << 32 | word_ids[lagged_ids[active_indices]],
                self._edges,
            )
            child_states = edge_indices.fill_null(-1).to_numpy() + 1
            active_indices = active_indices[child_states > 0]
            states[active_indices] = child_states[child_states > 0]
        return states


def _count_local_frequent_contexts(
    batches: Iterator[pa.RecordBatch], depth: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Count contexts that precede at least ``share`` of a slice's tokens. The null context holds the total."""
    for batch in slices(batches):
        tokens = Tokens(batch["text"])
        contexts = pa.nulls(1, pa.string())
        active_indices = np.arange(len(tokens.ids))
        parent_ids = np.zeros_like(tokens.ids)
        yield pa.record_batch({"context": contexts, "tokens": [len(active_indices)]})
        for lagged_ids in tokens.histories(depth):
            context_ids, example_indices = factorize_pairs(
                parent_ids, lagged_ids[active_indices]
            )
            counts = np.bincount(context_ids)
            is_frequent = counts >= share * len(lagged_ids)
            example_indices = example_indices[is_frequent]
            prefixes = pc.binary_join_element_wise(
                contexts.take(parent_ids[example_indices]), "", " "
            ).fill_null("")
            contexts = pc.binary_join_element_wise(
                prefixes,
                tokens.words.take(lagged_ids[active_indices[example_indices]]),
                "",
            )
            yield pa.record_batch({"context": contexts, "tokens": counts[is_frequent]})
            is_active = is_frequent[context_ids]
            active_indices = active_indices[is_active]
            parent_ids = (np.cumsum(is_frequent) - 1)[context_ids[is_active]]


def find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_share: float
) -> tuple[dict[str, int], int]:
    """Return counts for all contexts that precede at least ``min_share`` of the tokens, and the total token count.

    Each slice emits contexts with a local frequency of at least ``min_share / 2``, so a frequent context is
    undercounted by less than that and still passes the same threshold globally. Some rarer contexts may pass
    too, and counts are lower bounds. At most ``2 / min_share`` contexts of each length are returned,
    regardless of corpus size.
    """
    count_contexts = partial(
        _count_local_frequent_contexts, depth=max_depth, share=min_share / 2
    )
    with temporary_stages():
        local_counts = texts.select("text").mapInArrow(
            count_contexts, "context STRING, tokens LONG"
        )
        global_counts = stage(
            local_counts.groupBy("context").agg(F.sum("tokens").alias("tokens"))
        )
        total = global_counts.agg(F.max("tokens")).scalar()
        counts = dict(
            global_counts.filter(col("tokens") >= total * (min_share / 2)).collect()
        )
    token_count = counts.pop(None, 0)
    return counts, token_count
