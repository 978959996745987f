"""Suffix tree branches below the broadcast upper tree, stored in a table that scales with the corpus.

A token's ``state`` is its longest context in the broadcast tree, and its tail is the remaining history,
most recent word first. Each branch is keyed by the state and first tail word, and is stored in one shard
with all its longer contexts. There are no hot keys, because all frequent contexts are broadcast.

A token's ``words`` are its own word followed by its tail, padded with ``NO_WORD``.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from peerscope.llm.texts import to_list_array, factorize_pairs
from peerscope.llm.token_rows import (
    NO_WORD,
    TOKEN_ROW_SCHEMA,
    EncodedTokens,
    TokenLayout,
)

# One row per shard. Each context has a state, a weight and one line of word codes in ``tails``.
# ``fan`` is the context's number of successors in the packed words and counts.
BRANCH_SCHEMA = f"{TOKEN_ROW_SCHEMA}, states ARRAY<INT>, tails STRING, weights ARRAY<DOUBLE>, fan ARRAY<INT>"


def _successor_layout(codes: int) -> TokenLayout:
    return TokenLayout(1, codes, {"count": "<i4"})


def _levels_to_row(levels: list[pa.RecordBatch]) -> dict[str, pa.Array]:
    contexts, row = pa.concat_batches(levels), {}
    for name in contexts.column_names:
        list_array = to_list_array(np.array([0, len(contexts)]), contexts[name])
        row[name] = (
            pc.binary_join(list_array, "\n")
            if contexts[name].type == pa.string()
            else list_array
        )
    return row


def fit_branches(
    shard_id: int,
    tokens: EncodedTokens,
    codes: int,
    weight_fn: Callable[..., np.ndarray],
) -> pa.Table:
    """Fit interpolation weights for a shard's contexts and retain those with a positive weight.

    ``tokens`` must hold all of the shard's tokens, with their leave-one-out probabilities under the
    broadcast tree in ``chance``. Return one row of retained contexts, or an empty table if there are none.
    """
    words = tokens.words
    states = tokens.fields["state"]
    token_idx = np.arange(len(states))
    context_ids = states.astype(np.int64)
    probs = tokens.fields["chance"]
    context_batches, successors = [], []
    for depth in range(1, len(words)):
        context_ids, context_rows = factorize_pairs(
            context_ids, words[depth][token_idx]
        )
        entry_ids, entry_rows = factorize_pairs(context_ids, words[0][token_idx])
        entry_contexts = context_ids[entry_rows]
        parent_probs = probs[entry_rows]
        totals = np.bincount(context_ids)
        counts = np.bincount(entry_ids)
        fanout = np.bincount(entry_contexts)
        leave_one_out_probs = (counts - 1) / np.maximum(totals[entry_contexts] - 1, 1)
        weights = weight_fn(
            entry_contexts, counts, leave_one_out_probs / parent_probs - 1, totals
        )

        retained_contexts = np.flatnonzero(weights > 0)
        retained_entries = np.flatnonzero(weights[entry_contexts] > 0)
        representative_idx = token_idx[context_rows[retained_contexts]]
        successor_codes = words[0][token_idx[entry_rows[retained_entries]]]
        tails = pa.array(words[1 : depth + 1, representative_idx].T.ravel()).cast(
            pa.string()
        )
        context_columns = {
            "states": states[representative_idx].astype(np.int32),
            "tails": pc.binary_join(
                to_list_array(np.arange(len(retained_contexts) + 1) * depth, tails), " "
            ),
            "weights": weights[retained_contexts],
            "fan": fanout[retained_contexts].astype(np.int32),
        }
        context_batches.append(pa.record_batch(context_columns))
        successors.append((successor_codes, counts[retained_entries]))
        if depth + 1 == len(words):
            break

        # Prune contexts with no repeated successor: leave-one-out estimates are zero for them and all their extensions.
        extendable_idx = np.flatnonzero(
            (fanout < totals)[context_ids] & (words[depth + 1][token_idx] != NO_WORD)
        )
        if not len(extendable_idx):
            break
        token_idx = token_idx[extendable_idx]
        context_ids = context_ids[extendable_idx]
        probs = (
            parent_probs
            + weights[entry_contexts] * (leave_one_out_probs - parent_probs)
        )[entry_ids[extendable_idx]]
    successor_codes, counts = map(np.concatenate, zip(*successors))
    packed = _successor_layout(codes).cut(
        EncodedTokens(successor_codes[None], {"count": counts})
    )
    row = pa.table({"shard": [shard_id], **packed, **_levels_to_row(context_batches)})
    return row if any(map(len, context_batches)) else row[:0]


class Branches:
    """Index over one shard's retained contexts, as returned by ``fit_branches``."""

    def __init__(self, row: pa.RecordBatch, codes: int):
        states, weights, fanout = (
            row[name].flatten().to_numpy() for name in ("states", "weights", "fan")
        )
        tails = pc.split_pattern(pc.split_pattern(row["tails"], "\n").flatten(), " ")
        offsets = tails.offsets.to_numpy()
        lengths = tails.value_lengths().to_numpy()
        tail_codes = tails.flatten().cast(pa.int64()).to_numpy()
        successors = _successor_layout(codes).unpack(row)
        self._codes, self._weights = codes, weights

        entry_contexts = np.repeat(np.arange(len(fanout)), fanout)
        counts = successors.fields["count"]
        self._entries = pd.Index(entry_contexts * codes + successors.words[0])
        # The trailing zero is a sentinel frequency for unseen (context, word) pairs.
        self._frequencies = np.append(
            counts / np.bincount(entry_contexts, counts)[entry_contexts], 0
        )

        # Per depth: the edges on paths to retained contexts, and the retained context each edge ends at (-1 if none).
        self._levels = []
        context_ids = np.arange(len(fanout))
        node_ids = states.astype(np.int64)
        for depth in range(1, lengths.max() + 1):
            node_ids, edges = pd.factorize(
                node_ids * codes + tail_codes[offsets[context_ids] + depth - 1]
            )
            is_terminal = lengths[context_ids] == depth
            edge_contexts = np.full(len(edges), -1)
            edge_contexts[node_ids[is_terminal]] = context_ids[is_terminal]
            self._levels.append((pd.Index(edges), edge_contexts))
            context_ids = context_ids[~is_terminal]
            node_ids = node_ids[~is_terminal]

    def refine(self, tokens: EncodedTokens) -> np.ndarray:
        """Return each token's probability in its longest retained context, starting from its broadcast-tree ``chance``."""
        words = tokens.words
        probs = tokens.fields["chance"].copy()
        token_idx = np.arange(len(probs))
        node_ids = tokens.fields["state"].astype(np.int64)
        for tail_codes, (edges, edge_contexts) in zip(words[1:], self._levels):
            node_ids = edges.get_indexer(node_ids * self._codes + tail_codes[token_idx])
            matched_idx = np.flatnonzero(node_ids >= 0)
            token_idx = token_idx[matched_idx]
            node_ids = node_ids[matched_idx]
            context_ids = edge_contexts[node_ids]
            retained_idx = np.flatnonzero(context_ids >= 0)
            update_idx = token_idx[retained_idx]
            context_ids = context_ids[retained_idx]
            context_probs = self._frequencies[
                self._entries.get_indexer(
                    context_ids * self._codes + words[0][update_idx]
                )
            ]
            probs[update_idx] += self._weights[context_ids] * (
                context_probs - probs[update_idx]
            )
        return probs
