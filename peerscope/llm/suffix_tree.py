"""Word-level language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The empty context is a unigram model with add-0.5 smoothing and one extra symbol for out-of-vocabulary
words. Each longer context interpolates its successor frequencies with its parent's distribution, and is
retained, however rare, if the result diverges enough from the parent. Leave-one-out estimation is used
both to measure the divergence, which avoids overfitting sparse counts, and to select the mixing weight.
Each token is scored using the longest retained suffix of its history.

The frequent contexts form the top tree, and only its structure is broadcast. Its counts are sharded by word,
while the remaining contexts (the branches) are sharded by context. Each text slice queries the counts table once
per distinct (word, state) pair to get the word's integer code and top-tree counts. The encoded tokens are then
shuffled to the branch shards, where longer contexts refine the top-tree probability.

A token with its history is several times larger than the word alone, so texts are staged in encoded form and
shuffled in a few passes (waves), each covering a subset of the branch shards. A wave's shuffle files are released
before the next starts. Training and scoring use the same partitioning, so the training data can be scored
without shuffling its tokens again.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    ifnull,
    inline,
    lit,
    sequence,
)

from peerscope.llm.contexts import ContextTree, Tokens, find_frequent_contexts
from peerscope.llm.rare_contexts import BRANCH_SCHEMA, Branches, fit_branches
from peerscope.llm.successor_counts import (
    PACKED_COUNTS_SCHEMA,
    Counts,
    ShardLookup,
    iter_unpacked_counts,
    entry_keys,
    empty_counts,
    assign_shards,
    iter_single_row_batches,
    count_successors,
)
from peerscope.llm.texts import (
    select_documents,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    slices,
)
from peerscope.llm.token_rows import (
    NO_WORD,
    TOKEN_ROW_SCHEMA,
    EncodedTokens,
    TokenLayout,
    rebatch_tokens,
)
from peerscope.operators.staging import stage, temporary_shuffles, temporary_stages

_MIXING_WEIGHTS = np.array([0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.98])
_MIN_SHARDS = 32
_TOKENS_PER_SHARD = 4_000_000
_TOKENS_PER_BRANCH_SHARD = 400_000
_TOKEN_BATCH_SIZE = 200_000
_TOKENS_PER_SENDER = 8_000_000
_TOKENS_PACKED_TOGETHER = 500_000
_LEXICON_WORDS = 1 << 18
_TOKENS_WORTH_A_WAVE, _MAX_WAVES = 8_000_000, 4
_MIN_BROADCAST_SHARE = 2e-5
_LARGE_PRIME = 1_000_003
_CONTEXT_PENALTY = math.log(50_000)
_SCORE_DELTA_LAYOUT = TokenLayout(0, 0, {"doc_id": "<i8", "score": "<f8"})
_SUM_COLUMN_TYPES = {"n_known": "LONG", "base_score": "DOUBLE", "score": "DOUBLE"}
# Before word codes are assigned, each token is stored as an index into its slice's partial counts.
_ENTRY_LAYOUT = TokenLayout(1, 1 << 31, {})


@dataclass(frozen=True)
class _Sharding:
    """The shard count, and the number of salts for each shard skewed by very frequent words."""

    shards: int
    salts: dict[int, int]

    @classmethod
    def plan(cls, context_counts: dict[str, int], tokens: int) -> "_Sharding":
        shards = max(_MIN_SHARDS, math.ceil(tokens / _TOKENS_PER_SHARD))
        word_counts = {
            word: count for word, count in context_counts.items() if " " not in word
        }
        shard_ids = assign_shards(pa.array(list(word_counts), pa.string()), shards)
        loads = (
            np.bincount(shard_ids, list(word_counts.values())) * shards / max(tokens, 1)
        )
        # Counts are aggregated per salt and then per shard; the square root balances the two stages.
        return cls(
            shards,
            {
                shard: math.ceil(load**0.5)
                for shard, load in enumerate(loads)
                if load > 1
            },
        )

    def salted(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add a salt column derived from the partition ID, so that routing is deterministic across task retries."""
        partition_id = TaskContext.get().partitionId()
        return batch.append_column(
            "salt",
            pa.array(
                [
                    partition_id % self.salts.get(shard, 1)
                    for shard in batch["shard"].to_pylist()
                ]
            ),
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Return the salt count per salted shard. Safe to broadcast, as it has at most one row per frequent word."""
        columns = {"shard": list(self.salts), "salts": list(self.salts.values())}
        table = pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
        return broadcast(df.sparkSession.createDataFrame(table))


@dataclass(frozen=True)
class TopTreeParams:
    """Top-tree parameters, excluding counts. Each state has successor ``totals`` and ``weights`` (0 if pruned)."""

    tree: ContextTree
    totals: np.ndarray
    weights: np.ndarray
    distinct_words: int
    max_depth: int

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.totals[0])

    def base(self, count: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return smoothed unigram probabilities for the given word counts."""
        return (count - left_out + 0.5) / (
            self.tokens - left_out + 0.5 * (self.distinct_words + 1)
        )

    @property
    def branch_shards(self) -> int:
        """The number of shards for contexts below the top tree."""
        return max(_MIN_SHARDS, math.ceil(self.tokens / _TOKENS_PER_BRANCH_SHARD))


@dataclass(frozen=True)
class _DivergenceTest:
    """Selects each context's best mixing weight, or 0 if its log-likelihood gain is too small."""

    min_divergence: float
    naming_cost: float

    def weights(self, gains: np.ndarray, totals: np.ndarray) -> np.ndarray:
        diverges = gains.max(axis=0) > self.min_divergence * totals + self.naming_cost
        return np.where(diverges, _MIXING_WEIGHTS[gains.argmax(axis=0)], 0)

    def weigh(
        self,
        context: np.ndarray,
        count: np.ndarray,
        relative_gain: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Select weights from successor counts. Contexts that never outperform their parent cannot gain and get 0."""
        repeated_idx = np.flatnonzero(count > 1)
        is_candidate = (
            np.bincount(
                context[repeated_idx], relative_gain[repeated_idx] > 0, len(totals)
            )
            > 0
        )
        entry_idx = repeated_idx[is_candidate[context[repeated_idx]]]
        candidate_idx = (np.cumsum(is_candidate) - 1)[context[entry_idx]]
        # Singleton successors have a leave-one-out count of zero, so they all incur the same loss.
        singletons = totals[is_candidate] - np.bincount(candidate_idx, count[entry_idx])
        gains = _log_ratios(
            candidate_idx, count[entry_idx], relative_gain[entry_idx], len(singletons)
        ) + np.outer(np.log1p(-_MIXING_WEIGHTS), singletons)
        weights = np.zeros(len(totals))
        weights[is_candidate] = self.weights(gains, totals[is_candidate])
        return weights


def _stage_partial_counts(
    texts: DataFrame, tree: ContextTree, sharding: _Sharding
) -> tuple[DataFrame, DataFrame]:
    """Stage each slice's partial counts (one row per shard) and manifest (token entry indices and documents)."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, batch in enumerate(slices(batches)):
            tokens = Tokens(batch["text"])
            partial_counts, entry_idx = count_successors(
                tokens, tree.states(tokens), sharding.shards
            )
            doc_columns = {
                "doc_id": _as_list(batch["doc_id"]),
                "n_tokens": _as_list(tokens.sizes),
            }
            manifest = pa.table(
                {**_ENTRY_LAYOUT.cut(EncodedTokens(entry_idx[None], {})), **doc_columns}
            )
            rows = pa.concat_tables(
                [pa.table(sharding.salted(partial_counts)), manifest],
                promote_options="default",
            )
            rows = rows.append_column(
                "task", pa.repeat(TaskContext.get().partitionId(), len(rows))
            )
            yield from rows.append_column(
                "slice", pa.repeat(slice_id, len(rows))
            ).to_batches()

    manifest_schema = (
        "tokens LONG, numbers BINARY, doc_id ARRAY<LONG>, n_tokens ARRAY<LONG>"
    )
    staged = stage(
        texts.mapInArrow(
            count_slices,
            f"{PACKED_COUNTS_SCHEMA}, salt LONG, {manifest_schema}, task LONG, slice LONG",
        )
    )
    manifests = staged.where("shard IS NULL").select(
        "task", "slice", "tokens", "numbers", "doc_id", "n_tokens"
    )
    return staged.where("shard IS NOT NULL").drop(*manifests.columns[2:]), manifests


def _as_list(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(np.array([0, len(values)]), values)


def _aggregate_counts(
    partial_counts: DataFrame,
    tree: ContextTree,
    sharding: _Sharding,
    stage_result: Callable,
) -> DataFrame:
    """Return one packed row per shard, with each word's count after every context of the tree."""

    def aggregate_by(
        df: DataFrame, keys: list[str], finalize: Callable[[Counts], Counts]
    ) -> DataFrame:
        def merge(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = empty_counts()
            for batch in batches:
                counts = counts.plus(Counts.unpack(batch))
            yield finalize(counts).pack(np.full(len(counts.words), key[0].as_py()))

        return stage_result(df.groupBy(*keys).applyInArrow(merge, PACKED_COUNTS_SCHEMA))

    by_salt = aggregate_by(
        partial_counts,
        ["shard", "salt"],
        lambda counts: empty_counts().plus(counts.with_suffixes(tree)),
    )
    is_salted = col("shard").isin(list(sharding.salts))
    return by_salt.where(~is_salted).union(
        aggregate_by(by_salt.where(is_salted), ["shard"], lambda counts: counts)
    )


def _sum_by_state(
    counts: DataFrame,
    states: int,
    num_metrics: int,
    compute_metrics: Callable[[Counts], np.ndarray],
) -> np.ndarray:
    """Sum a matrix of metrics, with one column per state, across all shards."""
    names = [f"sum_{i}" for i in range(num_metrics)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            map(compute_metrics, iter_unpacked_counts(batches)),
            np.zeros((num_metrics, states)),
        )
        nonzero_states = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_states, *sums[:, nonzero_states]], ["state", *names]
        )

    partial_sums = counts.mapInArrow(
        sum_partition, ", ".join(["state LONG", *(f"{name} DOUBLE" for name in names)])
    )
    table = (
        partial_sums.groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    sums = np.zeros((num_metrics, states))
    sums[:, table["state"].to_numpy()] = [table[name].to_numpy() for name in names]
    return sums


def _count_state_totals(counts: Counts, states: int) -> np.ndarray:
    return np.stack(
        [
            np.bincount(counts.state, counts.count, states),
            np.bincount(counts.state, minlength=states),
        ]
    )


def _log_ratios(
    context: np.ndarray, count: np.ndarray, relative_gain: np.ndarray, num_contexts: int
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(context, count * np.log1p(weight * relative_gain), num_contexts)
            for weight in _MIXING_WEIGHTS
        ]
    )


def _log_likelihood_gains(
    counts: Counts, shape: TopTreeParams, depth: int
) -> np.ndarray:
    """Return the leave-one-out log-likelihood gain over the parent for each mixing weight and context at ``depth``."""
    keys = entry_keys(counts.word, counts.state)
    entry_depths = shape.tree.depth[counts.state]
    probs = shape.base(counts.count, left_out=1)
    for level in range(1, depth + 1):
        entry_idx = np.flatnonzero(entry_depths == level)
        state = counts.state[entry_idx]
        count = counts.count[entry_idx]
        parent_probs = probs[
            np.searchsorted(
                keys, entry_keys(counts.word[entry_idx], shape.tree.parent[state])
            )
        ]
        context_probs = (count - 1) / np.maximum(shape.totals[state] - 1, 1)
        probs[entry_idx] = parent_probs + shape.weights[state] * (
            context_probs - parent_probs
        )
    return _log_ratios(state, count, context_probs / parent_probs - 1, shape.tree.size)


def _broadcast_lexicon(counts: DataFrame, shards: int) -> tuple[int, Broadcast]:
    """Return an exclusive upper bound on word codes, and broadcast counts for the first ``_LEXICON_WORDS`` codes.

    These low codes belong to the frequent words.
    """
    lexicon_size = _LEXICON_WORDS

    def select_frequent_and_max_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_single_row_batches(batches):
            shard = ShardLookup(row, shards)
            mask = (shard.codes < lexicon_size) | (shard.codes == shard.codes.max())
            yield pa.record_batch(
                {"code": shard.codes[mask], "count": shard.word_counts[mask]}
            )

    table = counts.mapInArrow(
        select_frequent_and_max_codes, "code LONG, count LONG"
    ).toArrow()
    code = table["code"].to_numpy()
    count = table["count"].to_numpy()
    num_codes = int(code.max(initial=NO_WORD)) + 1
    lexicon = np.zeros(min(num_codes, lexicon_size), np.int64)
    lexicon[code[code < lexicon_size]] = count[code < lexicon_size]
    return num_codes, counts.sparkSession.sparkContext.broadcast(lexicon)


def _suffix_counts(
    word: np.ndarray, state: np.ndarray, model: ShardLookup, tree: ContextTree
) -> np.ndarray:
    """Return the count of each word (an index into ``model``) after its state's suffixes, one row per suffix length."""
    counts = np.zeros((tree.depth.max() + 1, len(word)), np.int64)
    counts[0], entry_idx = model.word_counts[word], np.arange(len(word))
    while (non_root := state > 0).any():
        entry_idx = entry_idx[non_root]
        state = state[non_root]
        counts[tree.depth[state], entry_idx] = model.counts(word[entry_idx], state)
        state = tree.parent[state]
    return counts


def _predict(
    counts: np.ndarray, state: np.ndarray, shape: TopTreeParams, left_out: int = 0
) -> np.ndarray:
    """Return each word's top-tree probability, given its ``_suffix_counts`` and state."""
    probs = np.zeros(len(state))
    remaining_weight = np.ones(len(state))
    entry_idx = np.arange(len(state))
    while len(non_root := np.flatnonzero(state > 0)):
        entry_idx = entry_idx[non_root]
        state = state[non_root].astype(np.int64)
        context_probs = (
            counts[shape.tree.depth[state], entry_idx] - left_out
        ) / np.maximum(shape.totals[state] - left_out, 1)
        probs[entry_idx] += (
            remaining_weight[entry_idx] * shape.weights[state] * context_probs
        )
        remaining_weight[entry_idx] *= 1 - shape.weights[state]
        state = shape.tree.parent[state]
    return probs + remaining_weight * shape.base(counts[0], left_out)


def _serve(
    table: DataFrame,
    requests: DataFrame,
    load: Callable,
    answer: Callable,
    columns: str,
    tokens_at_once: int,
) -> DataFrame:
    """Co-partition requests with their shard's row in ``table`` and apply ``answer`` in batches.

    ``answer`` receives the requests and the result of ``load`` for that row, or None if the shard has no row.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            shard = batch["shard"].to_numpy()
            is_request = batch["is_request"].to_numpy(zero_copy_only=False)
            for run_start, run_end in pairwise(run_offsets(2 * shard + is_request)):
                rows = batch[run_start:run_end]
                if not is_request[run_start]:
                    shard_cache = {shard[run_start]: load(rows[:1])}
                    continue
                for start, end in pairwise(
                    run_offsets(
                        lengths_to_offsets(rows["tokens"].to_numpy())[:-1]
                        // tokens_at_once
                    )
                ):
                    yield answer(rows[start:end], shard_cache.get(shard[run_start]))

    table, requests = table.withColumn("is_request", lit(False)), requests.withColumn(
        "is_request", lit(True)
    )
    partition_keys = [name for name in ("shard", "salt") if name in table.columns]
    partitioned = table.unionByName(requests, allowMissingColumns=True).repartition(
        *partition_keys
    )
    return partitioned.sortWithinPartitions("shard", "is_request").mapInArrow(
        process_partition, columns
    )


@dataclass(frozen=True)
class _TokenRouter:
    """Routes tokens from text slices to branch shards for scoring or training.

    Each token carries its ``_suffix_counts``, which give both its regular and its leave-one-out top-tree
    probability. Counts available in the broadcast lexicon are sent as zero, which takes almost no space.
    """

    shape: TopTreeParams
    sharding: _Sharding
    codes: int
    lexicon: Broadcast
    scoring: bool
    waves: int

    @property
    def _count_type(self) -> str:
        return "<i4" if self.shape.tokens < 1 << 31 else "<i8"

    @property
    def _count_fields(self) -> dict[str, str]:
        return {
            f"count_{length}": self._count_type
            for length in range(self.shape.tree.depth.max() + 1)
        }

    def _layout(self, words: int, **fields: str) -> TokenLayout:
        return TokenLayout(
            words,
            self.codes,
            {"state": np.min_scalar_type(self.shape.tree.size).str, **fields},
        )

    @property
    def _answered(self) -> TokenLayout:
        return self._layout(1, **self._count_fields)

    @property
    def _in_text(self) -> TokenLayout:
        return self._layout(1, wave="u1")

    @property
    def _sent(self) -> TokenLayout:
        doc_fields = {"doc_id": "<i8"} if self.scoring else {}
        return self._layout(
            self.shape.max_depth + 1, **self._count_fields, **doc_fields
        )

    def encode(
        self,
        partial_counts: DataFrame,
        manifests: DataFrame,
        counts: DataFrame,
        at_once: int,
    ) -> Iterator[DataFrame]:
        """Yield encoded slices with their top-tree counts, in chunks to limit shuffle size."""
        salts = explode(sequence(lit(0), ifnull("salts", lit(1)) - 1))
        replicated_counts = (
            counts.join(self.sharding.table(counts), "shard", "left")
            .withColumn("salt", salts)
            .drop("salts")
        )
        requests = partial_counts.withColumn("tokens", expr("length(states) DIV 4"))
        doc_column_types = {
            "doc_id": "LONG",
            "n_tokens": "LONG",
            **(_SUM_COLUMN_TYPES if self.scoring else {}),
        }
        columns = [
            "tokens LONG",
            "numbers BINARY",
            *(f"counts_{wave} BINARY" for wave in range(self.waves)),
        ]
        columns += [
            f"{name} ARRAY<{data_type}>" for name, data_type in doc_column_types.items()
        ]
        num_chunks = max(self.waves - 1, 1)
        num_tasks = (manifests.agg(F.max("task")).first()[0] or 0) + 1
        for start, end in pairwise(
            sorted({num_tasks * chunk // num_chunks for chunk in range(num_chunks + 1)})
        ):
            in_chunk = col("task").between(start, end - 1)
            response_schema = f"{TOKEN_ROW_SCHEMA}, task LONG, slice LONG"
            load = partial(ShardLookup, shards=self.sharding.shards)
            responses = _serve(
                replicated_counts,
                requests.where(in_chunk),
                load,
                self._answer,
                response_schema,
                at_once,
            )
            by_slice = (
                manifests.where(in_chunk)
                .groupBy("task", "slice")
                .cogroup(responses.groupBy("task", "slice"))
            )
            yield by_slice.applyInArrow(
                lambda manifest, slice_responses: self._encode(
                    manifest, slice_responses
                ),
                ", ".join(columns),
            )

    def send(self, encoded: DataFrame) -> Iterator[tuple[Column, DataFrame]]:
        """For each wave, yield a predicate selecting its branch shards, and the tokens routed to them."""
        # Coalesce the many small slice files, since one task per file would shuffle many small rows.
        num_tasks = math.ceil(_count_tokens(encoded) / _TOKENS_PER_SENDER)
        encoded = encoded.coalesce(
            max(num_tasks, 2 * encoded.sparkSession.sparkContext.defaultParallelism)
        )
        for wave in range(self.waves):
            rows = encoded.selectExpr(
                "tokens", "numbers", "doc_id", "n_tokens", f"counts_{wave} AS counts"
            )
            yield col("shard") % self.waves == wave, rows.mapInArrow(
                partial(self._send, wave=wave), TOKEN_ROW_SCHEMA
            )

    def arrived(self, rows: pa.RecordBatch | pa.Table) -> EncodedTokens:
        """Unpack shuffled tokens and restore the unigram counts held in the broadcast lexicon."""
        tokens = self._sent.unpack(rows)
        lexicon = self.lexicon.value
        tokens.fields["count_0"] += lexicon.take(tokens.words[0], mode="clip") * (
            tokens.words[0] < len(lexicon)
        )
        return tokens

    def with_chances(self, tokens: EncodedTokens, left_out: int = 0) -> EncodedTokens:
        """Add a ``chance`` field holding each unpacked token's top-tree probability."""
        probs = _predict(
            self._counts(tokens), tokens.fields["state"], self.shape, left_out
        )
        return EncodedTokens(tokens.words, {**tokens.fields, "chance": probs})

    def _counts(self, tokens: EncodedTokens) -> np.ndarray:
        return np.stack([tokens.fields[name] for name in self._count_fields])

    def _is_implied(self, words: np.ndarray, states: np.ndarray) -> np.ndarray:
        return (states == 0) & (words < len(self.lexicon.value))

    def _branch_shards(
        self, states: np.ndarray, first_tail_words: np.ndarray
    ) -> np.ndarray:
        """Hash-partition tokens by state and the first word of their tail (the history beyond the state)."""
        return (
            states.astype(np.uint32) * _LARGE_PRIME + first_tail_words.astype(np.uint32)
        ) % self.shape.branch_shards

    def _words_before(
        self,
        words: np.ndarray,
        token_idx: np.ndarray,
        start: np.ndarray,
        lags: np.ndarray,
    ) -> np.ndarray:
        """Return the words ``lags`` positions before each token, or ``NO_WORD`` for lags above ``max_depth``.

        Positions are clamped to the end token just before ``start``, which also holds at index -1.
        """
        positions = token_idx - lags
        previous_words = words.take(np.maximum(positions, start - 1, out=positions))
        previous_words.put(np.flatnonzero(lags > self.shape.max_depth), NO_WORD)
        return previous_words

    def _answer(
        self, requests: pa.RecordBatch, model: ShardLookup | None
    ) -> pa.RecordBatch:
        """Look up the word code and suffix counts for each requested entry."""
        requested = Counts.unpack(requests)
        model = model or ShardLookup(requests[:0], self.sharding.shards)
        word_idx = model.numbers(requested.words)[requested.word]
        counts = _suffix_counts(word_idx, requested.state, model, self.shape.tree)
        fields = {"state": requested.state, **dict(zip(self._count_fields, counts))}
        rows = self._answered.cut(
            EncodedTokens(model.codes[word_idx][None], fields),
            lengths_to_offsets(requests["tokens"].to_numpy()),
        )
        slice_keys = {name: requests[name] for name in ("task", "slice")}
        return pa.record_batch({"shard": requests["shard"], **rows, **slice_keys})

    def _encode(self, manifest: pa.Table, responses: pa.Table) -> pa.Table:
        """Pack a slice into one row. Token order is preserved, so histories need not be materialized yet."""
        entries = self._answered.unpack(responses.sort_by("shard"))
        state = entries.fields["state"]
        counts = self._counts(entries)
        entry_idx = _ENTRY_LAYOUT.unpack(manifest).words[0].astype(np.int64)
        doc_lengths = manifest["n_tokens"][0].values.to_numpy()
        words = entries.words[0][entry_idx]
        states = state[entry_idx]
        doc_starts = lengths_to_offsets(doc_lengths)[:-1]
        lags = (self.shape.tree.depth + 1).take(states)
        first_tail_words = self._words_before(
            words, np.arange(len(words)), np.repeat(doc_starts, doc_lengths), lags
        )
        # A token whose tail is empty or starts with an unknown word has no branch, so every wave skips it.
        waves = np.where(
            first_tail_words == NO_WORD,
            self.waves,
            self._branch_shards(states, first_tail_words) & (self.waves - 1),
        )
        waves = waves.astype(np.uint8)
        row = self._in_text.cut(
            EncodedTokens(words[None], {"state": states, "wave": waves})
        )
        explicit_idx = np.flatnonzero(~self._is_implied(words, states))
        explicit_counts, waves = (
            counts.take(entry_idx[explicit_idx], axis=1),
            waves[explicit_idx],
        )
        row |= {
            f"counts_{wave}": [
                explicit_counts.compress(waves == wave, axis=1).tobytes()
            ]
            for wave in range(self.waves)
        }
        row |= {name: manifest[name] for name in ("doc_id", "n_tokens")}
        if self.scoring:
            base_probs = self.shape.base(counts[0])
            top_probs = _predict(counts, state, self.shape)
            terms = (
                np.sign(counts[0], dtype=np.int64),
                np.log10(base_probs),
                np.log10(top_probs),
            )
            row |= {
                name: _as_list(np.add.reduceat(term[entry_idx], doc_starts))
                for name, term in zip(_SUM_COLUMN_TYPES, terms)
            }
        return pa.table(row)

    def _with_tails(self, row: pa.RecordBatch, wave: int) -> EncodedTokens:
        """Select a wave's tokens from a slice and attach their context tails."""
        slice_tokens = self._in_text.unpack(row)
        words = slice_tokens.words[0]
        token_idx = np.flatnonzero(slice_tokens.fields["wave"] == wave)
        doc_offsets = lengths_to_offsets(row["n_tokens"].flatten().to_numpy())
        tokens_per_doc = np.diff(np.searchsorted(token_idx, doc_offsets))
        states = slice_tokens.fields["state"][token_idx]
        lags = (
            self.shape.tree.depth.take(states)
            + np.arange(1, self.shape.max_depth + 1)[:, None]
        )
        words = np.vstack(
            [
                words[token_idx],
                self._words_before(
                    words, token_idx, np.repeat(doc_offsets[:-1], tokens_per_doc), lags
                ),
            ]
        )
        doc_ids = np.repeat(row["doc_id"].flatten().to_numpy(), tokens_per_doc)
        explicit_idx = np.flatnonzero(~self._is_implied(words[0], states))
        counts = np.zeros((len(self._count_fields), len(token_idx)), self._count_type)
        counts[:, explicit_idx] = np.frombuffer(
            row["counts"][0].as_py(), counts.dtype
        ).reshape(len(counts), len(explicit_idx))
        counts[0] *= words[0] >= len(self.lexicon.value)
        return EncodedTokens(
            words,
            {
                "state": states,
                "doc_id": doc_ids,
                **dict(zip(self._count_fields, counts)),
            },
        )

    def _send(
        self, batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack a wave's tokens by branch shard, batching slices to avoid tiny rows when there are many shards."""
        for tokens in rebatch_tokens(
            (self._with_tails(row, wave) for row in iter_single_row_batches(batches)),
            _TOKENS_PACKED_TOGETHER,
        ):
            yield self._sent.pack(
                tokens, self._branch_shards(tokens.fields["state"], tokens.words[1])
            )


def _count_tokens(df: DataFrame) -> int:
    return df.agg(F.sum("tokens")).first()[0] or 0


def _choose_num_passes(manifests: DataFrame) -> int:
    """Choose the number of shuffle passes (waves), a power of two, from the total token count."""
    return min(
        1 << (_count_tokens(manifests) // _TOKENS_WORTH_A_WAVE).bit_length(), _MAX_WAVES
    )


def _compute_score_deltas(
    tokens: EncodedTokens, model: Branches | None, router: _TokenRouter
) -> pa.RecordBatch:
    """Compute one branch shard's per-document score deltas relative to the top tree.

    With many shards there are almost as many deltas as tokens, so they are also packed for the shuffle.
    """
    tokens = router.with_chances(tokens)
    doc_ids = tokens.fields["doc_id"]
    top_probs = tokens.fields["chance"]
    doc_starts = run_offsets(doc_ids)[:-1]
    refined_probs = model.refine(tokens) if model else top_probs
    deltas = np.add.reduceat(np.log10(refined_probs / top_probs), doc_starts)
    doc_deltas = EncodedTokens(
        np.empty((0, len(doc_starts))), {"doc_id": doc_ids[doc_starts], "score": deltas}
    )
    return _SCORE_DELTA_LAYOUT.pack(
        doc_deltas, doc_deltas.fields["doc_id"] % _LARGE_PRIME % router.sharding.shards
    )


def _sum_score_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deltas = _SCORE_DELTA_LAYOUT.unpack(batch).fields
        doc_idx, doc_ids = pd.factorize(deltas["doc_id"])
        yield pa.record_batch(
            {"doc_id": doc_ids, "score": np.bincount(doc_idx, deltas["score"])}
        )


def _top_scores(encoded: DataFrame) -> DataFrame:
    return encoded.select(inline(arrays_zip("doc_id", "n_tokens", *_SUM_COLUMN_TYPES)))


def _branch_scores(deltas: DataFrame) -> DataFrame:
    packed = deltas.select("shard", "tokens", "numbers")
    return packed.repartition("shard").mapInArrow(
        _sum_score_deltas, "doc_id LONG, score DOUBLE"
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _sum_by_document(df: DataFrame) -> DataFrame:
    return df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in df.columns[1:])
    )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model. The top-tree ``counts`` and the ``branches`` are tables staged in shared storage.

    ``training_scores`` is also staged there if ``train`` was called with ``scoring=True``.
    """

    shape: TopTreeParams
    counts: DataFrame
    sharding: _Sharding
    branches: DataFrame
    codes: int
    lexicon: Broadcast
    training_scores: DataFrame | None = None

    def score(
        self, docs: DataFrame, tokens_at_once: int = _TOKEN_BATCH_SIZE
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per ``doc_id``.

        ``base_score`` uses the unigram model and ``score`` the full tree. Null or blank text consists of
        the end token only. Rows with the same ID are summed, and rows with a null ID are dropped.
        ``tokens_at_once`` sets the batch size within a task and does not affect the result, which is
        computed eagerly and staged.
        """
        with temporary_shuffles(docs.sparkSession), temporary_stages() as stage_result:
            with temporary_stages() as stage_encoded:
                partial_counts, manifests = _stage_partial_counts(
                    select_documents(docs), self.shape.tree, self.sharding
                )
                router = _TokenRouter(
                    self.shape,
                    self.sharding,
                    self.codes,
                    self.lexicon,
                    True,
                    _choose_num_passes(manifests),
                )
                encoded = _union(
                    map(
                        stage_encoded,
                        router.encode(
                            partial_counts, manifests, self.counts, tokens_at_once
                        ),
                    )
                )

            def score_batch(
                rows: pa.RecordBatch, model: Branches | None
            ) -> pa.RecordBatch:
                return _compute_score_deltas(router.arrived(rows), model, router)

            partial_scores = [_top_scores(encoded)]
            load = partial(Branches, codes=self.codes)
            for in_wave, tokens in router.send(encoded):
                deltas = _serve(
                    self.branches.where(in_wave),
                    tokens,
                    load,
                    score_batch,
                    TOKEN_ROW_SCHEMA,
                    tokens_at_once,
                )
                partial_scores.append(stage(_branch_scores(deltas)))
            return stage_result(_sum_by_document(_union(partial_scores)))


def train(
    docs: DataFrame,
    max_depth: int = 3,
    broadcast_share: float | None = None,
    min_divergence: float = 0.01,
    naming_cost: float = _CONTEXT_PENALTY,
    scoring: bool = False,
) -> SuffixTreeModel:
    """Train a model on all tokens in ``docs``. If ``docs`` is empty, every text has probability 1.

    Every context of up to ``max_depth`` words is tested. To be retained, its gain over its parent must exceed
    ``min_divergence`` nats per token plus a fixed penalty of ``naming_cost`` nats. Contexts that precede at
    least ``broadcast_share`` of the tokens are broadcast, by default those that would fill half a shard; this
    does not affect the scores. With ``scoring``, the model's ``training_scores`` match what ``score`` would
    return for these documents, at a fraction of the cost.
    """
    min_share = _MIN_BROADCAST_SHARE if broadcast_share is None else broadcast_share
    if not 1e-6 <= min_share <= 1 or not 1 <= max_depth <= 8:
        raise ValueError(
            "broadcast_share must lie between 1e-6 and 1, and max_depth between 1 and 8"
        )
    if min_divergence < 0 or naming_cost < 0:
        raise ValueError("min_divergence and naming_cost must not be negative")
    texts = select_documents(docs)
    with temporary_shuffles(docs.sparkSession):
        context_counts, num_tokens = find_frequent_contexts(texts, max_depth, min_share)
        min_count = _TOKENS_PER_BRANCH_SHARD // 2 if broadcast_share is None else 0
        tree = ContextTree(
            context for context, count in context_counts.items() if count >= min_count
        )
        divergence_test = _DivergenceTest(min_divergence, naming_cost)
        return _fit(
            texts,
            tree,
            _Sharding.plan(context_counts, num_tokens),
            max_depth,
            divergence_test,
            scoring,
        )


def _fit_top(
    counts: DataFrame,
    tree: ContextTree,
    max_depth: int,
    divergence_test: _DivergenceTest,
) -> TopTreeParams:
    """Fit the top tree's mixing weights in order of increasing context length."""
    totals, distinct_successors = _sum_by_state(
        counts, tree.size, 2, partial(_count_state_totals, states=tree.size)
    )
    shape = TopTreeParams(
        tree, totals, np.zeros(tree.size), int(distinct_successors[0]), max_depth
    )
    for depth in range(1, tree.depth.max() + 1):
        gains = _sum_by_state(
            counts,
            tree.size,
            len(_MIXING_WEIGHTS),
            partial(_log_likelihood_gains, shape=shape, depth=depth),
        )
        shape = replace(
            shape,
            weights=np.where(
                tree.depth == depth,
                divergence_test.weights(gains, totals),
                shape.weights,
            ),
        )
    return shape


def _fit(
    texts: DataFrame,
    tree: ContextTree,
    sharding: _Sharding,
    max_depth: int,
    divergence_test: _DivergenceTest,
    scoring: bool,
) -> SuffixTreeModel:
    """Fit the top tree, then the branches below it."""
    with temporary_stages() as stage_result:
        with temporary_stages() as stage_encoded:
            partial_counts, manifests = _stage_partial_counts(texts, tree, sharding)
            counts = _aggregate_counts(partial_counts, tree, sharding, stage_result)
            shape, (num_codes, lexicon) = _fit_top(
                counts, tree, max_depth, divergence_test
            ), _broadcast_lexicon(counts, sharding.shards)
            router = _TokenRouter(
                shape,
                sharding,
                num_codes,
                lexicon,
                scoring,
                _choose_num_passes(manifests),
            )
            encoded = _union(
                map(
                    stage_encoded,
                    router.encode(partial_counts, manifests, counts, _TOKEN_BATCH_SIZE),
                )
            )

        def fit_shard(examples: pa.Table) -> pa.Table:
            """Return the shard's fitted branches and, when scoring, its score deltas in rows with null ``tails``."""
            tokens = router.arrived(examples)
            row = fit_branches(
                examples["shard"][0].as_py(),
                router.with_chances(tokens, left_out=1),
                num_codes,
                divergence_test.weigh,
            )
            if not scoring or not len(row):
                return row
            deltas = _compute_score_deltas(
                tokens, Branches(row.to_batches()[0], num_codes), router
            )
            return pa.concat_tables([row, pa.table(deltas)], promote_options="default")

        branches, scores = [], []
        for _, examples in router.send(encoded):
            with temporary_stages() as stage_scores:
                fitted = examples.groupBy("shard").applyInArrow(
                    fit_shard, BRANCH_SCHEMA
                )
                if scoring:
                    fitted = stage(fitted)
                    scores.append(
                        stage_scores(_branch_scores(fitted.where("tails IS NULL")))
                    )
                branches.append(stage_result(fitted.where("tails IS NOT NULL")))
        training_scores = (
            stage_result(_sum_by_document(_union([_top_scores(encoded), *scores])))
            if scoring
            else None
        )
    return SuffixTreeModel(
        shape, counts, sharding, _union(branches), num_codes, lexicon, training_scores
    )
