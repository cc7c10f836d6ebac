"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each state of the tree is a context: the last few tokens. A context becomes a candidate if it is frequent enough, and
is retained if its next-token distribution diverges from that of its parent, the same context without its oldest token.
A token is scored using the longest retained context that precedes it. Each state's distribution is interpolated with
its parent's by absolute discounting, and the root uses add-one smoothing.

The states and their next-token counts both grow with the corpus, so they are kept in distributed tables and looked up
by key during scoring. Tokens and contexts are identified by 64-bit hashes.

There are almost as many counts as tokens, and most are 1. During training, each context's row stores repeated tokens
with their counts, and singletons separately. Once the states are selected, their counts are repartitioned by key.
Long hash arrays are stored as binary, which Spark reads and writes in bulk instead of element by element.

Each task processes one depth at a time, so it holds only a few values per token of its partition in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from supplyweave.llm.arrays import (
    array_column,
    binary_column,
    binary_search,
    flatten_bytes,
    flatten_numbers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
    unmix64,
)
from supplyweave.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    parts_needed,
    assign_shards,
    shard_offsets,
    shard_sql,
)
from supplyweave.llm.corpus import (
    Materializer,
    materialize,
    materialize_bucketed,
    select_texts,
    working_storage,
)
from supplyweave.operators.relational import create_literal_df, aggregate_by, union_all

_ROOT = np.uint64(0)
_END = np.uint64(0x5BD1E9955BD1E995)
_PLACEHOLDER = pa.scalar(b". ")
_BLANK = pa.scalar(b" ")
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_STATE_SCHEMA = "context BIGINT, parent BIGINT, depth INT, total BIGINT, types BIGINT"
_CANDIDATE_SCHEMA = "context BIGINT, parent BIGINT, ways BIGINT"
_CONTEXT_TOTALS_SCHEMA = f"{_CANDIDATE_SCHEMA}, total BIGINT, types BIGINT"
_PAIR_SCHEMA = (
    "receiver BIGINT, context ARRAY<BIGINT>, token ARRAY<BIGINT>, count ARRAY<INT>"
)
_COUNT_SCHEMA = f"shard BIGINT, {_CONTEXT_TOTALS_SCHEMA}, singles BIGINT, token ARRAY<BIGINT>, count ARRAY<BIGINT>, single BINARY"
_PREDICTION_SCHEMA = f"{_CONTEXT_TOTALS_SCHEMA}, gain DOUBLE, shard BIGINT, key ARRAY<BIGINT>, chance ARRAY<DOUBLE>"
_PARTIAL_COUNT_SCHEMA = (
    "receiver BIGINT, single ARRAY<BIGINT>, repeated ARRAY<BIGINT>, count ARRAY<BIGINT>"
)
_SHARDED_STATE_SCHEMA = (
    "shard BIGINT, key ARRAY<BIGINT>, total ARRAY<BIGINT>, types ARRAY<BIGINT>"
)
_ENTRY_SCHEMA = "shard BIGINT, kind BIGINT, first BIGINT, last BIGINT, key BINARY, count ARRAY<BIGINT>, types ARRAY<BIGINT>"
_ROUTING_SCHEMA = "receiver BIGINT, sender BIGINT"
_OCCURRENCES_PER_WAY = 1 << 16
_COUNTS_PER_ROW = 128
_COUNTING_PASSES = 2
_SHUFFLE_BATCH_SIZE = 8 << 20
_TOKENIZE_BATCH_SIZE = 1 << 17
_ARRAY_CHUNK_SIZE = 1 << 14
_SIEVE_WORDS = 1 << 21
_SCORE_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, mean_depth DOUBLE"


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting a suffix tree.

    Every context that occurs at least ``min_count`` times is a candidate, regardless of corpus size. It is retained if
    it gains at least ``min_divergence`` nats per token over its parent, or if it is the parent of a retained context.
    """

    max_depth: int = 3
    min_count: int = 5
    min_divergence: float = 0.02
    discount: float = 0.9

    def __post_init__(self) -> None:
        if self.min_count < 2 or not 0 < self.discount < 1:
            raise ValueError("Needs min_count >= 2 and a discount between 0 and 1.")


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree fitted on ``train_tokens`` tokens, of which ``vocabulary`` are distinct.

    ``states`` has one (context, parent, depth, total, types) row for the root and for each retained context.
    ``counts`` is the lookup table for scoring. Its (key, count, types) arrays map each key, context XOR token, to the
    number of times the token followed the context. In rows of ``kind`` 0, the context and token together form a state:
    the count is that state's total, and its types are stored alongside. Kind 1 holds repeated tokens, and kind 2 holds
    only the keys of singletons. A row's keys take eight bytes each and are sorted as unsigned integers from ``first``
    to ``last``. The table is bucketed by ``shard`` into ``shards`` buckets, so only the lookup requests need to be
    shuffled. ``sieve`` is a bitmap filter over the states; scoring rebuilds it if it is missing.
    """

    states: DataFrame
    counts: DataFrame
    shards: int
    train_tokens: int
    vocabulary: int
    discount: float
    sieve: _BitmapFilter | None = None


class _BitmapFilter:
    """A size-bounded membership filter over a table's ``context`` column, with false positives but no false negatives.

    It only reduces shuffle volume: matches are still looked up in the table, so even a saturated bitmap is correct.
    """

    def __init__(self, contexts: DataFrame):
        words = np.zeros(
            min(1 << (contexts.count() // 3).bit_length(), _SIEVE_WORDS), np.uint64
        )
        word_index_expr = f"shiftrightunsigned(context, 6) % {len(words)} AS place"
        nonzero_words = aggregate_by(
            contexts,
            [word_index_expr],
            "bit_or(shiftleft(1L, int(context & 63))) AS bits",
        ).toArrow()
        words[nonzero_words["place"].to_numpy()] = _to_keys(nonzero_words["bits"])
        self._words = contexts.sparkSession.sparkContext.broadcast(words)

    def passes(self, contexts: np.ndarray) -> np.ndarray:
        words = self._words.value
        matches = np.empty(len(contexts), bool)
        for chunk in _chunk_slices(len(contexts)):
            hashes = contexts[chunk]
            matches[chunk] = (
                words.take((hashes >> 6 & len(words) - 1).view(np.int64))
                >> (hashes & 63)
                & 1
            )
        return matches


def fit_suffix_tree(
    docs: DataFrame, settings: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree on all documents, scanning the corpus once per depth.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended; null text counts as empty.
    Contexts do not cross document boundaries. Empty input produces a tree that treats every token as unknown.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    shards = BlockedCorpus(texts).count
    with working_storage(spark) as materialize_counts:
        candidates = create_literal_df(
            spark, _CANDIDATE_SCHEMA, [(int(_ROOT), int(_ROOT), shards)]
        )
        counts = materialize_counts(_count_next_tokens(texts, shards, 0, candidates))
        total, types = counts.selectExpr("sum(total)", "sum(types)").first()
        probs = counts.selectExpr(
            "shard",
            "token AS key",
            f"transform(count, n -> n / {total + types}L) AS chance",
        )
        counts_by_depth, levels = [counts], []
        with working_storage(spark) as materialize_temp:
            for depth in range(1, settings.max_depth + 1):
                candidates = materialize_temp(
                    _extend_contexts(counts, shards, depth, settings.min_count)
                )
                if candidates.isEmpty():
                    break
                counts = materialize_counts(
                    _count_next_tokens(texts, shards, depth, candidates)
                )
                counts_by_depth.append(counts)
                predictions = materialize_temp(
                    _compute_gains(
                        counts.drop("single"), probs, shards, settings.discount
                    )
                )
                probs = predictions.filter("context IS NULL").select(
                    "shard", "key", "chance"
                )
                levels.append(
                    _with_divergence(predictions.filter("context IS NOT NULL"), depth)
                )

            root = create_literal_df(
                spark, _STATE_SCHEMA, [(int(_ROOT), int(_ROOT), 0, total, types)]
            )
            states = materialize(
                union_all(
                    [
                        root,
                        *_prune_contexts(
                            levels, settings.min_divergence, materialize_temp
                        ),
                    ]
                )
            )
        state_filter = _BitmapFilter(states)
        counts = _build_state_counts(
            union_all(counts_by_depth), shards, states, state_filter
        )
    return SuffixTree(
        states, counts, shards, total, types, settings.discount, state_filter
    )


def score_documents(
    docs: DataFrame, tree: SuffixTree, block_bytes: int = BLOCK_BYTES, portions: int = 6
) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (root only), ``score``
    and ``mean_depth`` (of the states used). All out-of-vocabulary words share one extra vocabulary entry. Null or
    empty text is scored as a single end token, and empty input returns no rows. For ``doc_id`` edge cases, see
    ``corpus.deduplicate_documents``.

    A corpus with more blocks than cores is scored in at most ``portions`` sequential passes, so only one pass has its
    lookups on disk at a time. Neither ``portions`` nor ``block_bytes`` affects the result.
    """
    texts = select_texts(docs)
    n_partitions = parts_needed(texts, block_bytes)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    portions = min(portions, math.ceil(n_partitions / n_cores))
    state_filter = tree.sieve or _BitmapFilter(tree.states)
    root_total = tree.train_tokens + tree.vocabulary + 1
    discount = tree.discount
    (max_depth,) = tree.states.selectExpr("max(depth)").first()
    blocks_per_portion = max(math.ceil(n_partitions / portions), n_cores)
    shards = max(blocks_per_portion, tree.shards)

    def build_requests(block: Block) -> pa.Table:
        tokens, _ = _tokenize(block.data, block.offsets)
        lookup_keys = {
            f"key_{depth}": _distinct(keys)
            for depth, _, keys in _iter_level_keys(tokens, state_filter, max_depth)
        }
        return _build_lookup_requests(block.number, shards, lookup_keys)

    def score(block: Block, mail: pa.Table) -> pa.Table:
        return _score_block(block, mail, state_filter, max_depth, root_total, discount)

    def build_message_schema(*prefixes: str) -> str:
        fields = (
            f"{prefix}_{depth} ARRAY<BIGINT>"
            for depth in range(max_depth + 1)
            for prefix in prefixes
        )
        return ", ".join([_ROUTING_SCHEMA, *fields])

    counts = tree.counts
    if shards > tree.shards:
        # Reshard a tree that is small relative to the corpus, replicating each row to every shard its keys span.
        first_shard = shard_sql("first", shards)
        last_shard = shard_sql("last", shards)
        counts = counts.selectExpr(
            "* EXCEPT (shard)",
            f"explode(sequence({first_shard}, {last_shard})) AS shard",
        )
    scores = []
    for portion in range(portions):
        blocks = BlockedCorpus(
            texts.filter(f"pmod(hash(doc_id), {portions}) = {portion}"),
            parts=blocks_per_portion,
        )
        requests = blocks.ask(build_requests, build_message_schema("key")).groupBy(
            "receiver"
        )
        responses = requests.cogroup(counts.groupBy("shard")).applyInArrow(
            _look_up_counts, build_message_schema("count", "types")
        )
        scores.append(materialize(blocks.receive(responses, score, _SCORE_SCHEMA)))
    return union_all(scores)


def _count_next_tokens(
    texts: DataFrame, shards: int, depth: int, candidates: DataFrame
) -> DataFrame:
    """Count how often each token follows each candidate context at the given depth.

    Each row lists a context's next tokens along with their total, distinct and singleton counts. A context is counted
    in one shard or, to limit skew, split by token across ``ways`` shards that each produce their own row.
    """
    candidate_filter = _BitmapFilter(candidates) if depth else None
    skewed = candidates.filter("ways > 1").toArrow()
    skew_broadcast = texts.sparkSession.sparkContext.broadcast(
        (_to_keys(skewed["context"]), np.append(skewed["ways"], 1))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield _count_pairs(
                _tokenize(*flatten_bytes(batch["text"]))[0],
                depth,
                candidate_filter,
                shards,
                *skew_broadcast.value,
            )

    def merge_counts(mail: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        (contexts, _), (tokens, token_offsets) = _flatten_key_arrays(
            mail["context"]
        ), _flatten_key_arrays(mail["token"])
        (partial_counts, offsets), counts = flatten_numbers(mail["count"]), np.ones(
            len(tokens), np.int32
        )
        counts[concat_ranges(token_offsets[:-1], np.diff(offsets))] = partial_counts
        unique_indices, counts = _sum_by_key(contexts ^ tokens, counts)
        context_indices = _find_key_indices(
            contexts.take(unique_indices), _to_keys(shard_candidates["context"])
        )
        repeated_indices, offsets = _group_by_owner(
            np.flatnonzero(counts > 1), context_indices, len(shard_candidates)
        )
        singleton_indices, singleton_offsets = _group_by_owner(
            np.flatnonzero(counts == 1), context_indices, len(shard_candidates)
        )
        n_singletons = np.diff(singleton_offsets)
        counts = counts.take(repeated_indices)
        return pa.table(
            {
                **{
                    name: shard_candidates[name]
                    for name in shard_candidates.column_names
                },
                "total": n_singletons + np.diff(lengths_to_offsets(counts)[offsets]),
                "types": n_singletons + np.diff(offsets),
                "singles": n_singletons,
                "token": array_column(
                    tokens.take(unique_indices.take(repeated_indices)), offsets
                ),
                "count": array_column(counts, offsets),
                "single": binary_column(
                    tokens.take(unique_indices.take(singleton_indices)),
                    singleton_offsets,
                ),
            }
        )

    sharded_candidates = candidates.selectExpr(
        "*", "explode(sequence(0, ways - 1)) AS way"
    ).selectExpr(
        f"({shard_sql('context', shards)} + way) % {shards} AS shard",
        "context",
        "parent",
        "ways",
    )
    cogrouped = (
        texts.mapInArrow(count_partition, _PAIR_SCHEMA)
        .groupBy("receiver")
        .cogroup(sharded_candidates.groupBy("shard"))
    )
    return cogrouped.applyInArrow(merge_counts, _COUNT_SCHEMA)


def _count_pairs(
    tokens: np.ndarray,
    depth: int,
    candidate_filter: _BitmapFilter | None,
    shards: int,
    skewed_contexts: np.ndarray,
    n_splits: np.ndarray,
) -> pa.RecordBatch:
    """Count (context, token) pairs and group them by shard. Repeated pairs come first, and only they store a count.

    ``n_splits`` holds the number of shards for each of ``skewed_contexts``, followed by a 1 for all other contexts.
    """
    keys = tokens
    for level in range(1, depth + 1):
        keys = _keys_to_contexts(keys)
        if level == depth:
            positions = np.flatnonzero(candidate_filter.passes(keys))
            keys = keys.take(positions)
            tokens = tokens.take(positions)
        keys ^= tokens
    if depth:
        order, starts = _sort_and_group(keys)
        unique_indices = order.take(starts)
        counts = np.diff(starts, append=len(order))
        tokens = tokens.take(unique_indices)
        contexts = keys.take(unique_indices) ^ tokens
    else:
        tokens, counts = np.unique(tokens, return_counts=True)
        contexts = np.full(len(tokens), _ROOT)
    bucket_ids = np.empty(len(tokens), np.min_scalar_type(2 * shards))
    skew_indices = _find_key_indices(contexts, skewed_contexts)
    for chunk in _chunk_slices(len(tokens)):
        receivers = assign_shards(contexts[chunk], shards) + assign_shards(
            tokens[chunk], n_splits.take(skew_indices[chunk])
        )
        bucket_ids[chunk] = 2 * (receivers - shards * (receivers >= shards)) + (
            counts[chunk] == 1
        )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = np.searchsorted(
        bucket_ids, np.arange(2 * shards + 1, dtype=bucket_ids.dtype), sorter=order
    )
    offsets = bounds[::2]
    n_repeated = np.diff(bounds)[::2]
    counts = counts.take(order.take(concat_ranges(offsets[:-1], n_repeated))).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "receiver": np.arange(shards),
            "context": array_column(contexts.take(order), offsets),
            "token": array_column(tokens.take(order), offsets),
            "count": array_column(counts, lengths_to_offsets(n_repeated)),
        }
    )


def _group_by_owner(
    indices: np.ndarray, owners: np.ndarray, n_owners: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices grouped by owner and the group offsets, keeping only the first ``n_owners`` owners."""
    packed = owners.take(indices).astype(np.int64) << 32 | indices
    packed.sort()
    offsets = np.searchsorted(packed, np.arange(n_owners + 1) << 32)
    return packed[: offsets[-1]] & 0xFFFFFFFF, offsets


def _build_state_counts(
    candidate_counts: DataFrame,
    shards: int,
    states: DataFrame,
    state_filter: _BitmapFilter,
) -> DataFrame:
    """Build the tree's ``counts`` table from all candidate counts. With many shards, each pass shuffles a subset."""
    n_passes = min(
        _COUNTING_PASSES,
        math.ceil(
            shards / candidate_counts.sparkSession.sparkContext.defaultParallelism
        ),
    )
    candidate_counts = candidate_counts.select("context", "token", "count", "single")

    def partition_counts(
        rows: pa.Table, start_shard: int, end_shard: int
    ) -> pa.RecordBatch:
        rows = rows.filter(state_filter.passes(_to_keys(rows["context"])))
        tokens, offsets = _flatten_key_bytes(rows["single"])
        singleton_keys = np.sort(
            np.repeat(_to_keys(rows["context"]), np.diff(offsets)) ^ tokens
        )
        repeated_keys, counts = _sort_by_key(
            _repeated_token_keys(rows, "context"), rows["count"]
        )
        singleton_offsets, offsets = (
            shard_offsets(keys, shards)[start_shard : end_shard + 1]
            for keys in (singleton_keys, repeated_keys)
        )
        return pa.record_batch(
            {
                "receiver": np.arange(start_shard, end_shard),
                "single": array_column(singleton_keys, singleton_offsets),
                "repeated": array_column(repeated_keys, offsets),
                "count": array_column(counts, offsets),
            }
        )

    def merge_shard(shard: tuple, mail: pa.Table, shard_states: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64)
        arrays_by_kind = (
            _sort_by_key(
                _flatten_key_arrays(shard_states["key"])[0],
                shard_states["total"],
                shard_states["types"],
            ),
            (
                *_sort_by_key(_flatten_key_arrays(mail["repeated"])[0], mail["count"]),
                empty,
            ),
            (np.sort(_flatten_key_arrays(mail["single"])[0]), empty, empty),
        )
        return pa.concat_tables(
            _build_entries(shard[0].as_py(), kind, *arrays)
            for kind, arrays in enumerate(arrays_by_kind)
        )

    def partition_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = unmix64(_to_keys(batch["context"]))
            order, stats = np.argsort(keys), (
                batch["total"].to_numpy(),
                batch["types"].to_numpy(),
            )
            offsets = shard_offsets(keys[order], shards)
            columns = [
                np.arange(shards),
                *(array_column(values[order], offsets) for values in (keys, *stats)),
            ]
            yield pa.record_batch(columns, ["shard", "key", "total", "types"]).filter(
                np.diff(offsets) > 0
            )

    def build_shard_range(start_shard: int, end_shard: int) -> DataFrame:
        sharded_counts = candidate_counts.mapInArrow(
            lambda batches: (
                partition_counts(rows, start_shard, end_shard)
                for rows in _coalesce_batches(batches)
            ),
            _PARTIAL_COUNT_SCHEMA,
        )
        sharded_states = states.select("context", "total", "types").mapInArrow(
            partition_states, _SHARDED_STATE_SCHEMA
        )
        states_in_range = sharded_states.filter(
            f"shard >= {start_shard} AND shard < {end_shard}"
        )
        return (
            sharded_counts.groupBy("receiver")
            .cogroup(states_in_range.groupBy("shard"))
            .applyInArrow(merge_shard, _ENTRY_SCHEMA)
        )

    bounds = (shards * pass_index // n_passes for pass_index in range(n_passes + 1))
    return materialize_bucketed(
        [build_shard_range(start, end) for start, end in pairwise(bounds)],
        "shard",
        shards,
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce record batches into tables large enough to hold many keys per shard."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SHUFFLE_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sort_by_key(keys: np.ndarray, *columns: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return the sorted keys and the flattened values of each array column in the same order."""
    order, _ = _sort_and_group(keys)
    return keys.take(order), *(
        flatten_numbers(column)[0].take(order) for column in columns
    )


def _build_entries(
    shard: int, kind: int, keys: np.ndarray, counts: np.ndarray, types: np.ndarray
) -> pa.Table:
    """Build the rows of the tree's ``counts`` table for one shard and kind."""
    offsets = np.append(np.arange(0, len(keys), _COUNTS_PER_ROW), len(keys))
    first_keys = keys[offsets[:-1]].view(np.int64)
    last_keys = keys[offsets[1:] - 1].view(np.int64)
    arrays = (
        array_column(values, np.minimum(offsets, len(values)))
        for values in (counts, types)
    )
    columns = [
        np.full(len(first_keys), shard),
        np.full(len(first_keys), kind),
        first_keys,
        last_keys,
        binary_column(keys, offsets),
    ]
    return pa.table(
        [*columns, *arrays], ["shard", "kind", "first", "last", "key", "count", "types"]
    )


def _build_lookup_requests(
    sender: int, shards: int, wanted: Mapping[str, np.ndarray]
) -> pa.Table:
    """Build one request row per shard, containing that shard's slice of each sorted key array."""
    key_columns = {
        name: array_column(keys, shard_offsets(keys, shards))
        for name, keys in wanted.items()
    }
    return pa.table(
        {
            "receiver": np.arange(shards),
            "sender": np.full(shards, sender),
            **key_columns,
        }
    )


def _look_up_counts(mail: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each requested key's count, or 0 if missing. For state keys, negate the count and include the types."""
    entries = entries.take(
        np.lexsort((_to_keys(entries["first"]), entries["kind"].to_numpy()))
    )
    counts, types = (flatten_numbers(entries[name])[0] for name in ("count", "types"))
    state_keys, repeated_keys, singleton_keys = np.split(
        _flatten_key_bytes(entries["key"])[0], [len(types), len(counts)]
    )
    totals = np.append(counts[: len(types)], 0)
    counts = np.append(counts[len(types) :], 0)
    responses = {"receiver": mail["sender"], "sender": mail["receiver"]}
    for depth in range(mail.drop_columns(["receiver", "sender"]).num_columns):
        requested_keys, offsets = _flatten_key_arrays(mail[f"key_{depth}"])
        ranks = _dense_ranks(requested_keys).astype(np.intp)
        unique_keys = np.empty(ranks.max(initial=-1) + 1, np.uint64)
        unique_keys[ranks] = requested_keys
        state_indices = binary_search(state_keys, unique_keys)
        key_counts = -totals.take(state_indices)
        unmatched = np.flatnonzero(key_counts == 0)
        key_counts[unmatched] = counts.take(
            binary_search(repeated_keys, unique_keys.take(unmatched))
        )
        unmatched = np.flatnonzero(key_counts == 0)
        key_counts[unmatched] = (
            binary_search(singleton_keys, unique_keys.take(unmatched)) >= 0
        )
        key_counts = key_counts.take(ranks)
        state_positions = np.flatnonzero(key_counts < 0)
        responses[f"count_{depth}"] = array_column(key_counts, offsets)
        responses[f"types_{depth}"] = array_column(
            types[state_indices[ranks[state_positions]]],
            np.searchsorted(state_positions, offsets),
        )
    return pa.table(responses)


def _concat_responses(mail: pa.Table, name: str) -> np.ndarray:
    """Concatenate one response column across all shards, in the order of the requested keys."""
    return flatten_numbers(mail[name].take(pc.sort_indices(mail["sender"])))[0]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the summed count for each distinct key, in ascending key order."""
    order, starts = _sort_and_group(keys)
    return order[starts], np.diff(
        lengths_to_offsets(counts[order])[np.append(starts, len(keys))]
    )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes and the start of each run of equal hashes in that order.

    Sorting values is several times faster than an argsort, so each index is packed into the low bits of its hash.
    This can only misorder hashes that differ in those bits alone, which a second sort corrects.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        order = order[correction]
        sorted_keys = sorted_keys[correction]
    return order, _run_starts(sorted_keys)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash."""
    order, starts = _sort_and_group(keys)
    ranks = np.empty(len(keys), np.min_scalar_type(len(starts)))
    ranks[order] = np.repeat(
        np.arange(len(starts), dtype=ranks.dtype), np.diff(starts, append=len(keys))
    )
    return ranks


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys.take(_run_starts(keys))


def _find_key_indices(keys: np.ndarray, reference_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in the small ``reference_keys`` array, or that array's length if the key is missing."""
    return (
        pc.index_in(keys, pa.array(reference_keys))
        .fill_null(len(reference_keys))
        .to_numpy()
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _extend_contexts(
    counts: DataFrame, shards: int, depth: int, min_count: int
) -> DataFrame:
    """Extend each context by its frequent next tokens, returning candidates with their parent and split count ``ways``.

    The first token of a document has only the end token as its context.
    """

    def extend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (tokens, _), (token_counts, _) = _flatten_key_arrays(
                batch["token"]
            ), flatten_numbers(batch["count"])
            indices = np.flatnonzero(
                (token_counts >= min_count) & ((tokens != _END) | (depth == 1))
            )
            contexts = mix64(_repeated_token_keys(batch, "context")[indices])
            parents = (
                mix64(_repeated_token_keys(batch, "parent")[indices])
                if depth > 1
                else np.full(len(indices), _ROOT)
            )
            columns = [
                contexts.view(np.int64),
                parents.view(np.int64),
                token_counts[indices],
            ]
            yield pa.record_batch(columns, ["context", "parent", "total"])

    frequent = counts.filter(f"array_max(count) >= {min_count}").select(
        "context", "parent", "token", "count"
    )
    candidates = frequent.mapInArrow(
        extend_partition, "context BIGINT, parent BIGINT, total BIGINT"
    )
    return candidates.selectExpr(
        "context",
        "parent",
        f"least(total DIV {_OCCURRENCES_PER_WAY} + 1, {shards}) AS ways",
    )


def _compute_gains(
    counts: DataFrame, parent_probs: DataFrame, shards: int, discount: float
) -> DataFrame:
    """Compute each row's log-likelihood ``gain`` over its parent, in nats.

    Additional rows with a null context hold the probability (``chance``) of each repeated token.

    Estimates are leave-one-out, so a context gains nothing by memorising rare words. A token that repeats after a
    context also repeats after its parent, so it is always present in ``parent_probs``. A singleton is unseen once it
    is left out. Its probability is the same fraction of the parent's for every token, so only the number of singletons
    (``singles``) is needed.
    """

    def build_requests(shard: tuple, rows: pa.Table) -> pa.Table:
        return _build_lookup_requests(
            shard[0].as_py(),
            shards,
            {"key": _distinct(_repeated_token_keys(rows, "parent"))},
        )

    def look_up_probs(mail: pa.Table, shard_probs: pa.Table) -> pa.Table:
        (requested_keys, offsets), (keys, _) = _flatten_key_arrays(
            mail["key"]
        ), _flatten_key_arrays(shard_probs["key"])
        order, _ = _sort_and_group(keys)
        probs = array_column(
            flatten_numbers(shard_probs["chance"])[0][
                order[binary_search(keys[order], requested_keys)]
            ],
            offsets,
        )
        return pa.table(
            {"receiver": mail["sender"], "sender": mail["receiver"], "chance": probs}
        )

    def compute_shard_gains(rows: pa.Table, mail: pa.Table) -> pa.Table:
        total, types, n_singletons = (
            rows[name].to_numpy() for name in ("total", "types", "singles")
        )
        token_counts, offsets = flatten_numbers(rows["count"])
        row_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
        backoff_probs = _concat_responses(mail, "chance").take(
            _dense_ranks(_repeated_token_keys(rows, "parent"))
        )
        probs = _apply_absolute_discounting(
            token_counts - 1,
            total[row_indices] - 1,
            types[row_indices],
            backoff_probs,
            discount,
        )
        singleton_gain = n_singletons * np.log(
            np.where(n_singletons > 0, discount * (types - 1) / (total - 1), 1)
        )
        gain = (
            np.bincount(
                row_indices, token_counts * np.log(probs / backoff_probs), len(rows)
            )
            + singleton_gain
        )
        gains = rows.select(
            ["context", "parent", "ways", "total", "types"]
        ).append_column("gain", pa.array(gain))

        keys = _repeated_token_keys(rows, "context")
        order, _ = _sort_and_group(keys)
        offsets = shard_offsets(keys[order], shards)
        columns = [
            np.arange(shards),
            array_column(keys[order], offsets),
            array_column(probs[order], offsets),
        ]
        return pa.concat_tables(
            [gains, pa.table(columns, ["shard", "key", "chance"])],
            promote_options="default",
        )

    repeated_tokens = counts.filter("singles < types").selectExpr(
        "shard AS asker", "parent", "token"
    )
    requests = (
        repeated_tokens.groupBy("asker")
        .applyInArrow(build_requests, f"{_ROUTING_SCHEMA}, key ARRAY<BIGINT>")
        .groupBy("receiver")
    )
    responses = requests.cogroup(parent_probs.groupBy("shard")).applyInArrow(
        look_up_probs, f"{_ROUTING_SCHEMA}, chance ARRAY<DOUBLE>"
    )
    cogrouped = (
        _with_merged_totals(counts)
        .groupBy("shard")
        .cogroup(responses.groupBy("receiver"))
    )
    return cogrouped.applyInArrow(compute_shard_gains, _PREDICTION_SCHEMA)


def _repeated_token_keys(counts: pa.Table | pa.RecordBatch, context: str) -> np.ndarray:
    """Return the key (context XOR token) of each repeated token, using the column named by ``context``."""
    tokens, offsets = _flatten_key_arrays(counts["token"])
    return np.repeat(_to_keys(counts[context]), np.diff(offsets)) ^ tokens


def _with_merged_totals(counts: DataFrame) -> DataFrame:
    """Replace ``total`` and ``types`` with their sums across shards for the few contexts that were split."""
    split_totals = aggregate_by(
        counts.filter("ways > 1"),
        ["context"],
        "sum(total) AS all_total",
        "sum(types) AS all_types",
    )
    merged_columns = {
        name: coalesce(f"all_{name}", name) for name in ("total", "types")
    }
    return (
        counts.join(broadcast(split_totals), "context", "left")
        .withColumns(merged_columns)
        .drop("all_total", "all_types")
    )


def _with_divergence(gains: DataFrame, depth: int) -> DataFrame:
    """Return one row per context with its Kullback-Leibler ``divergence`` from its parent."""
    columns = ["context", "parent", "total", "types"]
    merged_gains = aggregate_by(gains.filter("ways > 1"), columns, "sum(gain) AS gain")
    level = gains.filter("ways = 1").select(*columns, "gain").union(merged_gains)
    return level.selectExpr(*columns, f"{depth} AS depth", "gain / total AS divergence")


def _prune_contexts(
    levels: list[DataFrame], min_divergence: float, materialize_temp: Materializer
) -> list[DataFrame]:
    """Prune bottom-up, retaining contexts that reach ``min_divergence`` and the parents of retained contexts."""
    states = []
    for level in reversed(levels):
        predicate = f"divergence >= {min_divergence}D"
        if states:
            parents = (
                states[-1]
                .selectExpr("parent AS context", "true AS is_parent")
                .distinct()
            )
            level = level.join(parents, "context", "left")
            predicate = f"{predicate} OR is_parent"
        states.append(
            materialize_temp(
                level.filter(predicate).select(
                    "context", "parent", "depth", "total", "types"
                )
            )
        )
    return states


def _score_block(
    block: Block,
    mail: pa.Table,
    state_filter: _BitmapFilter,
    max_depth: int,
    root_total: int,
    discount: float,
) -> pa.Table:
    tokens, offsets = _tokenize(block.data, block.offsets)
    depths = np.zeros(len(tokens), np.min_scalar_type(max_depth))
    levels = _iter_level_responses(tokens, mail, state_filter, max_depth)
    states, totals, types = next(levels)
    n_known = np.add.reduceat((totals > 0)[states], offsets[:-1], dtype=np.int64)
    probs = ((totals + 1) / root_total)[states]
    base_score = np.add.reduceat(np.log10(probs), offsets[:-1])
    for ranks, counts, next_types in levels:
        states = np.roll(states, 1)
        for chunk in _chunk_slices(len(tokens)):
            positions = np.flatnonzero(types.take(states[chunk]) > 0) + chunk.start
            state_indices = states.take(positions).astype(np.intp)
            token_counts = counts.take(ranks.take(positions))
            probs[positions] = _apply_absolute_discounting(
                token_counts,
                totals.take(state_indices),
                types.take(state_indices),
                probs.take(positions),
                discount,
            )
            depths[positions] += 1
        states, totals, types = ranks, counts, next_types
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(offsets),
            "n_known": n_known,
            "base_score": base_score,
            "score": np.add.reduceat(np.log10(probs), offsets[:-1]),
            "mean_depth": np.add.reduceat(depths, offsets[:-1], dtype=np.int64)
            / np.diff(offsets),
        }
    )


def _iter_level_responses(
    tokens: np.ndarray, mail: pa.Table, state_filter: _BitmapFilter, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth, yield each position's index into the responses, their counts, and the types of matched states.

    Positions that made no request point to a trailing sentinel entry of zeros.
    """
    for depth, positions, keys in _iter_level_keys(tokens, state_filter, max_depth):
        key_ranks = _dense_ranks(keys)
        counts = np.append(_concat_responses(mail, f"count_{depth}"), 0)
        ranks = np.full(len(tokens), len(counts) - 1, np.min_scalar_type(len(counts)))
        types = np.zeros(len(counts), np.int64)
        ranks[positions], types[np.flatnonzero(counts < 0)] = (
            key_ranks,
            _concat_responses(mail, f"types_{depth}"),
        )
        del positions, keys, key_ranks
        yield ranks, np.abs(counts, out=counts), types


def _apply_absolute_discounting(
    counts: np.ndarray,
    total: np.ndarray,
    types: np.ndarray,
    backoff_probs: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Subtract ``discount`` from each observed count and redistribute that mass using the parent's distribution."""
    return (np.maximum(counts - discount, 0) + discount * types * backoff_probs) / total


def _iter_level_keys(
    tokens: np.ndarray, state_filter: _BitmapFilter, max_depth: int
) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """Yield each depth, the positions whose context may be a state at that depth, and their lookup keys.

    A key also identifies the next position's longer context, so it is included wherever that context may be a state.
    """
    keys, matches = tokens, np.ones(len(tokens), bool)
    for depth in range(max_depth + 1):
        level_keys, needs_lookup = keys, matches
        if depth < max_depth:
            keys = _keys_to_contexts(keys)
            matches = matches & state_filter.passes(keys)
            keys ^= tokens
            needs_lookup = needs_lookup | np.roll(matches, -1)
        positions = np.flatnonzero(needs_lookup) if depth else slice(None)
        level_keys = level_keys[positions]
        yield depth, positions, level_keys


def _keys_to_contexts(keys: np.ndarray) -> np.ndarray:
    """Hash the preceding key to get each position's context. The final end token wraps around to the first text."""
    contexts = np.empty(len(keys) + 1, np.uint64)
    for chunk in _chunk_slices(len(keys)):
        contexts[1:][chunk] = mix64(keys[chunk])
    contexts[0] = contexts[-1]
    return contexts[:-1]


def _chunk_slices(length: int) -> Iterator[slice]:
    """Return array slices small enough for intermediate results to stay in the CPU cache."""
    return (
        slice(start, start + _ARRAY_CHUNK_SIZE)
        for start in range(0, length, _ARRAY_CHUNK_SIZE)
    )


def _tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes and end token of each text, and the offsets that delimit the texts."""
    bounds = np.append(
        _run_starts(offsets[:-1] // _TOKENIZE_BATCH_SIZE), len(offsets) - 1
    )
    offset_batches = (offsets[start : end + 1] for start, end in pairwise(bounds))
    tokens, lengths = zip(
        *(
            _hash_words(data[batch[0] : batch[-1]], batch - batch[0])
            for batch in offset_batches
        )
    )
    return np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and per-text token counts for a batch of texts that fits in the CPU cache."""
    # Append a placeholder word to each text to reserve a slot for its end token.
    terminated, offsets = flatten_bytes(
        pc.binary_join_element_wise(binary_column(data, offsets), _PLACEHOLDER, _BLANK)
    )
    lowercased = np.zeros(len(terminated) // 8 + 2, "<u8")
    is_upper = terminated - np.uint8(ord("A")) < 26
    np.bitwise_or(
        terminated,
        is_upper.view(np.uint8) * np.uint8(0x20),
        out=lowercased.view(np.uint8)[: len(terminated)],
    )
    ends = np.flatnonzero((terminated == 0x20) | (terminated - np.uint8(0x09) < 5))
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    is_word = lengths > 0
    starts = starts[is_word]
    lengths = lengths[is_word]

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each position, together with the number of bytes ``remaining`` in its word."""
        indices = positions >> 3
        shifts = ((positions & 7) << 3).view(np.uint64)
        chunks = (
            lowercased.take(indices) >> shifts
            | lowercased[1:].take(indices) << 64 - shifts
        )
        return mix64(
            (chunks & _PREFIX_BYTE_MASKS.take(remaining, mode="clip"))
            ^ mix64(remaining.view(np.uint64))
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths.take(long_word_indices) - 1) >> 3
    word_indices = np.repeat(long_word_indices, n_tail_chunks)
    byte_offsets = concat_ranges(1, n_tail_chunks) << 3
    tail_hashes = hash_chunks(
        starts.take(word_indices) + byte_offsets,
        lengths.take(word_indices) - byte_offsets,
    )
    np.add.at(hashes, word_indices, mix64(tail_hashes ^ hashes.take(word_indices)))
    token_offsets = np.searchsorted(starts, offsets)
    hashes[token_offsets[1:] - 1] = _END
    return hashes, np.diff(token_offsets)


def _to_keys(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _flatten_key_arrays(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    keys, offsets = flatten_numbers(column)
    return keys.view(np.uint64), offsets


def _flatten_key_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(np.uint64), offsets // 8
