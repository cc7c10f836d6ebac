"""Tests for the suffix tree against a dictionary-based reference implementation."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from supplyweave.llm import queries, suffix_tree
from supplyweave.llm.arrays import flatten_bytes
from supplyweave.llm.blocks import BlockedCorpus, assign_shards, shard_offsets
from supplyweave.llm.suffix_tree import (
    SuffixTreeConfig,
    fit_suffix_tree,
    score_documents,
)
from tests.llm.support import (
    ASCII_LOWER,
    documents,
    read_generated_column,
    random_text,
    with_edge_case_rows,
)
from tests.support.results import index_by_key, collect_records, rows, settings

END_TOKEN = " "


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER)), END_TOKEN]


class ReferenceSuffixTree:
    """Pure-Python reference model. Contexts are tuples of tokens, oldest first."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.steps(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= settings.min_count
        ]
        informative = [
            context
            for context in candidates
            if self.divergence(context) >= settings.min_divergence
        ]
        self.states = {()} | {
            context[start:] for context in informative for start in range(len(context))
        }

    def steps(self, text):
        tokens = [END_TOKEN, *tokenize(text)]
        for i in range(1, len(tokens)):
            yield [
                tuple(tokens[i - depth : i])
                for depth in range(min(i, self.settings.max_depth) + 1)
            ], tokens[i]

    def chance(self, context, token, leave_out=0):
        count = self.after[context][token] - leave_out
        total = self.totals[context] - leave_out
        if not context:
            return (count + 1) / (total + len(self.after[()]) + 1)
        n_types = len(self.after[context]) - (leave_out and not count)
        discount = self.settings.discount
        return (
            max(count - discount, 0)
            + discount * n_types * self.chance(context[1:], token, leave_out)
        ) / total

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )
        return sum(gains) / self.totals[context]

    def result(self, text):
        transitions = [
            (max(self.states.intersection(contexts), key=len), token)
            for contexts, token in self.steps(text)
        ]
        return (
            len(transitions),
            sum(token in self.after[()] for _, token in transitions),
            sum(math.log10(self.chance((), token)) for _, token in transitions),
            sum(math.log10(self.chance(state, token)) for state, token in transitions),
            sum(len(state) for state, _ in transitions) / len(transitions),
        )


def count_states_by_depth(tree):
    return Counter(state["depth"] for state in collect_records(tree.states))


def test_states_and_scores_match_reference_model(spark):
    rng = random.Random(1)
    phrases = [
        "red fox runs far",
        "old fox runs home",
        "A fox sleeps",
        "a-really-long-word",
        "a-really-long-work",
    ]
    texts = [
        " ".join(rng.choice([*phrases, random_text(rng, 2, 9)]) for _ in range(size))
        for size in [*range(60), 4_000]
    ]
    input_rows, docs = with_edge_case_rows(texts)
    settings = SuffixTreeConfig()
    reference = ReferenceSuffixTree(docs.values(), settings)
    tree = fit_suffix_tree(documents(spark, input_rows), settings)
    assert count_states_by_depth(tree) == Counter(map(len, reference.states))
    assert ("red", "fox", "runs") in reference.states and (
        "fox",
        "sleeps",
    ) not in reference.states

    unseen_docs = {7: "red fox runs away from unknown words", 8: "far runs fox red"}
    scored_df = score_documents(
        documents(spark, [*input_rows, *unseen_docs.items()]), tree, block_bytes=9_000
    )
    actual = index_by_key(scored_df, *scored_df.columns)
    assert actual == {
        doc_id: pytest.approx(reference.result(text))
        for doc_id, text in (docs | unseen_docs).items()
    }
    vocabulary = [*reference.after[()], "unknown"]
    assert all(
        sum(reference.chance(state, token) for token in vocabulary) == pytest.approx(1)
        for state in reference.states
    )


@pytest.mark.parametrize("full_sieve", [False, True])
def test_rare_context_in_large_corpus_becomes_state(spark, monkeypatch, full_sieve):
    if full_sieve:
        monkeypatch.setattr(suffix_tree, "_SIEVE_WORDS", 1)
    rng = random.Random(2)
    rare_texts = ["red fox runs far", "old fox runs home"] * 5 + ["grey owl hoots"] * 4
    docs = dict(
        enumerate(
            [
                *(random_text(rng, 1_000, 40) for _ in range(100)),
                *[random_text(rng, 400)] * 5,
                *rare_texts,
            ]
        )
    )
    reference = ReferenceSuffixTree(docs.values(), SuffixTreeConfig())
    tree = fit_suffix_tree(documents(spark, docs.items()))
    assert ("red", "fox", "runs") in reference.states and (
        "owl",
    ) not in reference.states

    docs |= {-1: "the red fox runs home", -2: random_text(rng, 200, 60)}
    scored_df = score_documents(documents(spark, docs.items()), tree)
    assert index_by_key(scored_df, *scored_df.columns) == {
        doc_id: pytest.approx(reference.result(text)) for doc_id, text in docs.items()
    }
    assert count_states_by_depth(tree) == Counter(map(len, reference.states))


def test_fit_leaves_only_tree_on_disk_without_per_count_rows(spark, tmp_path):
    rng = random.Random(3)
    docs_df = documents(
        spark, enumerate(random_text(rng, 500, 1_000) for _ in range(100))
    )
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            tree = fit_suffix_tree(docs_df)
    files = list(tmp_path.rglob("*.parquet"))
    assert len({file.parent for file in files}) == 2
    assert (
        sum(pq.read_metadata(file).num_rows for file in files) < tree.train_tokens / 10
    )
    assert not spark.catalog.listTables(pattern="supplyweave_*")


def test_fit_scans_input_once_for_size_and_once_per_depth(spark):
    read_count = spark.sparkContext.accumulator(0)
    rng = random.Random(7)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    texts = [f"{random_text(rng, 20, 30)} red fox runs far" for _ in range(40)]
    tree = fit_suffix_tree(
        documents(spark, enumerate(texts)).withColumn("text", count_reads("text"))
    )
    assert count_states_by_depth(tree) == Counter(
        map(len, ReferenceSuffixTree(texts, SuffixTreeConfig()).states)
    )
    assert read_count.value == len(texts) * (SuffixTreeConfig().max_depth + 2)


def test_tokenizer_has_no_hash_collisions():
    rng = random.Random(8)
    # Synthetic words that differ in one byte, in trailing zero bytes or in the order of their 8-byte chunks.
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(18)
        for char in "aAb\x00é."
    ]
    words += [
        "".join(chunks)
        for chunks in product(["abcdefgh", "ijklmnop", "\x00" * 8], repeat=4)
    ]
    words += ["z" * 200_000 + last_char for last_char in "aAb"]
    texts = [
        *(rng.choice(" \t\n\v\f\r").join(rng.sample(words, 30)) for _ in range(300)),
        "",
        " ",
        *words,
        "",
    ]
    tokens, offsets = suffix_tree._tokenize(*flatten_bytes(pa.array(texts)))
    expected = [token for text in texts for token in tokenize(text)]
    assert np.diff(offsets).tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected, tokens.tolist())))
        == len(set(expected))
        == len(set(tokens.tolist()))
    )


@pytest.mark.parametrize("portions", [1, 3])
def test_scores_are_independent_of_portion_count_when_corpus_is_larger_than_tree(
    spark, monkeypatch, portions
):
    cores = spark.sparkContext.defaultParallelism
    rng = random.Random(4)
    docs = dict(
        enumerate(f"{random_text(rng, 40, 30)} red fox runs" for _ in range(20 * cores))
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            "supplyweave.llm.blocks.parts_needed", lambda texts, part_bytes: 2 * cores
        )
        tree = fit_suffix_tree(documents(spark, docs.items()))
    reference = ReferenceSuffixTree(docs.values(), SuffixTreeConfig())
    scored_df = score_documents(
        documents(spark, docs.items()), tree, block_bytes=1_000, portions=portions
    )
    assert index_by_key(scored_df, *scored_df.columns) == {
        doc_id: pytest.approx(reference.result(text)) for doc_id, text in docs.items()
    }


def test_block_scoring_has_bounded_peak_memory_per_token(spark, monkeypatch):
    request_peak_bytes = spark.sparkContext.accumulator(0)
    scoring_peak_bytes = spark.sparkContext.accumulator(0)

    def track_peak_memory(func, peak_bytes):
        def wrapper(*args):
            tracemalloc.start()
            try:
                return func(*args)
            finally:
                peak_bytes.add(tracemalloc.get_traced_memory()[1])
                tracemalloc.stop()

        return wrapper

    original_ask = BlockedCorpus.ask
    original_receive = BlockedCorpus.receive
    monkeypatch.setattr(
        BlockedCorpus,
        "ask",
        lambda self, func, schema: original_ask(
            self, track_peak_memory(func, request_peak_bytes), schema
        ),
    )
    monkeypatch.setattr(
        BlockedCorpus,
        "receive",
        lambda self, messages, func, schema: original_receive(
            self, messages, track_peak_memory(func, scoring_peak_bytes), schema
        ),
    )
    text = random_text(random.Random(5), 999, 10)
    n_copies = 300 * spark.sparkContext.defaultParallelism
    tree = fit_suffix_tree(documents(spark, enumerate([text] * 5)))
    scored_df = score_documents(documents(spark, enumerate([text] * n_copies)), tree)
    n_tokens, depth = scored_df.selectExpr("sum(n_tokens)", "min(mean_depth)").first()
    assert n_tokens == 1_000 * n_copies and depth > 2.9
    assert 8 < request_peak_bytes.value / n_tokens < 96
    assert 8 < scoring_peak_bytes.value / n_tokens < 96


def test_contexts_split_across_shards_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_OCCURRENCES_PER_WAY", 8)
    rng = random.Random(6)
    docs = dict(
        enumerate(
            f"{random_text(rng, 30, 12)} red fox runs {random_text(rng, 2, 200)}"
            for _ in range(100)
        )
    )
    reference = ReferenceSuffixTree(docs.values(), SuffixTreeConfig())
    tree = fit_suffix_tree(documents(spark, docs.items()))
    expected_stats = Counter(
        (len(state), reference.totals[state], len(reference.after[state]))
        for state in reference.states
    )
    assert (
        Counter(
            (state["depth"], state["total"], state["types"])
            for state in collect_records(tree.states)
        )
        == expected_stats
    )
    scored_df = score_documents(documents(spark, docs.items()), tree)
    assert index_by_key(scored_df, *scored_df.columns) == {
        doc_id: pytest.approx(reference.result(text)) for doc_id, text in docs.items()
    }


@pytest.mark.parametrize("shards", [1, 3, 8, 89])
def test_shard_offsets_match_shard_assignment_for_boundary_keys(shards):
    boundaries = [
        ((shard << 31) // shards + step) << 33
        for shard in range(shards)
        for step in (0, 1)
    ]
    keys = np.array(
        sorted(
            (boundary - delta) % 2**64 for boundary in boundaries for delta in (0, 1)
        ),
        np.uint64,
    )
    actual = np.repeat(np.arange(shards), np.diff(shard_offsets(keys, shards)))
    assert actual.tolist() == assign_shards(keys, shards).tolist()


def test_dense_ranks_distinguish_hashes_differing_only_in_low_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 1, 3, 2**63 + 1, 2], np.uint64)
    assert suffix_tree._dense_ranks(keys).tolist() == [4, 2, 3, 0, 2, 4, 1]


def test_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert tree.train_tokens == 0
    assert rows(score_documents(documents(spark, [(1, "a b")]), tree)) == [
        (1, 3, 0, 0.0, 0.0, 0.0)
    ]
    assert rows(score_documents(documents(spark, []), tree)) == []


def test_outperforms_unigram_baseline_on_generated_documents(spark, generated_dir):
    texts = read_generated_column(generated_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    total = counts.total()
    result = collect_records(queries.language_model_scores(spark, generated_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        train_counts = [counts[token] for token in tokenize(texts[row["doc_id"]])]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in train_counts)
        )
        assert row["held_out"] == (row["doc_id"] in held_out_ids)
    held_out_rows = [row for row in result if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )
