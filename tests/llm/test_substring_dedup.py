"""Test suffix ordering against a naive sort, and passage removal against a brute-force sliding window."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from supplyweave.llm import blocks, queries, substring_dedup
from supplyweave.llm.arrays import flatten_bytes
from supplyweave.llm.prefix_free import sort_corpus_suffixes
from supplyweave.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    read_generated_column,
    random_text,
    with_edge_case_rows,
)
from tests.support.results import index_by_key, rows


def brute_force_dedup(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        duplicate_mask = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                duplicate_mask[pos : pos + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
        seen.update(windows)
    return results


@pytest.mark.parametrize(
    ("window", "modulus"), [(1, 2), (2, 3), (4, 12), (9, 2), (3, 1)]
)
def test_prefix_free_parsing_sorts_all_suffixes(window, modulus):
    rng = random.Random(window)
    base = bytes(rng.choices(b"\x00ab\xff", k=120))
    texts = [
        base[rng.randrange(60) : rng.randrange(60, 120)] + base[: rng.randrange(9)]
        for _ in range(25)
    ]
    texts += [b"", b"a", b"a" * 70, b"ab" * 30, base, base]
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    suffix_array = sort_corpus_suffixes(
        *flatten_bytes(pa.array(texts)), window, modulus
    )
    assert sorted(suffix_array) == list(range(len(suffixes)))
    assert [suffixes[pos] for pos in suffix_array] == sorted(suffixes)


@pytest.mark.parametrize(
    ("length", "crowded_from"), [(50, 2_000), (50, 3), (7, 20), (1, 2)]
)
def test_removal_matches_brute_force(spark, length, crowded_from):
    rng = random.Random(length)
    shared_text = random_text(rng, 200).replace("7", "é")

    def sample_excerpt():
        return shared_text[rng.randrange(len(shared_text)) :][
            : rng.choice([20, 45, 49, 50, 51, 130])
        ]

    texts = [
        "".join(
            sample_excerpt() + random_text(rng, rng.randrange(3))
            for _ in range(rng.randrange(5))
        )
        for _ in range(120)
    ]
    long_text = random_text(rng, 20_000)
    periodic_texts = [
        "a" * 49,
        "a" * 50,
        "a" * 3_000,
        "ab" * 400,
        "ba" * 90,
        "\x00" * 80,
        "\x00" * 60,
    ]
    input_rows, docs = with_edge_case_rows(
        [
            *texts,
            *periodic_texts,
            long_text,
            f"{long_text[9:70_000]}!{long_text}",
            *texts[:9] * 5,
        ]
    )
    deduped_df = remove_repeated_passages(
        documents(spark, input_rows),
        length,
        block_bytes=30_000,
        crowded_from=crowded_from,
    )
    assert index_by_key(
        deduped_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force_dedup(docs, length)


def test_messages_round_trip_through_spark_as_typed_columns(spark):
    sent = np.array(
        [(7, 97), (2**32 - 1, 0), (9, 255)], [("start", "u4"), ("text", "u1", (2,))]
    )
    packed = [
        blocks.pack_messages(5, np.array([1, 1, 0]), sent),
        blocks.pack_messages(4, np.array([1]), sent[2:]),
    ]
    messages_df = spark.createDataFrame(
        pa.concat_tables(packed), blocks.message_schema(sent.dtype)
    )
    assert rows(messages_df.filter("receiver = 0"), "sender", "start", "text") == [
        (5, [9], b"\xff\xff")
    ]
    received, senders = blocks.unpack_messages(
        messages_df.filter("receiver = 1").toArrow(), sent.dtype
    )
    assert (received.tobytes(), senders.tolist()) == (
        sent[[2, 0, 1]].tobytes(),
        [4, 5, 5],
    )


def test_removal_matches_brute_force_with_many_small_blocks(spark):
    rng = random.Random(1)
    lines = [random_text(rng, 12) for _ in range(150)]
    docs = {doc_id: "\n".join(rng.choices(lines, k=3)) for doc_id in range(90)}
    deduped_df = remove_repeated_passages(
        documents(spark, docs.items()), block_bytes=1_000
    )
    assert index_by_key(
        deduped_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force_dedup(docs, 50)


def test_ignores_matches_spanning_document_boundaries_and_repeats_within_a_document(
    spark,
):
    docs_df = documents(
        spark,
        [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "wxyz wxyz"), (5, "abcdefgh")],
    )
    assert index_by_key(remove_repeated_passages(docs_df, 4), "doc_id", "kept") == {
        1: b"abcd",
        2: b"efgh",
        3: b"cdef",
        4: b"wxyz wxyz",
        5: b"",
    }


def test_whole_characters_preserves_partially_matched_characters(spark):
    docs_df = documents(spark, [(1, "ĩ-shared-é"), (2, "é-shared-è")])
    assert (
        index_by_key(remove_repeated_passages(docs_df, 8), "doc_id", "kept")[2]
        == b"\xc3\xa8"
    )
    assert (
        index_by_key(
            remove_repeated_passages(docs_df, 8, whole_characters=True),
            "doc_id",
            "kept",
        )[2]
        == "éè".encode()
    )


def test_handles_empty_input(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []


def test_matches_reference_on_generated_documents(spark, generated_dir):
    expected = brute_force_dedup(
        read_generated_column(generated_dir, "documents", "doc_id", "text"), 50
    )
    assert rows(queries.repeated_passages(spark, generated_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in expected.items()
    ]


def test_peak_memory_is_bounded_for_a_shard_of_near_duplicates():
    rng = random.Random(5)
    originals = [random_text(rng, 400).split() for _ in range(80)]
    texts = [
        " ".join(rng.choices([word, "other"], [14, 1])[0] for word in words)
        for words in originals * 8
    ]
    block = blocks.Block.of(
        pa.table(
            {"block": [0] * len(texts), "doc_id": range(len(texts)), "text": texts}
        )
    )
    job = substring_dedup._SubstringDedupJob(length=50, shards=1, crowded_from=2_000)
    segments = job.send_stretches(block, job.class_anchors(job.count_anchors(block)))
    tracemalloc.start()
    try:
        spans = job.find_repeats(segments)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * segments.nbytes
    expected = [
        retained_bytes
        for _, _, retained_bytes in brute_force_dedup(
            dict(enumerate(texts)), 50
        ).values()
    ]
    assert (
        substring_dedup._remove_spans(block, spans, whole_characters=False)[
            "kept"
        ].to_pylist()
        == expected
    )
