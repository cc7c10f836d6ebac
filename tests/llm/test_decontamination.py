"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

import random

import pyarrow as pa
import pytest

from supplyweave.llm import queries
from supplyweave.llm.decontamination import (
    SpacedSeeds,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import (
    assert_jvm_only_plan,
    documents,
    read_generated_column,
    random_text,
    table,
    with_edge_case_rows,
)
from tests.support.results import index_by_key, rows


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def longest_overlap(doc, item):
    """Return (doc_start, item_start, n_words) for the longest aligned span with at most two substitutions."""
    candidates = []
    for doc_start in range(len(doc)):
        for item_start in range(len(item)):
            pairs = list(zip(doc[doc_start : doc_start + len(item)], item[item_start:]))
            mismatches = [
                pos for pos, (left, right) in enumerate(pairs) if left != right
            ]
            candidates.append(
                (
                    -(mismatches[2] if len(mismatches) > 2 else len(pairs)),
                    doc_start,
                    item_start,
                )
            )
    neg_length, doc_start, item_start = min(candidates, default=(0, 0, 0))
    return doc_start, item_start, -neg_length


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = {
        item_id: random_text(rng, rng.randint(13, 30), 40).split()
        for item_id in range(5)
    }
    texts = []
    for _ in range(50):
        passage = rng.choice(list(items.values()))[rng.randint(0, 4) :]
        altered = [word if rng.random() > 0.17 else "changed" for word in passage]
        texts.append(
            " ".join(
                [
                    random_text(rng, rng.choice([0, 9]), 40),
                    *altered,
                    random_text(rng, rng.choice([0, 7]), 40),
                ]
            )
        )
    input_rows, docs = with_edge_case_rows(texts)
    candidates = (
        (doc_id, item_id, *longest_overlap(docs[doc_id].split(), items[item_id]))
        for doc_id in docs
        for item_id in items
    )
    expected = sorted(row for row in candidates if row[-1] >= 13)
    overlaps_df = find_overlaps(
        documents(spark, input_rows),
        make_benchmark_df(spark, [(k, " ".join(v)) for k, v in items.items()]),
    )
    assert 10 < len(expected) < 50
    assert (
        rows(overlaps_df, "doc_id", "item_id", "doc_start", "item_start", "n_words")
        == expected
    )
    assert_jvm_only_plan(overlaps_df)


def test_handles_short_duplicate_and_null_items_and_long_text(spark):
    long_item = random_text(random.Random(2), 13)
    short_item = "a b c d e f g h i"
    items = [
        (7, long_item),
        (3, long_item.upper()),
        (4, short_item),
        (5, "too short"),
        (6, None),
        (None, ""),
    ]
    docs = [
        (
            1,
            f"{random_text(random.Random(3), 30_000)} {long_item.replace(' ', ', ').title()}!",
        ),
        (2, f"x {short_item} y"),
        (3, "a b c d e f g h x too short"),
        (4, None),
    ]
    flags_df = flag_contamination(
        documents(spark, docs), make_benchmark_df(spark, items)
    )
    assert rows(flags_df) == [
        (1, True, 1, 13, 3),
        (2, True, 1, 9, 4),
        (3, False, 0, 0, None),
        (4, False, 0, 0, None),
    ]


def test_handles_empty_inputs(spark):
    assert (
        rows(
            flag_contamination(
                documents(spark, []), make_benchmark_df(spark, [(1, "a " * 20)])
            )
        )
        == []
    )
    assert rows(
        flag_contamination(
            documents(spark, [(1, "a " * 20)]), make_benchmark_df(spark, [])
        ),
        "n_items",
    ) == [(0,)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111",))


def test_flags_verbatim_matches_in_generated_data_with_few_false_positives(
    spark, generated_dir
):
    items = read_generated_column(
        generated_dir, "benchmark", "item_id", "text"
    ).values()
    texts = read_generated_column(generated_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = index_by_key(
        queries.benchmark_contamination(spark, generated_dir), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id in texts if flags[doc_id]}
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.5 * len(verbatim_ids)
