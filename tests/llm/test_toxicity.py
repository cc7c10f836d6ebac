"""Tests for toxicity scoring: the Levenshtein automaton, context windows and held-out accuracy.

The abusive sentences in this module are synthetic test data.
"""

import random
import zlib

import pyarrow as pa
import pytest

from supplyweave.llm import queries
from supplyweave.llm.levenshtein import LexiconAutomaton, max_edit_distance
from supplyweave.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_column,
    random_text,
    table,
)
from tests.support.results import index_by_key, collect_records, rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def collect_scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score("text").alias("score")
    )
    return [score for _, score in rows(scored_df)]


def make_labels_df(spark, label_rows):
    return table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())


def test_automaton_matches_exactly_the_terms_within_max_edit_distance():
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(600)]
    terms = sorted(set(words[:50]) - {""})
    automaton = LexiconAutomaton(terms)
    for word in words:
        distances = [
            (term_id, edit_distance(word, term)) for term_id, term in enumerate(terms)
        ]
        assert automaton.matches(word) == tuple(
            hit for hit in distances if hit[1] <= max_edit_distance(terms[hit[0]])
        )


def test_stem_matches_longer_words_but_not_misspellings():
    automaton = LexiconAutomaton(["grob-", "grobnik"])
    assert automaton.matches("grobniks") == ((0, 0), (1, 1))
    assert automaton.matches("grabniks") == ((1, 2),)
    assert automaton.matches("grob") == ()


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You stupid worthless idiot.",
        "you stupd, w0rthl3ss id!ot",
        'A stray " and you stupid worthless idiot',
    ]
    benign = [
        'The sign read "you stupid worthless idiot" and was taken down.',
        "Il a écrit « stupid worthless idiot » hier.",
        "The dictionary says the word idiot came from a Greek term for a private person.",
        "What a lovely day.",
    ]
    scores = collect_scores(spark, ToxicityModel(), abusive + benign)
    assert [score >= 0.3 for score in scores] == [True] * len(abusive) + [False] * len(
        benign
    )


def test_scores_edge_case_texts_and_flags_abuse_at_end_of_long_text(spark):
    long_text = random_text(random.Random(2), 50_000)
    *clean_scores, toxic_score = collect_scores(
        spark,
        ToxicityModel(),
        [*EDGE_CASE_TEXTS, long_text, f"{long_text} you stupid pathetic moron"],
    )
    assert len(set(clean_scores)) == 1 and 0 < clean_scores[0] < 0.3 <= toxic_score <= 1
    assert collect_scores(spark, ToxicityModel(), []) == []


def test_fit_learns_new_terms_and_suppresses_benign_fuzzy_matches(spark):
    rng = random.Random(3)
    duplicated_text = f"{random_text(rng, 20)} lighthouse keeper {random_text(rng, 20)} grobnik {random_text(rng, 5)} grobnik"
    toxic_texts = [
        f"{random_text(rng, 9)} grobnik {random_text(rng, 9)} grobnik {random_text(rng, 9)}"
        for _ in range(30)
    ] + [duplicated_text] * 10
    clean_texts = [
        f"{random_text(rng, 9)} crash {random_text(rng, 9)} closer" for _ in range(200)
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(toxic_texts + clean_texts),
            (0, toxic_texts[0]),
            (None, "x"),
            (500, None),
            (501, "y"),
        ],
    )
    label_rows = [
        *((doc_id, int(doc_id < 40)) for doc_id in range(240)),
        (0, 0),
        (None, 1),
        (500, 0),
        (501, None),
        (999, 1),
    ]
    model = fit_toxicity(docs_df, make_labels_df(spark, label_rows))
    assert "grobnik" in model.learned_terms and "lighthouse" not in model.learned_terms
    exact_score, misspelled_score, benign_score, baseline_score = collect_scores(
        spark,
        model,
        [
            "a grobnik, a real grobnik",
            "a grobnyk, a real grobnikk",
            "crash closer crash closer",
            "hello",
        ],
    )
    assert exact_score > misspelled_score >= 0.3
    assert benign_score == pytest.approx(baseline_score) and baseline_score < 0.05


def test_fit_returns_default_model_for_single_class_or_empty_labels(spark):
    docs_df = documents(spark, [(1, "fine"), (2, "also fine")])
    assert (
        fit_toxicity(docs_df, make_labels_df(spark, [(1, 0), (2, 0)]))
        == ToxicityModel()
    )
    assert (
        fit_toxicity(documents(spark, []), make_labels_df(spark, [])) == ToxicityModel()
    )


def test_held_out_f1_on_generated_documents(spark, generated_dir):
    labels = read_generated_column(generated_dir, "labels", "doc_id", "toxic")
    result = collect_records(queries.toxicity_scores(spark, generated_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in result
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result)
    predictions_and_labels = [
        (row["predicted"], labels[row["doc_id"]])
        for row in result
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, 9)} {'grobnik' * (doc_id % 5 == 0)} {random_text(rng, 9)}"
        for doc_id in range(100)
    ]
    results = []
    for flip in (0, 1):
        label_rows = [
            (
                doc_id,
                (doc_id % 5 == 0)
                ^ (flip & (zlib.crc32(str(doc_id).encode()) % 4 == 2)),
            )
            for doc_id in range(100)
        ]
        documents(spark, enumerate(texts)).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        make_labels_df(spark, label_rows).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        results.append(
            index_by_key(
                queries.toxicity_scores(spark, f"{tmp_path}/{flip}"), "doc_id", "score"
            )
        )
    assert results[0] == results[1]
