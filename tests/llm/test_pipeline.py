"""Test the corpus pipeline on a synthetic corpus with one case for each stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from supplyweave.llm.corpus import materialize
from tests.llm.support import as_bytes, documents, random_text, table, token_ids
from tests.support.results import collect_records, rows

RNG = random.Random(1)
LONG = random_text(RNG, 20_000)
PASSAGE = random_text(RNG, 60)
ITEM = random_text(RNG, 20)
ROWS = [
    (1, LONG),
    (2, "you stupid worthless idiot"),
    (3, LONG),
    (4, f"{LONG} and so on"),
    (5, f"{random_text(RNG, 90)} <{PASSAGE}>"),
    (6, f"Déjà vu: [{PASSAGE}] {random_text(RNG, 90)}"),
    (7, f"{random_text(RNG, 50)} {ITEM}"),
    (8, None),
    (9, ""),
    (10, "a repeated row"),
    (10, "a repeated row"),
    (None, "without an id"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, ROWS).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS `lang.code`"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    table(spark, [(1, 0)], doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_content_and_preserves_schema(spark, folder):
    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        removed_ids[name] = {
            doc_id
            for (doc_id,) in set(rows(previous_df, "doc_id"))
            - set(rows(docs_df, "doc_id"))
        }
        assert docs_df.dtypes == source_df.dtypes
    assert removed_ids == {
        "toxicity": {2},
        "simhash_near_dedup": {3, 4, 9, None},
        "suffix_array_dedup": set(),
        "benchmark_decontamination": {7},
    }
    texts = {doc_id: dict(ROWS)[doc_id] for doc_id in (1, 5, 6, 8, 10)}
    texts[6] = texts[6].replace(PASSAGE, "")
    assert rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, text and len(text)) for doc_id, text in texts.items()
    ]

    chunks = sorted(
        collect_records(corpus_pipeline.run(spark, folder)),
        key=lambda chunk: (chunk["doc_id"], chunk["start"]),
    )
    expected = token_ids(
        {doc_id: text or "" for doc_id, text in texts.items()}, end_id=0
    )
    assert b"".join(chunk["token_ids"] for chunk in chunks) == b"".join(
        map(as_bytes, expected.values())
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids = {
        "toxicity": [None, 8, 9, 10, 10],
        "simhash_near_dedup": [8, 10],
    }.get(name, [8, 9, 10])
    edge_cases_df = docs_df.filter("doc_id >= 8 OR doc_id IS NULL")
    assert rows(stage(spark, edge_cases_df, folder), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert rows(stage(spark, docs_df.filter("doc_id < 0"), folder), "doc_id") == []


def test_passage_removal_drops_fully_duplicated_documents(spark, folder):
    docs_df = documents(spark, [(1, f"{PASSAGE} and more"), (2, PASSAGE)])
    assert rows(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, folder), "doc_id"
    ) == [(1,)]


def test_passage_removal_preserves_columns_of_any_type_without_a_join(spark, folder):
    docs_df = documents(
        spark, [(1, PASSAGE), (2, f"é{PASSAGE}!"), (3, None), (4, "")]
    ).selectExpr(
        "*",
        "timestamp_micros(doc_id) AS fetched",
        "map('tags', array(doc_id, NULL)) AS row",
        "IF(doc_id = 1, NULL, named_struct('price', 1.50, 'day', DATE '2026-01-31')) AS spans",
        "NULL AS nothing",
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {row.doc_id: row.asDict() for row in docs_df.collect()}
    expected[2]["text"] = "é!"
    assert {row.doc_id: row.asDict() for row in deduped_df.collect()} == expected
    assert "Join" not in deduped_df._jdf.queryExecution().executedPlan().toString()
