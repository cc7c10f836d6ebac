"""Test HNSW search against exact inner-product search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from supplyweave.llm import queries
from supplyweave.llm.hnsw import HnswGraph, HnswConfig
from supplyweave.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.llm.support import read_generated_column, table
from tests.support.results import rows


def make_embeddings_df(spark, input_rows):
    df = table(spark, input_rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    return df.selectExpr("*", "'other' AS node", "'other' AS shard", "'other' AS score")


def exact_knn_pairs(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    ranked = {
        query_id: ids[np.lexsort((ids, -(matrix @ np.float64(vectors[query_id]))))]
        for query_id in query_ids
    }
    return {
        (query_id, vec_id)
        for query_id, order in ranked.items()
        for vec_id in order[order != query_id][:k].tolist()
    }


@pytest.mark.parametrize("shape", ["sphere", "mixed lengths", "tight clusters"])
def test_single_graph_has_expected_layers_and_high_recall(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "mixed lengths":
        vectors *= rng.lognormal(size=(2_000, 1))
    elif shape == "tight clusters":
        vectors = vectors[rng.integers(12, size=2_000)] + 0.05 * vectors
    graph = HnswGraph.build(vectors, HnswConfig())
    actual = graph.search(vectors[:100], HnswConfig().search_beam)
    expected = np.argsort(-(vectors[:100] @ vectors.T), axis=1)[:, :20]
    assert graph.layer_sizes == [2_000, 125, 7]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids).mean()
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        >= 0.95
    )


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [0, 2]),
        (3, [1, 1]),
        (4, [1, 0]),
        (5, [-1, 0]),
        (1, [1, 0]),
        (2, [0, 1]),
        (6, [1, 1, 1]),
    ]
    invalid_rows = [
        (7, None),
        (8, []),
        (9, [0, 0]),
        (10, [1, None]),
        (11, [math.nan, 1]),
        (12, [math.inf, 1]),
    ]
    vectors_df = make_embeddings_df(spark, [*valid_rows, *invalid_rows, (None, [1, 1])])
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, shard_size=3),
        vectors_df.filter("vec_id NOT IN (3, 4, 5)"),
        k=9,
    )
    assert rows(neighbours_df) == [
        *[(1, 1, 3, 1.0), (1, 2, 4, 1.0), (1, 3, 2, 0.0), (1, 4, 5, -1.0)],
        *[(2, 1, 3, 2.0), (2, 2, 1, 0.0), (2, 3, 4, 0.0), (2, 4, 5, 0.0)],
    ]


def test_merges_shards_and_blocks_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(1_500, 16)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, shard_size=400)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = exact_knn_pairs(dict(enumerate(matrix)), range(0, 1_500, 20), 10)
    actual = set(
        rows(
            nearest_neighbours(index, queries_df, 10, block_size=30),
            "query_id",
            "vec_id",
        )
    )
    assert index.n_shards == 3 and index.members.count() == 1_500
    assert len(actual) == len(expected)
    assert measure_recall(index, queries_df, 10) == pytest.approx(
        len(actual & expected) / len(expected)
    )
    assert len(actual & expected) >= 0.98 * len(expected)


def test_empty_index_returns_no_neighbours(spark):
    assert (
        rows(
            nearest_neighbours(
                build_index(make_embeddings_df(spark, [])),
                make_embeddings_df(spark, [(1, [1])]),
                5,
            )
        )
        == []
    )


def test_high_recall_and_exact_scores_on_generated_embeddings(spark, generated_dir):
    vectors = read_generated_column(generated_dir, "embeddings", "vec_id", "embedding")
    expected = exact_knn_pairs(
        vectors, [query_id for query_id in vectors if query_id % 20 == 0], 20
    )
    actual = rows(queries.nearest_embeddings(spark, generated_dir))
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.95 * len(expected)
    assert all(
        score == pytest.approx(math.sumprod(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )
