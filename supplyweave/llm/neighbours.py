"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Identical vectors are deduplicated into a single node. Nodes are hash-partitioned into shards of bounded size, and
each shard is one row of the index, holding its vectors and its graph's flat neighbour array. A search partitions the
queries into blocks, runs every block against every shard, and keeps the top results for each query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplyweave.llm.corpus import materialize
from supplyweave.llm.hnsw import HnswGraph, HnswConfig
from supplyweave.operators.relational import first_per_key, join_dimension

_SHARD_SCHEMA = """shard BIGINT, dimensions INT, nodes ARRAY<BIGINT>, vectors ARRAY<DOUBLE>, layer_sizes ARRAY<BIGINT>,
    neighbours ARRAY<INT>"""
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "node": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 512

# Maps (shard row, shard vectors, query vectors) to the candidate nodes to score for each query.
_CandidateFn = Callable[[pa.StructScalar, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index.

    ``shards`` holds the graphs. ``members`` maps each ``vec_id`` to its ``node``, the smallest ID with the same vector.
    """

    shards: DataFrame
    members: DataFrame
    n_shards: int
    settings: HnswConfig


def build_index(
    vectors: DataFrame, shard_size: int = 8192, settings: HnswConfig = HnswConfig()
) -> VectorIndex:
    """Index (``vec_id``, ``embedding``) rows in shards of about ``shard_size`` distinct vectors.

    Rows with a null ID are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
    Duplicate IDs keep the lexicographically greatest vector. Vectors of different dimensions are never compared. Other
    columns are ignored, and empty input produces an empty index.
    """
    hashed = materialize(
        _clean_vectors(vectors).selectExpr(
            "*", "unhex(sha2(CAST(embedding AS STRING), 256)) AS digest"
        )
    )
    nodes = materialize(
        first_per_key(hashed, ["digest"], ["vec_id"]).withColumnRenamed(
            "vec_id", "node"
        )
    )
    members = join_dimension(
        hashed.select("vec_id", "digest"), nodes.select("digest", "node"), "digest"
    ).drop("digest")
    n_shards = nodes.count() // shard_size + 1

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("digest")
        matrix = _to_matrix(table["embedding"])
        graph = HnswGraph.build(matrix, settings)
        arrays = {
            "nodes": table["node"].to_numpy(),
            "vectors": matrix.ravel(),
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table(
            {
                "shard": table["shard"][:1],
                "dimensions": table["dimensions"][:1],
                **list_columns,
            }
        )

    sharded = nodes.selectExpr(
        f"pmod(xxhash64(digest), {n_shards}) AS shard",
        "size(embedding) AS dimensions",
        "*",
    )
    shards = sharded.groupBy("shard", "dimensions").applyInArrow(
        build_shard, _SHARD_SCHEMA
    )
    return VectorIndex(materialize(shards), members, n_shards, settings)


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, block_size: int = 8192
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are cleaned like the input to ``build_index``. The row with a query's own ID is excluded. Scores are
    exact inner products in double precision, and ties are broken by ascending ``vec_id``.
    """
    beam_width = max(index.settings.search_beam, k + 1)

    def search_graph(
        shard: pa.StructScalar, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return HnswGraph(
            vectors, shard["layer_sizes"].as_py(), shard["neighbours"].values.to_numpy()
        ).search(query_vectors, beam_width)

    return _search(index, queries, k, block_size, search_graph)


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, block_size: int = 8192
) -> float:
    """Return the recall@k of ``nearest_neighbours`` against an exact search, or 1 if there are no true neighbours."""

    def search_brute_force(
        _: pa.StructScalar, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.argsort(-(query_vectors @ vectors.T), axis=1)[:, : 2 * k + 2]

    exact = _search(index, queries, k, block_size, search_brute_force).select(
        "query_id", "vec_id"
    )
    joined = exact.join(
        nearest_neighbours(index, queries, k, block_size),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(try_divide(count(rank), count(*)), 1D)").first()[
        0
    ]


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_size: int,
    candidate_fn: _CandidateFn,
) -> DataFrame:
    """Search every shard and merge the top ``k``. Intermediate steps keep ``k + 1`` because a query may match itself."""
    valid_queries = materialize(_clean_vectors(queries))
    n_blocks = valid_queries.count() // block_size + 1
    replicated_queries = valid_queries.selectExpr(
        f"explode(sequence(0L, {index.n_shards - 1})) AS shard",
        "size(embedding) AS dimensions",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
        "*",
    )
    replicated_shards = index.shards.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )
    cogroup_keys = ("shard", "dimensions", "block")
    hits = (
        replicated_shards.groupBy(*cogroup_keys)
        .cogroup(replicated_queries.groupBy(*cogroup_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k + 1, candidate_fn),
            "query_id BIGINT, node BIGINT, score DOUBLE",
        )
    )
    top_nodes = _top_k_per_key(hits, "query_id", "score DESC, node", k + 1).drop("rank")
    top_members = _top_k_per_key(index.members, "node", "vec_id", k + 1).drop("rank")
    matches = join_dimension(top_nodes, top_members, "node", "inner").filter(
        "vec_id != query_id"
    )
    return _top_k_per_key(matches, "query_id", "score DESC, vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_shard(
    shards: pa.Table, block: pa.Table, k: int, candidate_fn: _CandidateFn
) -> pa.Table:
    """Compute exact scores for each query's candidates in one shard and return the top ``k``."""
    if not len(shards) or not len(block):
        return _HIT_SCHEMA.empty_table()
    shard = shards.to_struct_array()[0]
    nodes = shard["nodes"].values.to_numpy()
    vectors = shard["vectors"].values.to_numpy().reshape(len(nodes), -1)
    results = []
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(batch["embedding"])
        candidates = candidate_fn(shard, vectors, query_vectors)
        scores = np.zeros(candidates.shape)
        for component, weights in zip(vectors.T, query_vectors.T):
            scores += component[candidates] * weights[:, None]
        top_k = np.lexsort((nodes[candidates], -scores, candidates < 0), axis=1)[:, :k]
        candidates = np.take_along_axis(candidates, top_k, axis=1)
        scores = np.take_along_axis(scores, top_k, axis=1)
        is_valid = candidates >= 0
        query_ids = np.repeat(batch["vec_id"].to_numpy(), is_valid.sum(axis=1))
        results.append(
            pa.table(
                [query_ids, nodes[candidates[is_valid]], scores[is_valid]],
                schema=_HIT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
    )
    is_finite = "forall(embedding, x -> (abs(x) < double('infinity')) IS TRUE)"
    valid_vectors = typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return first_per_key(valid_vectors, ["vec_id"], ["embedding DESC"])


def _top_k_per_key(df: DataFrame, key: str, order_by: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return embeddings.combine_chunks().flatten().to_numpy().reshape(len(embeddings), -1)
