"""Distributed connected components for graphs whose edges may not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplyweave.llm.corpus import materialize
from supplyweave.operators.relational import join_dimension, aggregate_by

EDGE_SCHEMA = "node BIGINT, root BIGINT"
_BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``. Roots get no row of their own.

    ``edges_df`` has the same two columns, with ``root < node``. Large-star and small-star steps alternate (Kiveris et
    al., 2014), which never adds edges and needs only a minimum per node, so no task loads a whole neighbourhood.
    Between steps, each task contracts the edges in its partition, so most components converge early.
    """
    while True:
        edges_df = materialize(
            edges_df.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df.distinct()
        edges_df = _small_star(_large_star(edges_df))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce node pairs to a minimal ``EDGE_SCHEMA`` table linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_root_mask = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        yield from build_star_edges(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as its own root."""
    node_roots_df = edges_df.selectExpr("explode(array(node, root)) AS node", "root")
    return (
        aggregate_by(node_roots_df, ["node"], "min(root) != max(root) AS torn")
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour, if it is smaller."""
    min_roots_df = aggregate_by(
        edges_df, ["node"], "min(root) AS lowest"
    ).withColumnRenamed("node", "root")
    return join_dimension(edges_df, min_roots_df, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its roots to the smallest of those roots."""
    with_min_root_df = join_dimension(
        edges_df, aggregate_by(edges_df, ["node"], "min(root) AS lowest"), "node"
    )
    return with_min_root_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
