"""Risk propagation over the supply graph: hop distance from high-risk suppliers and exposure through neighbours.

Both jobs are iterative and checkpoint their state to shared storage, so an executor failure only requires
recomputing the current step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count, islice

from pyspark.sql import DataFrame

from supplyweave.operators.graph.model import ELEMENTS
from supplyweave.operators.relational import join_dimension, aggregate_by, union_all
from supplyweave.session import run_concurrently
from supplyweave.sources.lakehouse import Lakehouse, materialise

_NODE_KEY = ["node_type", "node_id"]
_CONVERGENCE_CHECK_INTERVAL = 10

# Broadcast the estimates (32 bytes per entity) up to this entity count to avoid shuffling the links.
MAX_BROADCAST_ENTITIES = 2_000_000


def network_links(edge_types: Sequence[str], *edges: DataFrame) -> DataFrame:
    """Union the given edge tables into one edge list, with one row per edge holding both endpoints' type and id."""
    endpoint_dfs = (
        df.selectExpr(*chain(*ELEMENTS[name].ends))
        for name, df in zip(edge_types, edges, strict=True)
    )
    return union_all(
        df.toDF(*_NODE_KEY, "other_type", "other_id") for df in endpoint_dfs
    )


def hops_from_risky_suppliers(suppliers: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable node's nearest high-risk supplier and hop distance, breaking ties by lowest supplier id.

    Runs a multi-source breadth-first search with no depth limit. Links are undirected, so each new level
    only needs to be checked against the previous two to exclude visited nodes. A level's outgoing links
    are pruned once they have been traversed.
    """
    scratch = Lakehouse(links.sparkSession)
    origins = suppliers.filter("risk_band = 'high'").selectExpr(
        "'supplier' AS node_type",
        "supplier_id AS node_id",
        "supplier_id AS origin_supplier_id",
    )
    bidirectional_links = links.selectExpr(
        "inline(array(struct(node_type, node_id, other_type, other_id), "
        "struct(other_type AS node_type, other_id AS node_id, node_type AS other_type, node_id AS other_id)))"
    )
    frontier, remaining_links = run_concurrently(
        scratch.spark,
        lambda: scratch.create("reached/hops=0", origins),
        lambda: scratch.create("links", bidirectional_links),
    )
    recently_visited = frontier
    for hops in count(1):
        candidates = aggregate_by(
            join_dimension(remaining_links, frontier, _NODE_KEY, "inner"),
            ["other_type AS node_type", "other_id AS node_id"],
            "min(origin_supplier_id) AS origin_supplier_id",
        )
        next_frontier, remaining_links = run_concurrently(
            scratch.spark,
            partial(
                scratch.create,
                f"reached/hops={hops}",
                candidates.join(recently_visited, _NODE_KEY, "left_anti"),
            ),
            partial(
                scratch.create,
                f"links_left/{hops}",
                join_dimension(remaining_links, frontier, _NODE_KEY, "left_anti"),
            ),
        )
        if next_frontier.isEmpty():
            break
        frontier, recently_visited = next_frontier, next_frontier.union(frontier)
    return scratch.read("reached", origins.schema).selectExpr(
        *_NODE_KEY, "hops", "origin_supplier_id"
    )


def exposure_scores(
    signals: DataFrame,
    links: DataFrame,
    neighbour_share: float = 0.5,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute each entity's exposure as a weighted average of its own risk and its neighbours' mean exposure.

    The equations are solved by fixed-point iteration. Each averaging step is a contraction with factor
    ``neighbour_share``, so the latest residual bounds the remaining error, and the loop runs until that
    bound is within ``tolerance``. Chebyshev acceleration roughly halves the number of iterations.
    """
    if not 0 < neighbour_share < 1:
        raise ValueError("neighbour_share must lie between 0 and 1")
    own_risk_expr = "(100 - health_score) / 100 AS own_risk"
    entities = materialise(
        signals.selectExpr(
            "monotonically_increasing_id() AS node",
            "entity_type",
            "entity_id",
            own_risk_expr,
        )
    )
    adjacency, (entity_count, min_risk, max_risk) = run_concurrently(
        links.sparkSession,
        lambda: materialise(_build_adjacency(entities, links)),
        entities.selectExpr(
            "count(*)", "coalesce(min(own_risk), 0)", "coalesce(max(own_risk), 1)"
        ).first,
    )
    state = entities.selectExpr(
        "node", "own_risk", "own_risk AS estimate", "own_risk AS last_estimate"
    )
    weights = _chebyshev_weights(neighbour_share)
    while True:
        for weight in islice(weights, _CONVERGENCE_CHECK_INTERVAL):
            state = (
                state.hint("broadcast")
                if entity_count <= MAX_BROADCAST_ENTITIES
                else state
            )
            state = _run_propagation_step(state, adjacency, neighbour_share, weight)
        state = materialise(state)
        (max_residual,) = state.selectExpr(
            "coalesce(max(abs(exposure - last_estimate)), 0)"
        ).first()
        if max_residual * neighbour_share / (1 - neighbour_share) <= tolerance:
            break
    return entities.join(state.drop("own_risk"), "node").selectExpr(
        "entity_type",
        "entity_id",
        "neighbour_count",
        "own_risk",
        f"least(greatest(exposure, {min_risk!r}D), {max_risk!r}D) AS exposure",
    )


def _build_adjacency(entities: DataFrame, links: DataFrame) -> DataFrame:
    """Build numeric (node, receiver) pairs: each link in both directions, plus self-loops to preserve node state."""
    node_ids = entities.selectExpr("entity_type", "entity_id", "node")
    indexed_links = join_dimension(
        links, node_ids.toDF(*_NODE_KEY, "one"), _NODE_KEY, "inner"
    )
    indexed_links = join_dimension(
        indexed_links,
        node_ids.toDF("other_type", "other_id", "other"),
        ["other_type", "other_id"],
        "inner",
    )
    return indexed_links.selectExpr(
        "inline(array(struct(one AS node, other AS receiver), struct(other AS node, one AS receiver)))"
    ).union(entities.selectExpr("node", "node AS receiver"))


def _run_propagation_step(
    state: DataFrame, adjacency: DataFrame, neighbour_share: float, weight: float
) -> DataFrame:
    aggregated_messages = aggregate_by(
        join_dimension(adjacency, state, "node", "inner"),
        ["receiver"],
        "count_if(node != receiver) AS neighbour_count",
        "avg(IF(node != receiver, estimate, NULL)) AS around",
        *(
            f"max(IF(node = receiver, {column}, NULL)) AS {column}"
            for column in ("own_risk", "estimate", "last_estimate")
        ),
    )
    exposure_expr = f"own_risk + {neighbour_share!r}D * coalesce(around - own_risk, 0)"
    return aggregated_messages.selectExpr(
        "receiver AS node",
        "neighbour_count",
        "own_risk",
        f"{exposure_expr} AS exposure",
        f"last_estimate + {weight!r}D * ({exposure_expr} - last_estimate) AS estimate",
        "estimate AS last_estimate",
    )


def _chebyshev_weights(contraction_factor: float) -> Iterator[float]:
    """Yield the extrapolation weights of the Chebyshev semi-iterative method (Golub and Varga, 1961)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - contraction_factor**2 * weight / 4)
        yield weight
