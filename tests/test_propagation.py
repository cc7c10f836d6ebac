"""Tests comparing the iterative graph jobs and risk explanations with brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from supplyweave.operators.graph import propagation
from supplyweave.operators.relational import create_literal_df
from supplyweave.queries import risk
from tests.support.results import (
    assert_rows_equal,
    run_plain_sql,
    collect_records,
    rows,
)

LINK_SCHEMA = "node_type STRING, node_id STRING, other_type STRING, other_id STRING"
SIGNAL_SCHEMA = "entity_type STRING, entity_id STRING, health_score INT"


def read_links(data_dir, with_shipments):
    links = []
    for edge in run_plain_sql("graph_edges_supplies", data_dir):
        links.append(("supplier", edge["supplier_id"], "product", edge["product_id"]))
    for edge in run_plain_sql("graph_edges_serves", data_dir):
        links.append(("warehouse", edge["warehouse_id"], "store", edge["store_id"]))
    for edge in run_plain_sql("graph_edges_stocks", data_dir):
        links.append(
            (edge["location_type"], edge["location_id"], "product", edge["product_id"])
        )
    for edge in (
        run_plain_sql("graph_edges_shipments", data_dir) if with_shipments else ()
    ):
        target_type = edge["edge_type"].lower().partition("_")[2] or "product"
        links.append(("shipment", edge["shipment_id"], target_type, edge["target_id"]))
    return links


def build_adjacency_list(links):
    neighbours = defaultdict(set)
    for link in links:
        neighbours[link[:2]].add(link[2:])
        neighbours[link[2:]].add(link[:2])
    return neighbours


def find_nearest_origins(origins, links):
    """Run a breadth-first search from each origin and return the minimum (distance, origin) per reachable node."""
    neighbours = build_adjacency_list(links)
    nearest_by_node = {}
    for origin in origins:
        distances = {("supplier", origin): 0}
        queue = [("supplier", origin)]
        for node in queue:
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (np.inf,)), (distances[node], origin)
            )
            for neighbour in neighbours[node] - distances.keys():
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return sorted((*node, *nearest) for node, nearest in nearest_by_node.items())


def solve_exposures(signals, links, damping=0.5):
    """Compute reference exposure scores by solving the linear system directly."""
    neighbours = build_adjacency_list(links)
    node_index = {signal[:2]: index for index, signal in enumerate(signals)}
    own_risk = np.array([(100 - score) / 100 for _, _, score in signals])
    transition_matrix = np.zeros((len(own_risk), len(own_risk)))
    for node, row in node_index.items():
        adjacent_nodes = neighbours[node] or {node}
        transition_matrix[
            row, [node_index[neighbour] for neighbour in adjacent_nodes]
        ] = 1 / len(adjacent_nodes)
    exposure = np.linalg.solve(
        np.eye(len(own_risk)) - damping * transition_matrix, (1 - damping) * own_risk
    )
    columns = ("entity_type", "entity_id", "neighbour_count", "own_risk", "exposure")
    return [
        dict(zip(columns, (*node, len(neighbours[node]), own_risk[row], exposure[row])))
        for node, row in node_index.items()
    ]


def test_bfs_has_no_depth_limit_and_breaks_ties_by_lowest_origin_id(spark):
    chain = [("product" if index % 2 else "store", str(index)) for index in range(1, 9)]
    links = [(*source, *target) for source, target in pairwise(chain)]
    links += [
        ("supplier", "b", "product", "1"),
        ("supplier", "a", "product", "3"),
        ("store", "1", "product", "x"),
    ]
    risk_bands = [
        ("a", "high"),
        ("b", "high"),
        ("alone", "high"),
        ("safe", "low"),
        ("unrated", None),
    ]
    suppliers_df = create_literal_df(
        spark, "supplier_id STRING, risk_band STRING", risk_bands
    )
    actual = rows(
        propagation.hops_from_risky_suppliers(
            suppliers_df, create_literal_df(spark, LINK_SCHEMA, links)
        )
    )
    assert actual == find_nearest_origins(["a", "b", "alone"], links)
    assert {
        ("store", "2", 2, "a"),
        ("store", "8", 6, "a"),
        ("supplier", "alone", 0, "alone"),
    } <= set(actual)


def test_distances_match_reference_on_generated_graph(spark, generated_dir):
    suppliers = run_plain_sql("graph_nodes_supplier", generated_dir)
    origins = [
        supplier["supplier_id"]
        for supplier in suppliers
        if supplier["risk_band"] == "high"
    ]
    expected = find_nearest_origins(
        origins, read_links(generated_dir, with_shipments=True)
    )
    assert len(expected) > 1000
    assert rows(risk.risk_propagation_paths(spark, generated_dir)) == expected


def test_exposure_without_broadcast_handles_odd_cycle_pair_and_isolated_node(
    spark, monkeypatch
):
    monkeypatch.setattr(propagation, "MAX_BROADCAST_ENTITIES", 0)
    signals = [
        ("store", "1", 40),
        ("warehouse", "1", 90),
        ("product", "1", 70),
        ("product", "2", 50),
    ]
    signals += [("supplier", "1", 35), ("supplier", "2", 65)]
    links = [
        ("store", "1", "product", "1"),
        ("warehouse", "1", "product", "1"),
        ("warehouse", "1", "store", "1"),
    ]
    links += [("supplier", "1", "product", "2")]
    result_df = propagation.exposure_scores(
        create_literal_df(spark, SIGNAL_SCHEMA, signals),
        create_literal_df(spark, LINK_SCHEMA, links),
        0.3,
    )
    assert_rows_equal(collect_records(result_df), solve_exposures(signals, links, 0.3))


def test_exposure_matches_reference_on_generated_graph(spark, generated_dir):
    health_rows = run_plain_sql("entity_health", generated_dir)
    signals = [
        (entity["entity_type"], entity["entity_id"], entity["health_score"])
        for entity in health_rows
    ]
    expected = solve_exposures(signals, read_links(generated_dir, with_shipments=False))
    assert_rows_equal(
        collect_records(risk.risk_exposure_scores(spark, generated_dir)), expected
    )


@pytest.mark.parametrize("data", ["generated_dir", "messy_dir"])
def test_each_at_risk_entity_has_explanation_consistent_with_graph(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    explanations = {
        (row["entity_type"], row["entity_id"]): row
        for row in collect_records(risk.risk_explanation_texts(spark, data_dir))
    }
    health_rows = run_plain_sql("entity_health", data_dir)
    assert explanations.keys() == {
        (row["entity_type"], row["entity_id"])
        for row in health_rows
        if row["risk_band"] != "low"
    }

    critical_counts = Counter()
    for edge in run_plain_sql("graph_edges_stocks", data_dir):
        if edge["inventory_status"] == "critical":
            critical_counts.update(
                [
                    ("product", edge["product_id"]),
                    (edge["location_type"], edge["location_id"]),
                ]
            )
    neighbours = build_adjacency_list(read_links(data_dir, with_shipments=True))
    for entity, row in explanations.items():
        text = row["explanation"]
        assert text.startswith(
            f"{entity[0].capitalize()} {entity[1]} "
        ) and text.endswith(row["recommended_action"])
        assert "null" not in text
        for node in filter(None, row["cited_nodes"].split(",")):
            assert (
                tuple(node.split("|")) in neighbours[entity]
                and node.replace("|", " ") in text
            )
        if entity[0] != "supplier":
            count_match = re.search(r"at or below safety stock (?:at|for) (\d*)", text)
            assert (int(count_match[1] or 1) if count_match else 0) == critical_counts[
                entity
            ]
