"""Validate that a loaded graph is complete and can answer the risk queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from supplyweave.functions.sql import case_when, is_in
from supplyweave.operators.graph.model import EDGES, ELEMENTS, NODES
from supplyweave.operators.relational import create_literal_df, aggregate_by, union_all

READINESS_QUESTIONS = (
    "risk_supplier_impact",
    "risk_urgent_replenishment",
    "risk_delayed_shipments",
    "risk_end_to_end",
)

_OPTIONAL_EDGES = ("FROM_SUPPLIER", "FROM_WAREHOUSE", "TO_STORE", "TO_WAREHOUSE")

# Maps each check name to (node label, required edge type).
ORPHAN_CHECKS = {
    "products_without_supplier": ("Product", "SUPPLIES"),
    "stores_without_warehouse": ("Store", "SERVES"),
    "shipments_without_product": ("Shipment", "MOVES"),
    "signals_without_entity": ("RiskSignal", "HAS_HEALTH_STATUS"),
}


def find_orphan_nodes(graph: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the IDs of nodes missing a required edge, one DataFrame per check whose label is in ``graph``."""
    orphan_dfs = []
    for check_name, (label, edge_type) in ORPHAN_CHECKS.items():
        if label in graph:
            (id_column,) = ELEMENTS[label].key
            orphan_df = graph[label]
            if edge_type in graph:
                orphan_df = orphan_df.join(graph[edge_type], id_column, "left_anti")
            orphan_dfs.append(
                orphan_df.selectExpr(
                    f"'{check_name}' AS check_name", f"{id_column} AS node_id"
                )
            )
    return orphan_dfs


def check_graph(spark: SparkSession, graph: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with its count and status (PASS, WARN, FAIL or INFO).

    ``graph`` holds the stored nodes and edges plus the readiness query results. Missing entries are treated as empty.
    """
    element_names = [element.name for element in NODES + EDGES]
    check_names = [
        *element_names,
        "duplicate_node_ids",
        *ORPHAN_CHECKS,
        *READINESS_QUESTIONS,
    ]
    count_dfs = [
        create_literal_df(
            spark,
            "check_name STRING, found BIGINT",
            [(name, 0) for name in check_names],
        )
    ]
    available_names = (name for name in check_names if name in graph)
    count_dfs += [
        graph[name].selectExpr(f"'{name}' AS check_name", "count(*) AS found")
        for name in available_names
    ]
    count_dfs += [
        orphan_df.selectExpr("check_name", "1L AS found")
        for orphan_df in find_orphan_nodes(graph)
    ]
    for node in NODES:
        if node.name in graph:
            duplicates_df = aggregate_by(
                graph[node.name], node.key, "count(*) AS stored"
            ).filter("stored > 1")
            count_dfs.append(
                duplicates_df.selectExpr(
                    "'duplicate_node_ids' AS check_name", "1L AS found"
                )
            )
    total_exprs = (
        f"sum(IF(check_name = '{name}', found, 0)) AS {name}" for name in check_names
    )
    totals_df = union_all(count_dfs).selectExpr(*total_exprs)
    readiness_expr = " + ".join(
        f"bigint({question} > 0)" for question in READINESS_QUESTIONS
    )
    results_df = totals_df.selectExpr("*", f"{readiness_expr} AS readiness").unpivot(
        [], None, "check_name", "found_count"
    )
    return results_df.selectExpr(
        "*",
        case_when(
            "status",
            (is_in("check_name", [*ORPHAN_CHECKS, *READINESS_QUESTIONS]), "INFO"),
            (
                "IF(check_name = 'duplicate_node_ids', found_count = 0, found_count > 0)",
                "PASS",
            ),
            (is_in("check_name", _OPTIONAL_EDGES), "WARN"),
            otherwise="FAIL",
        ),
    )
