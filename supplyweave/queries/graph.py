"""Build, store and export the supply graph. Each node or edge job upserts its table and returns it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplyweave.operators.graph import export, validation
from supplyweave.operators.graph.model import SHIPMENT_EDGE_SPECS
from supplyweave.operators.masters import updated_before
from supplyweave.operators.relational import union_all
from supplyweave.plans import graph, quality
from supplyweave.plans.definitions import GOLD, ORDER_MESSAGES
from supplyweave.plans.tables import RISK_ASSESSMENT_INPUTS, TableResolver
from supplyweave.plans.update import rebuild_tables
from supplyweave.session import map_concurrently, run_concurrently
from supplyweave.sources.keyed_table import VERSION_METADATA_COLUMNS
from supplyweave.sources.lakehouse import Lakehouse, materialise
from supplyweave.sources.landing import Landing

FIRST_LOAD_DAY = date(2026, 4, 1)


def graph_load(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the upstream silver and gold tables, upsert the graph, and return node and edge counts."""
    lake = Lakehouse(spark, lake_dir)
    source_tables = [
        "silver_orders",
        "silver_order_items",
        *(view for view in GOLD if view != "store_replenishment"),
    ]
    rebuild_tables(
        lake,
        Landing(spark, landing_dir),
        source_tables,
        shared=["silver_inventory_movements"],
    )
    return graph.load_graph(lake)


def graph_validation(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the graph and check that it is complete and supports the risk queries. Quality gate failures are only logged."""
    lake = Lakehouse(spark, lake_dir)
    graph_load(spark, landing_dir, lake.root)
    return quality.run_ignoring_gate_failure(graph.validate_graph, lake).selectExpr(
        "rule_name AS check_name", "found_count", "status"
    )


def graph_bulk_export(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the graph, export it as bulk import files for a graph database, and return their row counts."""
    lake = Lakehouse(spark, lake_dir)
    graph_load(spark, landing_dir, lake.root)
    return graph.export_graph(lake)


def graph_orphans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the orphan nodes counted by graph validation, to help trace missing master records."""
    resolver = TableResolver.landed(spark, landing_dir).sharing(*RISK_ASSESSMENT_INPUTS)
    element_names = [
        name for pair in validation.ORPHAN_CHECKS.values() for name in pair
    ]
    return union_all(
        validation.find_orphan_nodes(
            dict(zip(element_names, resolver.fetch(*element_names)))
        )
    )


def graph_nodes_supplier(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert Supplier nodes with their computed risk."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir), lake_dir, "Supplier"
    )


def graph_nodes_product(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert Product nodes with their demand and stockout signals."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES),
        lake_dir,
        "Product",
    )


def graph_nodes_store(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert Store nodes with sales and customer metrics aggregated across channels."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES),
        lake_dir,
        "Store",
    )


def graph_nodes_warehouse(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert Warehouse nodes with their utilisation and the number of stores served."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir), lake_dir, "Warehouse"
    )


def graph_nodes_customer(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert Customer nodes with their spend and value band."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES),
        lake_dir,
        "Customer",
    )


def graph_nodes_shipment(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert Shipment nodes with the route, delay and impact from each shipment's latest event."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir), lake_dir, "Shipment"
    )


def graph_nodes_risk_signal(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert one RiskSignal node per entity. Also writes the HAS_HEALTH_STATUS edges."""
    return _upsert_risk_signals(spark, landing_dir, lake_dir)[0]


def graph_edges_health_status(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert HAS_HEALTH_STATUS edges from each entity to its risk signal. Also writes the RiskSignal nodes."""
    return _upsert_risk_signals(spark, landing_dir, lake_dir)[1]


def graph_edges_supplies(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert SUPPLIES edges from suppliers to their products."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir), lake_dir, "SUPPLIES"
    )


def graph_edges_serves(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert SERVES edges from warehouses to the stores they replenish."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir), lake_dir, "SERVES"
    )


def graph_edges_stocks(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert STOCKS edges from stores and warehouses to the products they stock."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir), lake_dir, "STOCKS"
    )


def graph_edges_shipments(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the five edge types that link a shipment to its product, source and destination."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir).sharing("Shipment"),
        lake_dir,
        *SHIPMENT_EDGE_SPECS,
    )


def graph_nodes_order(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert Order nodes from the latest event for each order."""
    return _upsert_elements(TableResolver.landed(spark, landing_dir), lake_dir, "Order")


def graph_edges_placed(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert PLACED edges from customers to their orders."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir), lake_dir, "PLACED"
    )


def graph_edges_contains(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert CONTAINS edges from orders to their products. Supplier risk propagates to customers along these edges."""
    return _upsert_elements(
        TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES),
        lake_dir,
        "CONTAINS",
    )


def graph_edges_demand_profile(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert HAS_DEMAND_PROFILE edges grouping customers by value band and primary channel. Also writes the profile nodes."""
    element_names = ("HAS_DEMAND_PROFILE", "DemandProfile")
    resolver = TableResolver.landed(spark, landing_dir).sharing(
        ORDER_MESSAGES, "customer_profiles"
    )
    return resolver.storing(
        graph.build_element_writers(Lakehouse(spark, lake_dir), element_names)
    ).fetch(*element_names)[0]


def graph_node_upsert(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    first_load_day: date = FIRST_LOAD_DAY,
) -> DataFrame:
    """Load Customer nodes as of ``first_load_day``, upsert later changes, and report each node's first and last load."""
    landing = Landing(spark, landing_dir)
    changed_df = landing.read("customer_master").filter(
        f"NOT {updated_before(first_load_day)}"
    )
    resolvers = (
        TableResolver.landed(spark, landing_dir, as_of=first_load_day),
        TableResolver.of(
            spark, customer_master=changed_df, order_feed=landing.read("order_feed")
        ),
    )
    table = graph.get_element_table(Lakehouse(spark, lake_dir), "Customer")
    node_dfs = map_concurrently(
        spark, lambda resolver: materialise(resolver["Customer"]), resolvers
    )
    for version, customers_df in enumerate(node_dfs, start=1):
        table.upsert(customers_df, version)
    return (
        table.read()
        .selectExpr("*", "_first_version AS first_load", "_last_version AS last_load")
        .drop(*VERSION_METADATA_COLUMNS)
    )


def graph_edge_sync(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    first_load_day: date = FIRST_LOAD_DAY,
) -> DataFrame:
    """Load SUPPLIES edges as of ``first_load_day``, sync later changes incrementally, and report each edge's change type."""
    lake = Lakehouse(spark, lake_dir)
    tolerances = {"total_revenue": 0.005}

    def write_initial_snapshot() -> None:
        if not graph.get_element_table(lake, "SUPPLIES").latest_version():
            initial_df = TableResolver.landed(spark, landing_dir, as_of=first_load_day)[
                "SUPPLIES"
            ]
            graph.sync_edges(lake, "SUPPLIES", initial_df, tolerances)

    _, current_df = run_concurrently(
        spark,
        write_initial_snapshot,
        lambda: materialise(TableResolver.landed(spark, landing_dir)["SUPPLIES"]),
    )
    return graph.sync_edges(lake, "SUPPLIES", current_df, tolerances)


def graph_property_export(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    properties: Sequence[str] = export.SHIPMENT_PROPERTIES,
    alternatives: Mapping[str, str] = export.SHIPMENT_FALLBACK_COLUMNS,
) -> DataFrame:
    """Export shipment facts with a fixed list of properties, using primitive types that any graph database accepts."""
    properties_df = export.select_properties(
        TableResolver.landed(spark, landing_dir)["shipment_delay_impact"],
        properties,
        alternatives,
    )
    return Lakehouse(spark, lake_dir).replace(
        "export/shipment_properties", properties_df
    )


def _upsert_elements(
    resolver: TableResolver, lake_dir: str | None, *element_names: str
) -> DataFrame:
    return union_all(
        resolver.storing(
            graph.build_element_writers(
                Lakehouse(resolver.spark, lake_dir), element_names
            )
        ).fetch(*element_names)
    )


def _upsert_risk_signals(
    spark: SparkSession, landing_dir: str, lake_dir: str | None
) -> list[DataFrame]:
    element_names = ("RiskSignal", "HAS_HEALTH_STATUS")
    resolver = TableResolver.landed(spark, landing_dir).sharing(*RISK_ASSESSMENT_INPUTS)
    return resolver.storing(
        graph.build_element_writers(Lakehouse(spark, lake_dir), element_names)
    ).fetch(*element_names)
