"""Risk queries over the supply graph derived from the landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyweave.plans.definitions import ORDER_MESSAGES
from supplyweave.plans.tables import RISK_ASSESSMENT_INPUTS, TableResolver

_STOCK_RISK_INPUTS = ("stock_levels", "inbound_delays")


def risk_supplier_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top 20 products exposed to high-risk suppliers, ranked by revenue."""
    return TableResolver.landed(spark, landing_dir)["risk_supplier_impact"]


def high_demand_high_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return high-demand products that depend on a high-risk supplier."""
    return TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES)[
        "high_demand_high_risk"
    ]


def risk_urgent_replenishment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return store-product pairs that need urgent replenishment, with the responsible warehouse."""
    return TableResolver.landed(spark, landing_dir).sharing(*_STOCK_RISK_INPUTS)[
        "risk_urgent_replenishment"
    ]


def top_urgent_replenishments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the 20 urgent replenishments with the highest reorder points."""
    return TableResolver.landed(spark, landing_dir).sharing(*_STOCK_RISK_INPUTS)[
        "top_urgent_replenishments"
    ]


def warehouses_most_at_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank warehouses by the number of high-risk stores they serve."""
    return TableResolver.landed(spark, landing_dir).sharing(*_STOCK_RISK_INPUTS)[
        "warehouses_most_at_risk"
    ]


def risk_delayed_shipments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the 20 most delayed shipments, with their product and destination."""
    return TableResolver.landed(spark, landing_dir)["risk_delayed_shipments"]


def delayed_shipments_to_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the 20 longest high-impact delays among shipments to stores."""
    return TableResolver.landed(spark, landing_dir)["delayed_shipments_to_stores"]


def delays_on_high_demand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return delayed shipments of high-demand products."""
    return TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES)[
        "delays_on_high_demand"
    ]


def stockout_and_delay_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return products with both a high stockout risk and a delayed shipment."""
    return TableResolver.landed(spark, landing_dir)["stockout_and_delay_products"]


def supplier_delay_to_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trace late supplier deliveries through warehouses to the affected stores."""
    return TableResolver.landed(spark, landing_dir).sharing("stock_levels")[
        "supplier_delay_to_stores"
    ]


def risk_end_to_end(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all at-risk supplier-product-store-warehouse paths, with their associated shipments."""
    master_tables = (
        "silver_suppliers",
        "silver_products",
        "silver_stores",
        "silver_warehouses",
    )
    shared = (
        *master_tables,
        ORDER_MESSAGES,
        "stock_levels",
        "shipment_ratings",
        "STOCKS",
    )
    return TableResolver.landed(spark, landing_dir).sharing(*shared)["risk_end_to_end"]


def product_risk_context(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Collect all graph facts for each product as grounding context for questions about its risk."""
    return TableResolver.landed(spark, landing_dir).sharing(
        "stock_levels", "shipment_ratings"
    )["product_risk_context"]


def risk_explanation_texts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Generate a short explanation for each at-risk entity, with graph evidence and a recommended action."""
    shared = (*RISK_ASSESSMENT_INPUTS, "entity_verdicts", "SUPPLIES", "STOCKS")
    return TableResolver.landed(spark, landing_dir).sharing(*shared)[
        "risk_explanation_texts"
    ]


def risk_propagation_paths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the nearest high-risk supplier and the hop count from it for each reachable node."""
    return TableResolver.landed(spark, landing_dir).sharing("stock_levels", "Shipment")[
        "risk_propagation_paths"
    ]


def risk_exposure_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each entity's risk exposure, including risk propagated from its neighbours and their neighbours."""
    return TableResolver.landed(spark, landing_dir).sharing(*RISK_ASSESSMENT_INPUTS)[
        "risk_exposure_scores"
    ]
