"""Jobs that refresh each of the ten gold views independently from landing files, plus health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyweave.plans.definitions import ORDER_MESSAGES
from supplyweave.plans.tables import RISK_ASSESSMENT_INPUTS, TableResolver
from supplyweave.plans.update import build_gold_writers
from supplyweave.sources.lakehouse import Lakehouse


def product_demand_summary(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh sales totals and customer and store counts per product."""
    return _refresh_gold_table(
        spark, landing_dir, lake_dir, "product_demand_summary", ORDER_MESSAGES
    )


def store_sales_summary(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh sales per store and channel, with a performance band."""
    return _refresh_gold_table(
        spark, landing_dir, lake_dir, "store_sales_summary", ORDER_MESSAGES
    )


def customer_order_summary(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh order and spend metrics per customer, with a value band."""
    return _refresh_gold_table(
        spark, landing_dir, lake_dir, "customer_order_summary", ORDER_MESSAGES
    )


def inventory_position(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the current stock level, value and status of each product at each store and warehouse."""
    return _refresh_gold_table(spark, landing_dir, lake_dir, "inventory_position")


def stockout_risk(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh stockout risk per inventory position, with movement history and a recommended action."""
    return _refresh_gold_table(
        spark, landing_dir, lake_dir, "stockout_risk", "silver_inventory_movements"
    )


def supplier_risk_score(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh each reporting supplier's risk score and primary risk reason from its scorecards and ratings."""
    return _refresh_gold_table(spark, landing_dir, lake_dir, "supplier_risk_score")


def supplier_product_dependency(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh product-to-supplier dependencies, with product revenue and dependency risk."""
    return _refresh_gold_table(
        spark, landing_dir, lake_dir, "supplier_product_dependency"
    )


def shipment_delay_impact(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the delay impact of each shipment event, rated by delay duration and shipment value."""
    return _refresh_gold_table(spark, landing_dir, lake_dir, "shipment_delay_impact")


def store_replenishment(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the replenishment priority and recommended warehouse action per store and product."""
    return _refresh_gold_table(
        spark,
        landing_dir,
        lake_dir,
        "store_replenishment",
        ORDER_MESSAGES,
        "silver_inventory_movements",
    )


def entity_health(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the health score, risk band and reason for each product, supplier, store and warehouse."""
    shared = (
        *RISK_ASSESSMENT_INPUTS,
        ORDER_MESSAGES,
        "silver_orders",
        "silver_order_items",
    )
    return _refresh_gold_table(spark, landing_dir, lake_dir, "entity_health", *shared)


def product_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each product's health from its stockout risks and shipment delays."""
    return TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES)[
        "product_health"
    ]


def supplier_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each supplier's health from its risk band, and include delay and revenue metrics for its products."""
    return TableResolver.landed(spark, landing_dir)["supplier_health"]


def store_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each store's health from its replenishment priorities and inbound delays."""
    return TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES)[
        "store_health"
    ]


def warehouse_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each warehouse's health from the replenishment needs of the stores it serves."""
    return TableResolver.landed(spark, landing_dir)["warehouse_health"]


def entity_health_overview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count entities by type and risk band."""
    return TableResolver.landed(spark, landing_dir).sharing(*RISK_ASSESSMENT_INPUTS)[
        "entity_health_overview"
    ]


def worst_health_entities(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the 20 entities with the worst health scores."""
    return TableResolver.landed(spark, landing_dir).sharing(*RISK_ASSESSMENT_INPUTS)[
        "worst_health_entities"
    ]


def _refresh_gold_table(
    spark: SparkSession, landing_dir: str, lake_dir: str | None, view: str, *shared: str
) -> DataFrame:
    """Overwrite a gold table and return the stored rows. ``shared`` lists the inputs that are read more than once."""
    resolver = TableResolver.landed(spark, landing_dir).sharing(*shared)
    return resolver.storing(build_gold_writers(Lakehouse(spark, lake_dir), [view]))[
        view
    ]
