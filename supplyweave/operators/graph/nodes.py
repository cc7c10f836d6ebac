"""Build supply graph nodes from master records and enrich them with properties from the gold views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.functions.sql import decision_table
from supplyweave.operators.gold.demand import PRODUCT_ATTRIBUTES, store_totals
from supplyweave.operators.gold.shipments import SHIPMENT_FACTS
from supplyweave.operators.relational import first_per_key, aggregate_by

RISK_TYPE = "entity_health_risk"


def directory(records: DataFrame, entity: str) -> DataFrame:
    """Select the id and name, plus the category for products, from master records or their nodes."""
    return records.selectExpr(
        f"{entity}_id", f"{entity}_name", *(["category"] if entity == "product" else [])
    )


def supplier_nodes(suppliers: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Build supplier nodes with their computed risk, which is null for suppliers without scorecards."""
    risk = risk_scores.selectExpr(
        "supplier_id",
        "risk_band",
        "computed_supplier_risk_score",
        "primary_risk_reason",
    )
    return suppliers.selectExpr(
        "supplier_id",
        "supplier_name",
        "country",
        "region",
        "supplier_type",
        "preferred_supplier_flag",
    ).join(risk, "supplier_id", "left")


def product_nodes(
    products: DataFrame, demand: DataFrame, stockout_risks: DataFrame
) -> DataFrame:
    """Build product nodes with demand and stockout metrics. ``sample_*`` columns reflect the worst stock position."""
    stockout_stats = aggregate_by(
        stockout_risks,
        ["product_id"],
        "count(DISTINCT location_id) AS stockout_location_count",
        "count_if(stockout_risk_band = 'high') AS high_stockout_location_count",
        *decision_table(
            (
                "highest_stockout_risk_band",
                "sample_inventory_status",
                "sample_stockout_action",
            ),
            (
                "bool_or(stockout_risk_band = 'high')",
                "high",
                "critical",
                "urgent_replenishment",
            ),
            (
                "bool_or(stockout_risk_band = 'medium')",
                "medium",
                "reorder",
                "plan_replenishment",
            ),
            otherwise=("low", "healthy", "monitor"),
        ),
    )
    sales = demand.selectExpr(
        "product_id", "demand_band", "total_quantity_sold", "total_revenue"
    )
    attributes = products.selectExpr(
        *PRODUCT_ATTRIBUTES,
        "unit_price",
        "unit_cost",
        "gross_margin",
        "gross_margin_pct",
        "active_flag",
    )
    return attributes.join(sales, "product_id", "left").join(
        stockout_stats, "product_id", "left"
    )


def store_nodes(
    stores: DataFrame, store_sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build store nodes with sales totals and distinct customer counts across all channels."""
    customer_counts = aggregate_by(
        orders, ["store_id"], "count(DISTINCT customer_id) AS customer_count"
    )
    enriched = stores.join(store_totals(store_sales), "store_id", "left").join(
        customer_counts, "store_id", "left"
    )
    return enriched.selectExpr(
        "store_id",
        "store_name",
        *_alias_address_columns("store"),
        "store_type",
        "store_size_band",
        "store_total_revenue AS total_revenue",
        "store_total_items_sold AS total_quantity_sold",
        "store_order_count AS order_count",
        "customer_count",
    )


def warehouse_nodes(
    warehouses: DataFrame, stockout_risks: DataFrame, served_stores: DataFrame
) -> DataFrame:
    """Build warehouse nodes. Utilisation and store count are null for warehouses that serve no stocked store."""
    service_stats = aggregate_by(
        get_stocked_stores(stockout_risks, served_stores),
        ["warehouse_id", "warehouse_utilization_pct", "warehouse_utilization_band"],
        "count(*) AS served_store_count",
    )
    attributes = warehouses.selectExpr(
        "warehouse_id",
        "warehouse_name",
        *_alias_address_columns("warehouse"),
        "capacity_units",
    )
    return attributes.join(service_stats, "warehouse_id", "left")


def get_stocked_stores(
    stockout_risks: DataFrame, served_stores: DataFrame
) -> DataFrame:
    """Return one row per known store that has a stock position, with its serving warehouse."""
    store_ids = (
        stockout_risks.filter("location_type = 'store'")
        .selectExpr("location_id AS store_id")
        .distinct()
    )
    return store_ids.join(served_stores, "store_id").selectExpr(
        "serving_warehouse_id AS warehouse_id",
        "store_id",
        "warehouse_utilization_pct",
        "warehouse_utilization_band",
        "store_region",
    )


def customer_nodes(customers: DataFrame, order_summaries: DataFrame) -> DataFrame:
    """Build customer nodes with spend and value band, which are null for customers without orders."""
    spend = order_summaries.selectExpr(
        "customer_id", "order_count", "total_spend", "customer_value_band"
    )
    return customers.selectExpr(
        "customer_id",
        "customer_name",
        "country",
        "city",
        "customer_segment",
        "loyalty_tier",
    ).join(spend, "customer_id", "left")


def shipment_nodes(delay_impacts: DataFrame) -> DataFrame:
    """Build one node per shipment from its latest event, without merging values across events."""
    latest = first_per_key(
        delay_impacts,
        ["shipment_id"],
        ["event_timestamp DESC NULLS LAST", "event_id DESC"],
    )
    return latest.selectExpr(*SHIPMENT_FACTS)


def risk_signal_nodes(health: DataFrame) -> DataFrame:
    """Build one risk signal node per entity, including healthy entities."""
    return health.selectExpr(
        f"concat_ws('|', '{RISK_TYPE}', entity_type, entity_id) AS risk_signal_id",
        f"'{RISK_TYPE}' AS risk_type",
        "entity_type",
        "entity_id",
        "health_score",
        "risk_band",
        "main_risk_reason AS risk_reason",
    )


def _alias_address_columns(prefix: str) -> list[str]:
    return [
        f"{column} AS {prefix}_{column}" for column in ("country", "city", "region")
    ]
