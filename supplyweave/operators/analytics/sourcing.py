"""Supplier dependency metrics: outage impact and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.relational import join_dimension, aggregate_by


def outage_impact(
    suppliers: DataFrame, supplies: DataFrame, stocks: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Summarise the products, warehouses, stores, customers and revenue affected by an outage of each supplier."""
    product_suppliers = supplies.selectExpr("product_id", "supplier_id")
    locations = aggregate_by(
        join_dimension(stocks, product_suppliers, "product_id", "inner"),
        ["supplier_id", "location_type", "location_id"],
        "bool_or(inventory_status = 'critical') AS is_critical",
    )
    customer_spend = aggregate_by(
        join_dimension(order_items, product_suppliers, "product_id", "inner"),
        ["supplier_id", "customer_id"],
        "sum(line_total) AS spend",
    )
    supplier_metrics = (
        aggregate_by(product_suppliers, ["supplier_id"], "count(*) AS product_count"),
        aggregate_by(
            locations,
            ["supplier_id"],
            "count_if(location_type = 'warehouse') AS warehouse_count",
            "count_if(location_type = 'store') AS store_count",
            "count_if(location_type = 'store' AND is_critical) AS critical_store_count",
        ),
        aggregate_by(
            customer_spend,
            ["supplier_id"],
            "count(customer_id) AS customer_count",
            "sum(spend) AS revenue_at_risk",
        ),
    )
    impact = suppliers.selectExpr("supplier_id", "risk_band")
    for metrics in supplier_metrics:
        impact = impact.join(metrics, "supplier_id", "left")
    return impact.fillna(0)


def concentration(dependencies: DataFrame) -> DataFrame:
    """Compute each sub-category's top supplier revenue share, Herfindahl-Hirschman index and high-risk share."""
    category_keys = ["category", "sub_category"]
    supplier_revenue = aggregate_by(
        dependencies.filter("total_revenue > 0"),
        [*category_keys, "supplier_id"],
        "sum(total_revenue) AS revenue",
        "sum(IF(risk_band = 'high', total_revenue, 0)) AS risky_revenue",
    )
    category_totals = aggregate_by(
        supplier_revenue,
        category_keys,
        "sum(revenue) AS total_revenue",
        "count(supplier_id) AS supplier_count",
        "min(struct(-round(revenue, 2), supplier_id, revenue)) AS leader",
        "sum(revenue * revenue) AS squares",
        "sum(risky_revenue) AS risky_revenue",
    )
    return category_totals.selectExpr(
        *category_keys,
        "total_revenue",
        "supplier_count",
        "leader.supplier_id AS top_supplier_id",
        "leader.revenue / total_revenue AS top_supplier_share",
        "squares / (total_revenue * total_revenue) AS concentration_index",
        "risky_revenue / total_revenue AS high_risk_share",
    )
