"""Demand per product, sales per store and channel, and spend per customer.

All three views join order headers to order lines on ``order_id``, so an order with multiple header events
counts its lines once per event. Join fan-out is bounded by a multiple of the input size: if any order has
many header events, headers are pre-aggregated by customer and lines by product, and the original row counts
are used as weights. Cancelled orders are included and currencies are not converted.

The ``*_volumes`` functions omit the metrics that relate customers to products. They pre-aggregate one side
of the join to a single row per order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from supplyweave.functions.sql import band, round_for_comparison
from supplyweave.operators.gold.crowds import SkewedKeys
from supplyweave.operators.relational import join_dimension, aggregate_by

PRODUCT_ATTRIBUTES = (
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "brand",
    "supplier_id",
)


@dataclass(frozen=True)
class DemandPolicy:
    """The (high, medium) band thresholds for product units, store revenue and customer spend.

    ``pairs_per_row`` does not affect results; it controls which order ids ``SkewedKeys`` treats as skewed.
    """

    product_units: tuple[int, int] = (1_000, 100)
    store_revenue: tuple[float, float] = (500_000, 100_000)
    customer_spend: tuple[float, float] = (10_000, 1_000)
    pairs_per_row: int = 8


def product_demand_summary(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    policy: DemandPolicy = DemandPolicy(),
) -> DataFrame:
    """Aggregate demand metrics for each product with sales. An order line without a header is counted once."""
    skewed_keys = SkewedKeys(orders, order_items, policy.pairs_per_row)
    lines = skewed_keys.collapse(
        order_items,
        ["order_id", "product_id"],
        units=("sum", "quantity"),
        revenue=("sum", "line_total"),
        price_sum=("sum", "unit_price"),
        price_count=("count", "unit_price"),
        discount_sum=("sum", "discount_pct"),
        discount_count=("count", "discount_pct"),
    )
    headers = skewed_keys.collapse(
        skewed_keys.blank(orders, "customer_id", "store_id"),
        ["order_id", "customer_id", "store_id"],
        announcements=("count", "1"),
        latest=("max", "event_timestamp"),
    )
    demand = aggregate_by(
        join_dimension(lines, headers, "order_id").selectExpr(
            "*", "coalesce(announcements, 1) AS weight"
        ),
        ["product_id"],
        "count(DISTINCT order_id) AS order_count",
        "count(DISTINCT customer_id) AS customer_count",
        "count(DISTINCT store_id) AS store_count",
        "sum(weight * units) AS total_quantity_sold",
        "sum(weight * revenue) AS total_revenue",
        "try_divide(sum(weight * price_sum), sum(weight * price_count)) AS avg_sold_unit_price",
        "try_divide(sum(weight * discount_sum), sum(weight * discount_count)) AS avg_discount_pct",
        "max(latest) AS latest_order_timestamp",
    )
    demand = skewed_keys.recount(
        demand,
        ["product_id"],
        order_items,
        orders,
        customer_count="customer_id",
        store_count="store_id",
    )
    product_dim = products.selectExpr(*PRODUCT_ATTRIBUTES, "active_flag")
    return join_dimension(demand, product_dim, "product_id").selectExpr(
        *product_dim.columns, *demand.columns[1:], _demand_band(policy)
    )


def product_volumes(
    order_items: DataFrame, orders: DataFrame, policy: DemandPolicy = DemandPolicy()
) -> DataFrame:
    """The rows of ``product_demand_summary`` with only their units, revenue and band."""
    duplicate_orders = aggregate_by(
        orders, ["order_id"], "count(*) AS announcements"
    ).filter("announcements > 1")
    return aggregate_by(
        join_dimension(order_items, duplicate_orders, "order_id"),
        ["product_id"],
        "sum(coalesce(announcements, 1) * quantity) AS total_quantity_sold",
        "sum(coalesce(announcements, 1) * line_total) AS total_revenue",
    ).selectExpr("*", _demand_band(policy))


def product_sales(order_items: DataFrame) -> DataFrame:
    """Aggregate sales per product, counting each order line exactly once, with or without a header."""
    return aggregate_by(
        order_items,
        ["product_id"],
        "sum(quantity) AS total_units_sold",
        "sum(line_total) AS total_revenue",
        "count(*) AS order_line_count",
        "max(event_timestamp) AS latest_order_event_timestamp",
    )


def store_sales_summary(
    orders: DataFrame,
    order_items: DataFrame,
    stores: DataFrame,
    policy: DemandPolicy = DemandPolicy(),
) -> DataFrame:
    """Aggregate sales by store and order channel. A null channel forms its own group."""
    sales = _sales_by(["store_id", "order_channel"], orders, order_items, policy)
    store_columns = (
        "store_name",
        "country",
        "city",
        "region",
        "store_type",
        "store_size_band",
        "warehouse_id",
    )
    return join_dimension(sales, stores, "store_id").selectExpr(
        "store_id",
        "order_channel",
        *store_columns,
        "order_count",
        "customer_count",
        "distinct_product_count",
        "units AS total_items_sold",
        "revenue AS total_revenue",
        "avg_order_value",
        "latest_order_timestamp",
        band(
            "store_performance_band",
            round_for_comparison("revenue", decimals=6),
            *policy.store_revenue,
        ),
    )


def store_volumes(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the rows of ``store_sales_summary`` with only order count, units and revenue."""
    volumes = _volumes_by(["store_id", "order_channel"], orders, order_items)
    return volumes.withColumnsRenamed(
        {"units": "total_items_sold", "revenue": "total_revenue"}
    )


def store_totals(store_sales: DataFrame) -> DataFrame:
    """Roll up each store's sales across all channels."""
    return aggregate_by(
        store_sales,
        ["store_id"],
        "sum(total_revenue) AS store_total_revenue",
        "sum(total_items_sold) AS store_total_items_sold",
        "sum(order_count) AS store_order_count",
    )


def customer_order_summary(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    policy: DemandPolicy = DemandPolicy(),
) -> DataFrame:
    """Aggregate orders and spend for each customer with at least one order."""
    sales = _sales_by(["customer_id"], orders, order_items, policy)
    customer_columns = (
        "customer_name",
        "country",
        "city",
        "customer_segment",
        "loyalty_tier",
        "loyalty_rank",
    )
    return join_dimension(sales, customers, "customer_id").selectExpr(
        "customer_id",
        *customer_columns,
        "order_count",
        "distinct_product_count",
        "units AS total_items_purchased",
        "revenue AS total_spend",
        "avg_order_value",
        "latest_order_timestamp",
        _value_band(policy),
    )


def customer_volumes(
    orders: DataFrame, order_items: DataFrame, policy: DemandPolicy = DemandPolicy()
) -> DataFrame:
    """Return the rows of ``customer_order_summary`` with only order count, spend and value band."""
    volumes = _volumes_by(["customer_id"], orders, order_items)
    return volumes.selectExpr(
        "customer_id", "order_count", "revenue AS total_spend", _value_band(policy)
    )


def _sales_by(
    keys: Sequence[str], orders: DataFrame, order_items: DataFrame, policy: DemandPolicy
) -> DataFrame:
    """Aggregate sales by header columns. ``avg_order_value`` weights each order by its line count (1 if none)."""
    skewed_keys = SkewedKeys(orders, order_items, policy.pairs_per_row)
    headers = skewed_keys.collapse(
        orders,
        list(dict.fromkeys(["order_id", "customer_id", *keys])),
        announcements=("count", "1"),
        announced_value=("sum", "order_total"),
        latest=("max", "event_timestamp"),
    )
    # Always pre-aggregate the lines, because Spark cannot split a skewed key on the right side of a left join.
    lines = aggregate_by(
        skewed_keys.blank(order_items, "product_id"),
        ["order_id", "product_id"],
        "count(*) AS line_count",
        "sum(quantity) AS line_units",
        "sum(line_total) AS line_revenue",
    )
    sales = aggregate_by(
        join_dimension(headers, lines, "order_id").selectExpr(
            "*", "coalesce(line_count, 1) AS weight"
        ),
        keys,
        "count(DISTINCT order_id) AS order_count",
        "count(DISTINCT customer_id) AS customer_count",
        "count(DISTINCT product_id) AS distinct_product_count",
        "sum(announcements * line_units) AS units",
        "sum(announcements * line_revenue) AS revenue",
        "sum(weight * announced_value) / sum(weight * announcements) AS avg_order_value",
        "max(latest) AS latest_order_timestamp",
    )
    return skewed_keys.recount(
        sales, keys, orders, order_items, distinct_product_count="product_id"
    )


def _volumes_by(
    keys: Sequence[str], orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    headers = aggregate_by(orders, ["order_id", *keys], "count(*) AS announcements")
    baskets = aggregate_by(
        order_items,
        ["order_id"],
        "sum(quantity) AS basket_units",
        "sum(line_total) AS basket_value",
    )
    return aggregate_by(
        join_dimension(headers, baskets, "order_id"),
        keys,
        "count(*) AS order_count",
        "sum(announcements * basket_units) AS units",
        "sum(announcements * basket_value) AS revenue",
    )


def _demand_band(policy: DemandPolicy) -> str:
    return band("demand_band", "total_quantity_sold", *policy.product_units)


def _value_band(policy: DemandPolicy) -> str:
    labels = ("high_value", "medium_value", "low_value")
    return band(
        "customer_value_band",
        round_for_comparison("revenue", decimals=6),
        *policy.customer_spend,
        labels,
    )
