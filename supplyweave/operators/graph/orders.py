"""Build the demand subgraph, which connects customers to the graph through orders and shared demand profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.graph.edges import filter_by_nodes
from supplyweave.operators.relational import first_per_key, aggregate_by


def order_nodes(orders: DataFrame) -> DataFrame:
    """Build one node per order from its latest event, without merging values across events."""
    latest = first_per_key(
        orders, ["order_id"], ["event_timestamp DESC NULLS LAST", "event_id DESC"]
    )
    return latest.selectExpr(
        "order_id",
        "store_id",
        "order_channel",
        "order_status",
        "currency",
        "order_total",
        "event_timestamp",
    )


def placed_edges(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build customer-to-order edges with the event count and earliest event timestamp for each pair."""
    edges = aggregate_by(
        orders,
        ["customer_id", "order_id"],
        "count(*) AS announcement_count",
        "min(event_timestamp) AS placed_at",
    )
    return filter_by_nodes(edges, customers, "customer_id")


def contains_edges(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build order-to-product edges from line items, using the latest event for each order and product."""
    event_totals = aggregate_by(
        order_items,
        ["order_id", "product_id", "event_id"],
        "max(event_timestamp) AS announced_at",
        "sum(quantity) AS quantity",
        "sum(line_total) AS amount",
    )
    latest = first_per_key(
        event_totals,
        ["order_id", "product_id"],
        ["announced_at DESC NULLS LAST", "event_id DESC"],
    )
    valid_edges = filter_by_nodes(
        filter_by_nodes(latest, orders, "order_id"), products, "product_id"
    )
    return valid_edges.selectExpr("order_id", "product_id", "quantity", "amount")


def customer_profiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the value band and most used channel for each customer node that has orders.

    Ties are broken by channel name in ascending order, with nulls last.
    """
    channel_counts = aggregate_by(
        orders, ["customer_id", "order_channel"], "count(*) AS channel_order_events"
    )
    main_channels = first_per_key(
        channel_counts,
        ["customer_id"],
        ["channel_order_events DESC", "order_channel NULLS LAST"],
    )
    return main_channels.join(
        customers.selectExpr("customer_id", "customer_value_band"), "customer_id"
    ).selectExpr(
        "*", "concat_ws('|', customer_value_band, order_channel) AS demand_profile_id"
    )


def demand_profile_nodes(profiles: DataFrame) -> DataFrame:
    """Build one node per combination of value band and main channel in ``customer_profiles``."""
    group_keys = [
        "demand_profile_id",
        "customer_value_band",
        "order_channel AS main_channel",
    ]
    return aggregate_by(profiles, group_keys, "count(*) AS customer_count")


def demand_profile_edges(profiles: DataFrame) -> DataFrame:
    """Build one edge from each customer to its demand profile."""
    return profiles.selectExpr(
        "customer_id", "demand_profile_id", "channel_order_events"
    )
