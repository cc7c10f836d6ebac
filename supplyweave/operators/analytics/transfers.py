"""Allocate surplus warehouse stock to stores that are below their reorder point.

Each window partition holds one product's STOCKS edges, so its size is bounded by the number of locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.graph.edges import get_store_stock_edges
from supplyweave.operators.relational import aggregate_by

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def transfer_plan(stocks: DataFrame) -> DataFrame:
    """Allocate each product's surplus to understocked stores: urgent first, then by largest shortfall, then by id."""
    supply = aggregate_by(
        _warehouse_surpluses(stocks), ["product_id"], "sum(spare) AS total_spare"
    )
    remaining_supply = "greatest(coalesce(total_spare, 0) - (needed_so_far - need), 0)"
    return (
        _cumulative_shortfalls(stocks)
        .join(supply, "product_id", "left")
        .selectExpr(
            "product_id",
            "store_id",
            "replenishment_priority",
            "need",
            f"least(need, {remaining_supply}) AS transfer_quantity",
            f"need - least(need, {remaining_supply}) AS unmet_quantity",
        )
    )


def transfer_orders(stocks: DataFrame) -> DataFrame:
    """Build the warehouse-to-store transfers that fulfil the plan, drawing from the largest surplus first.

    A product's cumulative shortfalls and surpluses form breakpoints on a shared quantity axis. Each allocated
    interval maps to exactly one store and one warehouse, so sorting the breakpoints matches them without a join.
    """
    cumulative_surplus = f"sum(spare) OVER (PARTITION BY product_id ORDER BY spare DESC, warehouse_id {_CUMULATIVE_FRAME})"
    breakpoints = _cumulative_shortfalls(stocks).selectExpr(
        "product_id", "needed_so_far AS point", "store_id"
    )
    breakpoints = breakpoints.unionByName(
        _warehouse_surpluses(stocks).selectExpr(
            "product_id", f"{cumulative_surplus} AS point", "warehouse_id"
        ),
        allowMissingColumns=True,
    )
    descending_window = "PARTITION BY product_id ORDER BY point DESC, store_id"
    intervals = breakpoints.selectExpr(
        "product_id",
        f"last(warehouse_id, true) OVER ({descending_window} {_CUMULATIVE_FRAME}) AS warehouse_id",
        f"last(store_id, true) OVER ({descending_window} {_CUMULATIVE_FRAME}) AS store_id",
        f"point - lead(point, 1, 0) OVER ({descending_window}) AS quantity",
    )
    return intervals.filter(
        "quantity > 0 AND warehouse_id IS NOT NULL AND store_id IS NOT NULL"
    )


def _cumulative_shortfalls(stocks: DataFrame) -> DataFrame:
    shortfalls = get_store_stock_edges(stocks).selectExpr(
        "*", "bigint(reorder_point) - stock_on_hand_after AS need"
    )
    priority_window = "PARTITION BY product_id ORDER BY replenishment_priority = 'urgent' DESC, need DESC, store_id"
    return shortfalls.filter("need > 0").selectExpr(
        "*", f"sum(need) OVER ({priority_window} {_CUMULATIVE_FRAME}) AS needed_so_far"
    )


def _warehouse_surpluses(stocks: DataFrame) -> DataFrame:
    return (
        stocks.filter("location_type = 'warehouse'")
        .selectExpr(
            "product_id",
            "location_id AS warehouse_id",
            "bigint(available_stock) - reorder_point AS spare",
        )
        .filter("spare > 0")
    )
