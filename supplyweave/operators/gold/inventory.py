"""Current inventory position and stockout risk per product and location."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.functions.sql import decision_table, case_when
from supplyweave.operators.gold.demand import PRODUCT_ATTRIBUTES
from supplyweave.operators.relational import first_per_key, join_dimension, aggregate_by

STOCK_KEY = ("product_id", "location_type", "location_id")
STOCK_LEVELS = (
    "stock_on_hand_after",
    "reserved_stock_after",
    "available_stock",
    "reorder_point",
    "safety_stock",
    "inventory_status",
)
LOCATION_ATTRIBUTES = (
    "location_type",
    "location_id",
    "location_name",
    "location_country",
    "location_city",
    "location_region",
)

STOCKOUT_RISK_BAND, STOCKOUT_ACTION = decision_table(
    ("stockout_risk_band", "recommended_action"),
    ("inventory_status = 'critical'", "high", "urgent_replenishment"),
    ("inventory_status = 'reorder'", "medium", "plan_replenishment"),
    otherwise=("low", "monitor"),
)


def locations(stores: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Union stores and warehouses into one dimension, keyed by type and id because their ids may overlap."""
    address_columns = (
        "country AS location_country",
        "city AS location_city",
        "region AS location_region",
    )
    store_locations = stores.selectExpr(
        "'store' AS location_type",
        "store_id AS location_id",
        "store_name AS location_name",
        *address_columns,
        "store_type AS location_subtype",
        "warehouse_id AS serving_warehouse_id",
    )
    warehouse_locations = warehouses.selectExpr(
        "'warehouse' AS location_type",
        "warehouse_id AS location_id",
        "warehouse_name AS location_name",
        *address_columns,
        "utilization_band AS location_subtype",
    )
    return store_locations.unionByName(warehouse_locations, allowMissingColumns=True)


def with_stock_status(movements: DataFrame) -> DataFrame:
    """Add available stock and inventory status. Safety stock is checked first, even if above the reorder point."""
    return movements.selectExpr(
        "*",
        "stock_on_hand_after - reserved_stock_after AS available_stock",
        case_when(
            "inventory_status",
            ("stock_on_hand_after <= safety_stock", "critical"),
            ("stock_on_hand_after <= reorder_point", "reorder"),
            otherwise="healthy",
        ),
    )


def worst_risk_band(alias: str) -> str:
    """Build an aggregate expression, named ``alias``, for the highest stockout risk band in a group."""
    cases = (
        (f"bool_or(stockout_risk_band = '{band}')", band) for band in ("high", "medium")
    )
    return case_when(alias, *cases, otherwise="low")


def stock_levels(movements: DataFrame) -> DataFrame:
    """Return the rows of ``stockout_risk`` without dimension attributes or movement history."""
    return _get_latest_movements(movements).selectExpr(
        *STOCK_KEY, *STOCK_LEVELS, STOCKOUT_RISK_BAND
    )


def inventory_position(
    movements: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the latest movement per product and location with its inventory value, keeping timestamp ties."""
    enriched = join_dimension(
        join_dimension(_get_latest_movements(movements), products, "product_id"),
        locations,
        ["location_type", "location_id"],
    )
    return enriched.selectExpr(
        "event_id",
        *PRODUCT_ATTRIBUTES,
        "unit_price",
        "unit_cost",
        "active_flag",
        *LOCATION_ATTRIBUTES,
        "location_subtype",
        "serving_warehouse_id",
        "movement_type",
        "quantity_change",
        *STOCK_LEVELS,
        "stock_on_hand_after * unit_cost AS inventory_value_at_cost",
        "stock_on_hand_after * unit_price AS inventory_value_at_retail",
        "event_timestamp AS latest_inventory_event_timestamp",
    )


def stockout_risk(positions: DataFrame, movements: DataFrame) -> DataFrame:
    """Add a risk band, recommended action and movement statistics to each inventory position.

    The statistics include movements with a null timestamp.
    """
    history = aggregate_by(
        movements,
        STOCK_KEY,
        "count(*) AS movement_event_count",
        "-sum(least(quantity_change, 0)) AS total_outflow_quantity",
        "sum(greatest(quantity_change, 0)) AS total_inflow_quantity",
        "avg(quantity_change) AS avg_quantity_change",
        "max(event_timestamp) AS last_movement_timestamp",
    )
    return join_dimension(positions, history, STOCK_KEY).selectExpr(
        "event_id",
        *PRODUCT_ATTRIBUTES,
        *LOCATION_ATTRIBUTES,
        *STOCK_LEVELS,
        *history.columns[len(STOCK_KEY) :],
        STOCKOUT_RISK_BAND,
        STOCKOUT_ACTION,
        "greatest(reorder_point - stock_on_hand_after, 0) AS replenishment_gap",
    )


def _get_latest_movements(movements: DataFrame) -> DataFrame:
    timestamped = movements.filter("event_timestamp IS NOT NULL")
    return with_stock_status(
        first_per_key(timestamped, STOCK_KEY, ["event_timestamp DESC"], keep_ties=True)
    )
