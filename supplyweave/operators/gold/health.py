"""Health score, risk band and main risk reason for every product, supplier, store and warehouse.

The ``*_verdicts`` functions score entities using only stock, delays and scorecards; the health tables add
sales metrics. The four entity types share one set of column names, so a column's meaning depends on the type;
see each function for its mapping. Measures are null, not zero, when an entity has no underlying data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.functions.sql import decision_table, case_when
from supplyweave.operators.gold.demand import store_totals
from supplyweave.operators.gold.shipments import HIGH_IMPACT
from supplyweave.operators.relational import aggregate_by, union_all

HEALTH_COLUMNS = ("health_score", "risk_band", "main_risk_reason")

_HEALTHY = (90, "low", "healthy")
_DELAY_COUNTS = (
    "count_if(is_delayed) AS delayed_shipment_count",
    f"count_if({HIGH_IMPACT}) AS high_impact_delay_count",
)


def product_verdicts(
    products: DataFrame, stockout_risks: DataFrame, delay_impacts: DataFrame
) -> DataFrame:
    """Score products by their stockout risk across all locations and their shipment delays."""
    stock = aggregate_by(
        stockout_risks,
        ["product_id AS entity_id"],
        "sum(stock_on_hand_after) AS total_stock_on_hand",
        "sum(available_stock) AS total_available_stock",
        "count_if(stockout_risk_band = 'high') AS high_stockout_location_count",
        "count_if(stockout_risk_band = 'medium') AS medium_stockout_location_count",
    )
    delays = aggregate_by(delay_impacts, ["product_id AS entity_id"], *_DELAY_COUNTS)
    entities = _select_entities(
        products,
        "product",
        "category",
        "supplier_id AS related_entity_id",
        "active_flag AS is_active",
    )
    return _with_measures(entities, stock, delays).selectExpr(
        "*",
        *decision_table(
            HEALTH_COLUMNS,
            ("high_stockout_location_count > 0", 40, "high", "stockout_risk"),
            ("high_impact_delay_count > 0", 50, "medium", "shipment_delay"),
            ("medium_stockout_location_count > 0", 70, "medium", "reorder_risk"),
            otherwise=_HEALTHY,
        ),
    )


def product_health(verdicts: DataFrame, demand: DataFrame) -> DataFrame:
    """Enrich product health scores with demand metrics."""
    return _with_measures(
        verdicts,
        demand.selectExpr(
            "product_id AS entity_id",
            "total_quantity_sold",
            "total_revenue",
            "demand_band",
        ),
    )


def supplier_verdicts(suppliers: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Score suppliers by their risk band. Suppliers without scorecards default to healthy."""
    risk = risk_scores.selectExpr(
        "supplier_id AS entity_id", "risk_band", "primary_risk_reason"
    )
    return _with_measures(
        _select_entities(suppliers, "supplier", "supplier_type", "true AS is_active"),
        risk,
    ).selectExpr(
        "* EXCEPT (risk_band, primary_risk_reason)",
        case_when(
            "health_score",
            ("risk_band = 'high'", 35),
            ("risk_band = 'medium'", 65),
            otherwise=90,
        ),
        "coalesce(risk_band, 'low') AS risk_band",
        "coalesce(primary_risk_reason, 'healthy') AS main_risk_reason",
    )


def supplier_health(
    verdicts: DataFrame, delay_impacts: DataFrame, risk_scores: DataFrame
) -> DataFrame:
    """Enrich supplier health scores with their products' revenue and delays, regardless of shipment source."""
    delays = aggregate_by(delay_impacts, ["supplier_id AS entity_id"], *_DELAY_COUNTS)
    return _with_measures(
        verdicts,
        delays,
        risk_scores.selectExpr("supplier_id AS entity_id", "total_revenue"),
    )


def store_verdicts(stores: DataFrame, needs: DataFrame) -> DataFrame:
    """Score stores by their replenishment needs.

    The high and medium stockout counts hold the number of urgent and planned replenishment rows, and
    ``delayed_shipment_count`` holds the number with ``monitor_delay`` priority.
    """
    replenishment_metrics = needs.selectExpr(
        "store_id AS entity_id",
        "all_rows",
        "total_stock_on_hand",
        "total_available_stock",
        "urgent_rows AS high_stockout_location_count",
        "planned_rows AS medium_stockout_location_count",
        "waiting_rows AS delayed_shipment_count",
        "delayed_rows AS high_impact_inbound_delay_count",
    )
    entities = _select_entities(
        stores,
        "store",
        "store_type",
        "warehouse_id AS related_entity_id",
        "true AS is_active",
    )
    return _with_measures(entities, replenishment_metrics).selectExpr(
        "*",
        *decision_table(
            HEALTH_COLUMNS,
            (
                "high_stockout_location_count > 0",
                40,
                "high",
                "urgent_replenishment_required",
            ),
            (
                "high_impact_inbound_delay_count > 0",
                55,
                "medium",
                "inbound_shipment_delay",
            ),
            (
                "medium_stockout_location_count > 0",
                70,
                "medium",
                "planned_replenishment_required",
            ),
            otherwise=_HEALTHY,
        ),
    )


def store_health(verdicts: DataFrame, store_sales: DataFrame) -> DataFrame:
    """Enrich store health scores with sales. Store totals repeat on each replenishment row, so count once per row."""
    totals = store_totals(store_sales).selectExpr(
        "store_id AS entity_id",
        "store_total_items_sold AS units",
        "store_total_revenue AS revenue",
    )
    return _with_measures(verdicts, totals).selectExpr(
        f"* EXCEPT (all_rows, units, revenue, {', '.join(HEALTH_COLUMNS)})",
        "all_rows * units AS total_quantity_sold",
        "all_rows * revenue AS total_revenue",
        *HEALTH_COLUMNS,
    )


def warehouse_health(warehouses: DataFrame, needs: DataFrame) -> DataFrame:
    """Score warehouses by the replenishment needs of the stores they serve.

    Stock totals are summed over those stores. ``delayed_shipment_count`` counts the replenishment rows with a
    high-impact inbound delay, and ``high_impact_delay_count`` counts the urgent rows that need rebalancing
    because warehouse utilization is high.
    """
    replenishment_metrics = aggregate_by(
        needs,
        ["serving_warehouse_id AS entity_id"],
        "sum(total_stock_on_hand) AS total_stock_on_hand",
        "sum(total_available_stock) AS total_available_stock",
        "sum(urgent_rows) AS high_stockout_location_count",
        "sum(planned_rows) AS medium_stockout_location_count",
        "sum(delayed_rows) AS delayed_shipment_count",
        "sum(rebalance_rows) AS high_impact_delay_count",
    )
    entities = _select_entities(
        warehouses, "warehouse", "utilization_band", "true AS is_active"
    )
    return _with_measures(entities, replenishment_metrics).selectExpr(
        "*",
        *decision_table(
            HEALTH_COLUMNS,
            ("high_impact_delay_count > 0", 45, "high", "warehouse_capacity_pressure"),
            (
                "high_stockout_location_count > 0",
                55,
                "high",
                "served_store_urgent_replenishment",
            ),
            (
                "medium_stockout_location_count > 0",
                75,
                "medium",
                "served_store_planned_replenishment",
            ),
            otherwise=_HEALTHY,
        ),
    )


def entity_health(*health_by_type: DataFrame) -> DataFrame:
    """Union the health tables of all entity types, filling missing columns with null."""
    return union_all(health_by_type, allow_missing_columns=True)


def entity_verdicts(*verdicts_by_type: DataFrame) -> DataFrame:
    """Return the rows of ``entity_health`` without the measure columns."""
    return union_all(
        df.selectExpr("entity_type", "entity_id", "entity_name", *HEALTH_COLUMNS)
        for df in verdicts_by_type
    )


def _select_entities(
    df: DataFrame, entity_type: str, category_column: str, *extra_columns: str
) -> DataFrame:
    return df.selectExpr(
        f"'{entity_type}' AS entity_type",
        f"{entity_type}_id AS entity_id",
        f"{entity_type}_name AS entity_name",
        f"{category_column} AS entity_category",
        *extra_columns,
    )


def _with_measures(entities: DataFrame, *measure_dfs: DataFrame) -> DataFrame:
    """Left join each measure DataFrame on ``entity_id``, keeping any ``HEALTH_COLUMNS`` last."""
    columns = list(entities.columns)
    for measure_df in measure_dfs:
        entities = entities.join(measure_df, "entity_id", "left")
        columns += measure_df.columns[1:]
    return entities.selectExpr(*sorted(columns, key=HEALTH_COLUMNS.__contains__))
