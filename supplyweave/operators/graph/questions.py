"""Risk queries over the supply graph, implemented as joins on its node and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.gold.inventory import STOCKOUT_RISK_BAND
from supplyweave.operators.gold.shipments import HIGH_IMPACT
from supplyweave.operators.graph.edges import (
    join_shipment_targets,
    get_store_stock_edges,
)
from supplyweave.operators.relational import (
    join_dimension,
    aggregate_by,
    top_n,
    union_all,
)

REPORT_ROW_LIMIT = 20
_LONGEST_DELAY_FIRST = ("delay_days DESC", "shipment_id")


def supplier_impact(
    supplies: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    limit: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Return the top products of high-risk suppliers by revenue, with null revenue first."""
    supplier_dim = suppliers.selectExpr(
        "supplier_id", "supplier_name", "risk_band AS supplier_risk_band"
    )
    at_risk = join_dimension(supplies, supplier_dim, "supplier_id", "inner").filter(
        "supplier_risk_band = 'high' OR dependency_risk_band IN ('high', 'critical')"
    )
    enriched = at_risk.join(
        products.selectExpr("product_id", "product_name", "category"), "product_id"
    ).selectExpr(
        *supplier_dim.columns,
        "product_id",
        "product_name",
        "category AS product_category",
        "dependency_risk_band",
        "total_revenue",
        "primary_risk_reason",
    )
    return top_n(enriched, ["total_revenue DESC NULLS FIRST", "product_id"], limit)


def high_demand_high_risk(
    supplies: DataFrame, suppliers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return high-demand products that have a high-risk supplier."""
    high_demand = products.filter("demand_band = 'high'").selectExpr(
        "product_id", "product_name", "total_quantity_sold", "total_revenue"
    )
    high_risk = suppliers.filter("risk_band = 'high'").selectExpr(
        "supplier_id",
        "supplier_name",
        "computed_supplier_risk_score",
        "primary_risk_reason",
    )
    product_suppliers = high_demand.join(
        supplies.selectExpr("product_id", "supplier_id"), "product_id"
    )
    return join_dimension(
        product_suppliers, high_risk, "supplier_id", "inner"
    ).selectExpr(*high_demand.columns, *high_risk.columns)


def urgent_replenishment(
    stocks: DataFrame,
    serves: DataFrame,
    warehouses: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return the store-product pairs that need urgent replenishment, with each store's serving warehouse."""
    urgent = get_store_stock_edges(stocks).filter(
        "replenishment_priority = 'urgent' OR stockout_risk_band = 'high'"
    )
    enriched = join_dimension(
        urgent, _enrich_serves_edges(serves, warehouses, stores), "store_id", "inner"
    )
    return join_dimension(
        enriched,
        products.selectExpr("product_id", "product_name"),
        "product_id",
        "inner",
    ).selectExpr(
        "warehouse_id",
        "warehouse_name",
        "store_id",
        "store_name",
        "product_id",
        "product_name",
        "available_stock",
        "reorder_point",
        "stockout_risk_band",
        "replenishment_priority",
        "warehouse_action",
    )


def most_urgent(replenishments: DataFrame, limit: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Of the rows of ``urgent_replenishment``, the urgent ones with the highest reorder points."""
    urgent = replenishments.filter("replenishment_priority = 'urgent'")
    return top_n(urgent, ["reorder_point DESC", "store_id", "product_id"], limit)


def delayed_shipments(
    shipments: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
    limit: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Return the most delayed shipments of known products. Destination columns are null when unmatched."""
    with_products = join_shipment_targets(
        shipments.filter(f"is_delayed OR {HIGH_IMPACT}"),
        "MOVES",
        products,
        "product_name",
    )
    most_delayed = top_n(with_products, _LONGEST_DELAY_FIRST, limit)
    destination_columns = []
    for node_type, nodes in (("store", stores), ("warehouse", warehouses)):
        destinations = nodes.selectExpr(
            f"'{node_type}' AS destination_type",
            f"{node_type}_id AS destination_id",
            f"{node_type}_id AS destination_{node_type}_id",
            f"{node_type}_name AS destination_{node_type}_name",
        )
        most_delayed = most_delayed.join(
            destinations, ["destination_type", "destination_id"], "left"
        )
        destination_columns += destinations.columns[2:]
    return most_delayed.selectExpr(
        "rank_no",
        "shipment_id",
        "carrier",
        "delay_days",
        "delay_severity",
        "impact_band",
        "product_id",
        "product_name",
        *destination_columns,
    )


def delayed_shipments_to_stores(
    shipments: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    limit: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Return the most delayed high-impact shipments of known products to known stores."""
    with_products = join_shipment_targets(
        shipments.filter(HIGH_IMPACT), "MOVES", products, "product_name"
    )
    inbound = join_shipment_targets(
        with_products, "TO_STORE", stores, "store_id", "store_name"
    ).selectExpr(
        "shipment_id",
        "carrier",
        "delay_days",
        "impact_band",
        "product_id",
        "product_name",
        "store_id",
        "store_name",
    )
    return top_n(inbound, _LONGEST_DELAY_FIRST, limit)


def delays_on_high_demand(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Return delayed shipments of high-demand products."""
    high_demand = products.filter("demand_band = 'high'")
    return join_shipment_targets(
        shipments.filter("is_delayed"),
        "MOVES",
        high_demand,
        "product_name",
        "total_quantity_sold",
    ).selectExpr(
        "shipment_id",
        "product_id",
        "product_name",
        "total_quantity_sold",
        "destination_type",
        "destination_id",
        "quantity",
        "delay_days",
        "impact_band",
    )


def stockout_and_delay_products(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Return products with both a high stockout risk and a delayed shipment, not necessarily at the same location."""
    delay_stats = aggregate_by(
        shipments.filter("is_delayed"),
        ["product_id"],
        "count(*) AS delayed_shipment_count",
        "max(delay_days) AS max_delay_days",
    )
    high_stockout_risk = products.filter(
        "highest_stockout_risk_band = 'high'"
    ).selectExpr(
        "product_id", "product_name", "supplier_id", "high_stockout_location_count"
    )
    return high_stockout_risk.join(delay_stats, "product_id")


def supplier_delay_to_stores(
    shipments: DataFrame, suppliers: DataFrame, serves: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the stores affected by each supplier's delayed shipments to their serving warehouses.

    Shipments are pre-aggregated by supplier, warehouse and product before the fan-out join to stores.
    """
    delayed = join_shipment_targets(
        shipments.filter("is_delayed AND destination_type = 'warehouse'"),
        "FROM_SUPPLIER",
        suppliers,
    )
    product_delays = aggregate_by(
        delayed,
        ["source_id AS supplier_id", "destination_id AS warehouse_id", "product_id"],
        "count(*) AS shipments",
        "sum(quantity) AS units",
        "max(delay_days) AS longest",
    )
    store_delays = join_dimension(
        product_delays,
        serves.selectExpr("warehouse_id", "store_id"),
        "warehouse_id",
        "inner",
    )
    stocked_products = get_store_stock_edges(stocks).selectExpr(
        "store_id", "product_id", "true AS stocked"
    )
    return aggregate_by(
        join_dimension(store_delays, stocked_products, ["store_id", "product_id"]),
        ["supplier_id", "store_id", "warehouse_id"],
        "sum(shipments) AS delayed_shipment_count",
        "sum(units) AS delayed_quantity",
        "max(longest) AS max_delay_days",
        "count(stocked) AS stocked_product_count",
    )


def end_to_end_paths(
    supplies: DataFrame,
    stocks: DataFrame,
    serves: DataFrame,
    shipments: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Return at-risk supplier-product-store-warehouse paths: one row per shipment, or one row if there are none."""
    supplier_dim = suppliers.selectExpr(
        "supplier_id", "supplier_name", "risk_band AS supplier_risk_band"
    )
    product_dim = products.selectExpr(
        "product_id",
        "product_name",
        "category AS product_category",
        "demand_band",
        "highest_stockout_risk_band AS product_stockout_risk_band",
    )
    product_suppliers = product_dim.join(
        supplies.selectExpr("product_id", "supplier_id"), "product_id"
    )
    paths = join_dimension(
        get_store_stock_edges(stocks),
        _enrich_serves_edges(serves, warehouses, stores),
        "store_id",
        "inner",
    )
    paths = join_dimension(
        paths,
        join_dimension(product_suppliers, supplier_dim, "supplier_id", "inner"),
        "product_id",
        "inner",
    )
    inbound = shipments.filter("destination_type = 'store'").selectExpr(
        "destination_id AS store_id",
        "product_id",
        "shipment_id",
        "impact_band AS shipment_impact_band",
    )
    # A left join cannot split skewed keys on the shipment side, but an inner join can. Add a placeholder
    # row for each store-product pair without shipments so that the inner join keeps it.
    join_keys = ["store_id", "product_id"]
    unmatched = (
        get_store_stock_edges(stocks)
        .selectExpr(*join_keys)
        .join(inbound.selectExpr(*join_keys).distinct(), join_keys, "left_anti")
    )
    shipment_paths = join_dimension(
        union_all([inbound, unmatched], allow_missing_columns=True),
        paths,
        join_keys,
        "inner",
    )
    return shipment_paths.filter(
        "product_stockout_risk_band = 'high' OR stockout_risk_band = 'high' OR replenishment_priority = 'urgent'"
        " OR supplier_risk_band = 'high' OR shipment_impact_band IN ('high', 'critical')"
    ).selectExpr(
        *supplier_dim.columns,
        *product_dim.columns,
        "store_id",
        "store_name",
        "warehouse_id",
        "warehouse_name",
        "stockout_risk_band AS store_product_stockout_risk_band",
        "replenishment_priority",
        "shipment_id",
        "shipment_impact_band",
    )


def product_context(
    supplies: DataFrame, moves: DataFrame, stocks: DataFrame, signals: DataFrame
) -> DataFrame:
    """Return one row per edge incident to a product, as grounding context for questions about its risk."""
    edge_dfs = (
        supplies.selectExpr(
            "product_id",
            "'SUPPLIES'",
            "'supplier'",
            "supplier_id",
            "dependency_risk_band",
            "primary_risk_reason",
        ),
        moves.selectExpr(
            "target_id",
            "'MOVES'",
            "'shipment'",
            "shipment_id",
            "impact_band",
            "shipment_status",
        ),
        stocks.selectExpr(
            "product_id",
            "'STOCKS'",
            "location_type",
            "location_id",
            STOCKOUT_RISK_BAND,
            "warehouse_action",
        ),
        signals.filter("entity_type = 'product'").selectExpr(
            "entity_id",
            "'HAS_HEALTH_STATUS'",
            "'risk_signal'",
            "risk_signal_id",
            "risk_band",
            "risk_reason",
        ),
    )
    return union_all(
        df.toDF("product_id", "relation", "other_type", "other_id", "band", "detail")
        for df in edge_dfs
    )


def health_overview(signals: DataFrame) -> DataFrame:
    """Count entities by type and risk band."""
    return aggregate_by(
        signals, ["entity_type", "risk_band"], "count(*) AS entity_count"
    )


def worst_health(health: DataFrame, limit: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Return the entities with the lowest health scores across all entity types."""
    scores = health.selectExpr(
        "entity_type",
        "entity_id",
        "entity_name",
        "health_score",
        "risk_band",
        "main_risk_reason",
    )
    return top_n(scores, ["health_score", "entity_type", "entity_id"], limit)


def warehouses_most_at_risk(
    warehouses: DataFrame, serves: DataFrame, store_health: DataFrame
) -> DataFrame:
    """Rank all warehouses by high-risk store count. The unpartitioned window sorts only one row per warehouse."""
    store_bands = store_health.selectExpr("entity_id AS store_id", "risk_band")
    store_counts = aggregate_by(
        serves.join(store_bands, "store_id", "left"),
        ["warehouse_id"],
        "count(*) AS served",
        "count_if(risk_band = 'high') AS at_risk",
    )
    return warehouses.join(store_counts, "warehouse_id", "left").selectExpr(
        "row_number() OVER (ORDER BY coalesce(at_risk, 0) DESC, warehouse_id) AS rank_no",
        "warehouse_id",
        "warehouse_name",
        "coalesce(served, 0) AS served_store_count",
        "coalesce(at_risk, 0) AS at_risk_store_count",
    )


def _enrich_serves_edges(
    serves: DataFrame, warehouses: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add warehouse and store names to the SERVES edges."""
    return (
        serves.selectExpr("warehouse_id", "store_id")
        .join(warehouses.selectExpr("warehouse_id", "warehouse_name"), "warehouse_id")
        .join(stores.selectExpr("store_id", "store_name"), "store_id")
    )
