"""Edge tables of the supply graph. An edge is included only if both of its endpoints exist as nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.gold.inventory import STOCK_KEY, worst_risk_band
from supplyweave.operators.gold.replenishment import PRIORITY_AND_ACTION
from supplyweave.operators.graph.model import SHIPMENT_EDGE_SPECS
from supplyweave.operators.graph.nodes import get_stocked_stores
from supplyweave.operators.relational import join_dimension, aggregate_by, union_all

_STOCK_PROPERTIES = (
    "stock_on_hand_after",
    "available_stock",
    "reorder_point",
    "safety_stock",
    "inventory_status",
)
_STORE_PROPERTIES = ("stockout_risk_band", "replenishment_priority", "warehouse_action")


def supplies_edges(dependencies: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Build supplier-to-product edges with dependency risk and product sales."""
    return filter_by_nodes(dependencies, suppliers, "supplier_id").selectExpr(
        "supplier_id",
        "product_id",
        "dependency_risk_band",
        "total_units_sold",
        "total_revenue",
        "primary_risk_reason",
    )


def serves_edges(
    stockout_risks: DataFrame, served_stores: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Build edges from each warehouse to the stores it replenishes, excluding stores with no inventory position."""
    return filter_by_nodes(
        get_stocked_stores(stockout_risks, served_stores), warehouses, "warehouse_id"
    )


def stocks_edges(
    stockout_risks: DataFrame,
    inbound: DataFrame,
    products: DataFrame,
    served_stores: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Build edges from each location to the products it stocks. Store edges include replenishment properties.

    Tied positions are deduplicated by taking the lowest stock and the highest risk band.
    """
    min_stock_expr = f"min(struct({', '.join(_STOCK_PROPERTIES)})) AS least_stock"
    positions = aggregate_by(
        stockout_risks, STOCK_KEY, min_stock_expr, worst_risk_band("stockout_risk_band")
    )
    locations = served_stores.selectExpr(
        "'store' AS location_type",
        "store_id AS location_id",
        "warehouse_utilization_band",
    ).union(warehouses.selectExpr("'warehouse'", "warehouse_id", "NULL"))
    enriched = join_dimension(
        positions.join(inbound, list(STOCK_KEY), "left"),
        locations,
        ["location_type", "location_id"],
        "inner",
    )
    prioritized = filter_by_nodes(enriched, products, "product_id").selectExpr(
        "*", *PRIORITY_AND_ACTION
    )
    return prioritized.selectExpr(
        "location_type",
        "location_id",
        "product_id",
        "least_stock.*",
        *(
            f"IF(location_type = 'store', {name}, NULL) AS {name}"
            for name in _STORE_PROPERTIES
        ),
    )


def shipment_edges(
    shipments: DataFrame, targets: DataFrame, edge_type: str
) -> DataFrame:
    """Build edges from each shipment to its product, source or destination. All five edge types share a schema."""
    edge_spec = SHIPMENT_EDGE_SPECS[edge_type]
    is_product_edge = edge_spec.target == "product"
    return join_shipment_targets(shipments, edge_type, targets).selectExpr(
        "shipment_id",
        f"'{edge_type}' AS edge_type",
        f"{edge_spec.id_column} AS target_id",
        "delay_days",
        "impact_band",
        *(
            f"IF({is_product_edge}, {name}, NULL) AS {name}"
            for name in ("quantity", "shipment_status", "delay_severity")
        ),
        *(
            f"IF({is_product_edge}, NULL, {name}) AS {name}"
            for name in ("shipment_type", "carrier")
        ),
    )


def health_status_edges(
    signals: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Build edges from each supplier, product, store and warehouse to its risk signal."""
    nodes_by_type = {
        "supplier": suppliers,
        "product": products,
        "store": stores,
        "warehouse": warehouses,
    }
    entities = union_all(
        nodes.selectExpr(
            f"'{node_type}' AS entity_type", f"{node_type}_id AS entity_id"
        )
        for node_type, nodes in nodes_by_type.items()
    )
    matched = signals.join(entities, ["entity_type", "entity_id"], "left_semi")
    return matched.selectExpr(
        "entity_type",
        "entity_id",
        "risk_signal_id",
        "health_score",
        "risk_band",
        "risk_reason",
    )


def join_shipment_targets(
    shipments: DataFrame, edge_type: str, targets: DataFrame, *target_columns: str
) -> DataFrame:
    """Return the shipments that have an edge of this type, with ``target_columns`` from the target node.

    Shipment nodes hold foreign keys to their product, source and destination, so traversing an edge needs only
    one lookup in the much smaller target node table and no join on the shipment id.
    """
    edge_spec = SHIPMENT_EDGE_SPECS[edge_type]
    target_lookup = targets.selectExpr(
        f"{edge_spec.target}_id AS {edge_spec.id_column}", *target_columns
    )
    return join_dimension(
        shipments.filter(edge_spec.applies), target_lookup, edge_spec.id_column, "inner"
    )


def get_store_stock_edges(stock_edges: DataFrame) -> DataFrame:
    """Return the STOCKS edges whose source is a store, with ``location_id`` renamed to ``store_id``."""
    return stock_edges.filter("location_type = 'store'").selectExpr(
        "location_id AS store_id", "* EXCEPT (location_type, location_id)"
    )


def filter_by_nodes(df: DataFrame, nodes: DataFrame, id_column: str) -> DataFrame:
    """Keep the rows whose ``id_column`` value exists in ``nodes``."""
    return join_dimension(df, nodes.selectExpr(id_column), id_column, "inner")
