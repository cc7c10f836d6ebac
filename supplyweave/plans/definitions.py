"""Table lineage: the operator and input tables for each table, shared by ad-hoc reports and scheduled jobs.

Each entry is the operator followed by the names of its input tables, in argument order.
"""

from __future__ import annotations

from functools import partial

from supplyweave.operators import events, masters, messages
from supplyweave.operators.analytics import returns, sketches, sourcing, transfers
from supplyweave.operators.audits import arithmetic
from supplyweave.operators.gold import (
    demand,
    health,
    inventory,
    replenishment,
    shipments,
    suppliers,
)
from supplyweave.operators.graph import (
    edges,
    explanations,
    nodes,
    orders,
    propagation,
    questions,
)
from supplyweave.operators.graph.model import SHIPMENT_EDGE_SPECS
from supplyweave.sources.feeds import FEEDS

_NAMED_ENTITIES = ("supplier", "product", "store", "warehouse")
_ENTITY_EDGES = ("SUPPLIES", "SERVES", "STOCKS")
_NETWORK_EDGES = (*_ENTITY_EDGES, *SHIPMENT_EDGE_SPECS)

BRONZE_EVENTS = {
    feed.bronze_table: (partial(messages.to_bronze, feed=feed), feed.name)
    for feed in FEEDS
}

SILVER_MASTERS = {
    master.silver_table: (
        partial(masters.current_records, master=master),
        master.landed_table,
    )
    for master in masters.MASTERS
}

# Each event table parses only the fields it needs. A job that reads both order feed tables materialises
# ``ORDER_MESSAGES`` instead, so the feed is parsed once for both.
ORDER_MESSAGES = "order_messages"
_ORDER_TABLES = (events.ORDERS, events.ORDER_ITEMS)

PARSED_EVENTS = {
    name: (
        lambda bronze_df, tables=tables: events.parse_events_for_tables(
            bronze_df, *tables
        ),
        tables[0].feed.bronze_table,
    )
    for name, tables in [
        (ORDER_MESSAGES, _ORDER_TABLES),
        *((f"{table.name}_parsed", [table]) for table in events.EVENT_TABLES),
    ]
}

SILVER_EVENTS = {
    table.name: (
        partial(events.valid_first_copies, table=table),
        f"{table.name}_parsed",
    )
    for table in events.EVENT_TABLES
}

GOLD = {
    "product_demand_summary": (
        demand.product_demand_summary,
        "silver_order_items",
        "silver_orders",
        "silver_products",
    ),
    "store_sales_summary": (
        demand.store_sales_summary,
        "silver_orders",
        "silver_order_items",
        "silver_stores",
    ),
    "customer_order_summary": (
        demand.customer_order_summary,
        "silver_orders",
        "silver_order_items",
        "silver_customers",
    ),
    "inventory_position": (
        inventory.inventory_position,
        "silver_inventory_movements",
        "silver_products",
        "locations",
    ),
    "stockout_risk": (
        inventory.stockout_risk,
        "inventory_position",
        "silver_inventory_movements",
    ),
    "supplier_risk_score": (
        suppliers.supplier_risk_score,
        "silver_supplier_performance",
        "silver_suppliers",
        "silver_products",
        "product_sales",
    ),
    "supplier_product_dependency": (
        suppliers.supplier_product_dependency,
        "silver_products",
        "silver_suppliers",
        "product_sales",
        "supplier_ratings",
    ),
    "shipment_delay_impact": (
        shipments.shipment_delay_impact,
        "silver_shipments",
        "silver_products",
        "silver_suppliers",
        "supplier_ratings",
        "locations",
    ),
    "store_replenishment": (
        replenishment.store_replenishment,
        "inventory_position",
        "stockout_risk",
        "inbound_delays",
        "served_stores",
        "store_volumes",
    ),
    "entity_health": (
        health.entity_health,
        "product_health",
        "supplier_health",
        "store_health",
        "warehouse_health",
    ),
}

GOLD_INTERMEDIATES = {
    "product_sales": (demand.product_sales, "silver_order_items"),
    "locations": (inventory.locations, "silver_stores", "silver_warehouses"),
    "served_stores": (
        replenishment.served_stores,
        "silver_stores",
        "silver_warehouses",
    ),
    "inbound_delays": (replenishment.inbound_delays, "shipment_ratings"),
    "store_needs": (
        replenishment.store_needs,
        "stock_levels",
        "inbound_delays",
        "served_stores",
    ),
    "product_verdicts": (
        health.product_verdicts,
        "silver_products",
        "stock_levels",
        "shipment_ratings",
    ),
    "supplier_verdicts": (
        health.supplier_verdicts,
        "silver_suppliers",
        "supplier_ratings",
    ),
    "store_verdicts": (health.store_verdicts, "silver_stores", "store_needs"),
    "product_health": (health.product_health, "product_verdicts", "product_volumes"),
    "supplier_health": (
        health.supplier_health,
        "supplier_verdicts",
        "shipment_ratings",
        "supplier_risk_score",
    ),
    "store_health": (health.store_health, "store_verdicts", "store_volumes"),
    "warehouse_health": (health.warehouse_health, "silver_warehouses", "store_needs"),
}

# A slim table has the same rows as its full table but a subset of the columns, and is much cheaper to compute.
# If the full table is stored, it is read instead.
SLIM_TABLES = {
    "product_volumes": (demand.product_volumes, "silver_order_items", "silver_orders"),
    "store_volumes": (demand.store_volumes, "silver_orders", "silver_order_items"),
    "customer_volumes": (
        demand.customer_volumes,
        "silver_orders",
        "silver_order_items",
    ),
    "stock_levels": (inventory.stock_levels, "silver_inventory_movements"),
    "shipment_ratings": (
        shipments.shipment_ratings,
        "silver_shipments",
        "silver_products",
    ),
    "supplier_ratings": (
        suppliers.supplier_ratings,
        "silver_supplier_performance",
        "silver_suppliers",
    ),
    "entity_verdicts": (
        health.entity_verdicts,
        "product_verdicts",
        "supplier_verdicts",
        "store_verdicts",
        "warehouse_health",
    ),
    **{
        f"{name}_directory": (partial(nodes.directory, entity=name), f"silver_{name}s")
        for name in _NAMED_ENTITIES
    },
}
SLIM_TO_FULL_TABLE = {
    "product_volumes": "product_demand_summary",
    "store_volumes": "store_sales_summary",
    "customer_volumes": "customer_order_summary",
    "stock_levels": "stockout_risk",
    "shipment_ratings": "shipment_delay_impact",
    "supplier_ratings": "supplier_risk_score",
    "entity_verdicts": "entity_health",
    **{f"{name}_directory": name.capitalize() for name in _NAMED_ENTITIES},
    **{f"{table.name}_parsed": ORDER_MESSAGES for table in _ORDER_TABLES},
}

GRAPH = {
    "Supplier": (nodes.supplier_nodes, "silver_suppliers", "supplier_ratings"),
    "Product": (
        nodes.product_nodes,
        "silver_products",
        "product_volumes",
        "stock_levels",
    ),
    "Store": (nodes.store_nodes, "silver_stores", "store_volumes", "silver_orders"),
    "Warehouse": (
        nodes.warehouse_nodes,
        "silver_warehouses",
        "stock_levels",
        "served_stores",
    ),
    "Customer": (nodes.customer_nodes, "silver_customers", "customer_volumes"),
    "Shipment": (nodes.shipment_nodes, "shipment_ratings"),
    "RiskSignal": (nodes.risk_signal_nodes, "entity_verdicts"),
    "SUPPLIES": (
        edges.supplies_edges,
        "supplier_product_dependency",
        "supplier_directory",
    ),
    "SERVES": (
        edges.serves_edges,
        "stock_levels",
        "served_stores",
        "warehouse_directory",
    ),
    "STOCKS": (
        edges.stocks_edges,
        "stock_levels",
        "inbound_delays",
        "product_directory",
        "served_stores",
        "warehouse_directory",
    ),
    **{
        edge_type: (
            partial(edges.shipment_edges, edge_type=edge_type),
            "Shipment",
            f"{spec.target}_directory",
        )
        for edge_type, spec in SHIPMENT_EDGE_SPECS.items()
    },
    "HAS_HEALTH_STATUS": (
        edges.health_status_edges,
        "RiskSignal",
        *(f"{name}_directory" for name in _NAMED_ENTITIES),
    ),
    "Order": (orders.order_nodes, "silver_orders"),
    "PLACED": (orders.placed_edges, "silver_orders", "Customer"),
    "CONTAINS": (
        orders.contains_edges,
        "silver_order_items",
        "Order",
        "product_directory",
    ),
    "DemandProfile": (orders.demand_profile_nodes, "customer_profiles"),
    "HAS_DEMAND_PROFILE": (orders.demand_profile_edges, "customer_profiles"),
}

GRAPH_INTERMEDIATES = {
    "customer_profiles": (orders.customer_profiles, "silver_orders", "Customer")
}

REPORT_INTERMEDIATES = {
    "returns": (returns.distinct_returns, "product_returns"),
    "entity_links": (partial(propagation.network_links, _ENTITY_EDGES), *_ENTITY_EDGES),
    "all_links": (partial(propagation.network_links, _NETWORK_EDGES), *_NETWORK_EDGES),
}

REPORTS = {
    "risk_supplier_impact": (
        questions.supplier_impact,
        "SUPPLIES",
        "Supplier",
        "product_directory",
    ),
    "high_demand_high_risk": (
        questions.high_demand_high_risk,
        "SUPPLIES",
        "Supplier",
        "Product",
    ),
    "risk_urgent_replenishment": (
        questions.urgent_replenishment,
        "STOCKS",
        "SERVES",
        "warehouse_directory",
        "store_directory",
        "product_directory",
    ),
    "top_urgent_replenishments": (questions.most_urgent, "risk_urgent_replenishment"),
    "risk_delayed_shipments": (
        questions.delayed_shipments,
        "Shipment",
        "product_directory",
        "store_directory",
        "warehouse_directory",
    ),
    "delayed_shipments_to_stores": (
        questions.delayed_shipments_to_stores,
        "Shipment",
        "product_directory",
        "store_directory",
    ),
    "delays_on_high_demand": (questions.delays_on_high_demand, "Shipment", "Product"),
    "stockout_and_delay_products": (
        questions.stockout_and_delay_products,
        "Shipment",
        "Product",
    ),
    "supplier_delay_to_stores": (
        questions.supplier_delay_to_stores,
        "Shipment",
        "supplier_directory",
        "SERVES",
        "STOCKS",
    ),
    "risk_end_to_end": (
        questions.end_to_end_paths,
        "SUPPLIES",
        "STOCKS",
        "SERVES",
        "Shipment",
        "Supplier",
        "Product",
        "store_directory",
        "warehouse_directory",
    ),
    "product_risk_context": (
        questions.product_context,
        "SUPPLIES",
        "MOVES",
        "STOCKS",
        "RiskSignal",
    ),
    "entity_health_overview": (questions.health_overview, "RiskSignal"),
    "worst_health_entities": (questions.worst_health, "entity_verdicts"),
    "warehouses_most_at_risk": (
        questions.warehouses_most_at_risk,
        "warehouse_directory",
        "SERVES",
        "store_verdicts",
    ),
    "risk_explanation_texts": (
        explanations.explain_risks,
        "entity_verdicts",
        "SUPPLIES",
        "SERVES",
        "STOCKS",
        "Shipment",
    ),
    "risk_propagation_paths": (
        propagation.hops_from_risky_suppliers,
        "Supplier",
        "all_links",
    ),
    "risk_exposure_scores": (propagation.exposure_scores, "RiskSignal", "entity_links"),
    "supplier_outage_impact": (
        sourcing.outage_impact,
        "Supplier",
        "SUPPLIES",
        "STOCKS",
        "silver_order_items",
    ),
    "supplier_concentration": (sourcing.concentration, "supplier_product_dependency"),
    "inventory_transfer_plan": (transfers.transfer_plan, "STOCKS"),
    "inventory_transfer_orders": (transfers.transfer_orders, "STOCKS"),
    "return_rate_anomalies": (
        returns.return_rate_anomalies,
        "silver_order_items",
        "returns",
    ),
    "approx_product_reach": (sketches.product_reach, "silver_order_items"),
    "approx_delay_quantiles": (sketches.delay_quantiles, "Shipment"),
    "order_totals_check": (
        arithmetic.inconsistent_orders,
        "silver_orders",
        "silver_order_items",
    ),
    "source_risk_score_check": (
        arithmetic.recomputed_risk_scores,
        "silver_supplier_performance",
    ),
}

DEFINITIONS = (
    BRONZE_EVENTS
    | PARSED_EVENTS
    | SILVER_MASTERS
    | SILVER_EVENTS
    | GOLD
    | GOLD_INTERMEDIATES
    | SLIM_TABLES
    | GRAPH
    | GRAPH_INTERMEDIATES
    | REPORT_INTERMEDIATES
    | REPORTS
)
