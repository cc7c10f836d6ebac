SELECT 'node' AS element_kind, 'Supplier' AS element_name, count(*) AS element_count FROM graph_nodes_supplier
UNION ALL SELECT 'node', 'Product', count(*) FROM graph_nodes_product
UNION ALL SELECT 'node', 'Store', count(*) FROM graph_nodes_store
UNION ALL SELECT 'node', 'Warehouse', count(*) FROM graph_nodes_warehouse
UNION ALL SELECT 'node', 'Customer', count(*) FROM graph_nodes_customer
UNION ALL SELECT 'node', 'Shipment', count(*) FROM graph_nodes_shipment
UNION ALL SELECT 'node', 'RiskSignal', count(*) FROM graph_nodes_risk_signal
UNION ALL SELECT 'edge', 'SUPPLIES', count(*) FROM graph_edges_supplies
UNION ALL SELECT 'edge', 'SERVES', count(*) FROM graph_edges_serves
UNION ALL SELECT 'edge', 'STOCKS', count(*) FROM graph_edges_stocks
UNION ALL SELECT 'edge', 'HAS_HEALTH_STATUS', count(*) FROM graph_edges_health_status
UNION ALL
SELECT 'edge', edge_type, count(shipment_id)
FROM unnest(['MOVES', 'FROM_SUPPLIER', 'FROM_WAREHOUSE', 'TO_STORE', 'TO_WAREHOUSE']) AS types (edge_type)
LEFT JOIN graph_edges_shipments USING (edge_type)
GROUP BY edge_type
