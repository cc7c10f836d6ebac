SELECT 'products_without_supplier' AS check_name, product_id AS node_id
FROM graph_nodes_product ANTI JOIN graph_edges_supplies USING (product_id)
UNION ALL
SELECT 'stores_without_warehouse', store_id FROM graph_nodes_store ANTI JOIN graph_edges_serves USING (store_id)
UNION ALL
SELECT 'shipments_without_product', shipment_id FROM shipment_routes WHERE moves IS NULL
UNION ALL
SELECT 'signals_without_entity', risk_signal_id
FROM graph_nodes_risk_signal ANTI JOIN graph_edges_health_status USING (risk_signal_id)
