SELECT warehouse_id, warehouse_name, store_id, store_name, product_id, product_name,
    available_stock, reorder_point, stockout_risk_band, replenishment_priority, warehouse_action
FROM graph_edges_serves
JOIN graph_nodes_warehouse USING (warehouse_id)
JOIN graph_nodes_store USING (store_id)
JOIN graph_edges_stocks ON location_type = 'store' AND location_id = store_id
JOIN graph_nodes_product USING (product_id)
WHERE replenishment_priority = 'urgent' OR stockout_risk_band = 'high'
