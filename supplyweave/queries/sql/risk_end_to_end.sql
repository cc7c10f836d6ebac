SELECT edge.supplier_id, supplier_name, risk_band AS supplier_risk_band, product_id, product_name,
    category AS product_category, demand_band, highest_stockout_risk_band AS product_stockout_risk_band,
    store_id, store_name, warehouse_id, warehouse_name, stockout_risk_band AS store_product_stockout_risk_band,
    replenishment_priority, shipment_id, impact_band AS shipment_impact_band
FROM graph_edges_supplies AS edge
JOIN graph_nodes_supplier USING (supplier_id)
JOIN graph_nodes_product USING (product_id)
JOIN graph_edges_stocks USING (product_id)
JOIN graph_edges_serves ON location_type = 'store' AND store_id = location_id
JOIN graph_nodes_store USING (store_id)
JOIN graph_nodes_warehouse USING (warehouse_id)
LEFT JOIN shipment_routes ON moves = product_id AND to_store = store_id
WHERE highest_stockout_risk_band = 'high' OR stockout_risk_band = 'high' OR replenishment_priority = 'urgent'
    OR risk_band = 'high' OR impact_band IN ('high', 'critical')
