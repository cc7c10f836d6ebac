SELECT product_id, 'SUPPLIES' AS relation, 'supplier' AS other_type, supplier_id AS other_id,
    dependency_risk_band AS band, primary_risk_reason AS detail
FROM graph_edges_supplies
UNION ALL
SELECT target_id, 'MOVES', 'shipment', shipment_id, impact_band, shipment_status
FROM graph_edges_shipments
WHERE edge_type = 'MOVES'
UNION ALL
SELECT product_id, 'STOCKS', location_type, location_id,
    CASE inventory_status WHEN 'critical' THEN 'high' WHEN 'reorder' THEN 'medium' ELSE 'low' END, warehouse_action
FROM graph_edges_stocks
UNION ALL
SELECT entity_id, 'HAS_HEALTH_STATUS', 'risk_signal', risk_signal_id, risk_band, risk_reason
FROM graph_nodes_risk_signal
WHERE entity_type = 'product'
