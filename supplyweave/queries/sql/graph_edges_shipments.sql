WITH places AS (
    SELECT location_type, location_id FROM stock_locations
    UNION ALL SELECT 'supplier', supplier_id FROM silver_suppliers
)
SELECT shipment_id, 'MOVES' AS edge_type, product_id AS target_id, delay_days, impact_band,
    quantity, shipment_status, delay_severity
FROM graph_nodes_shipment
SEMI JOIN silver_products USING (product_id)
UNION ALL BY NAME
SELECT shipment_id, 'FROM_' || upper(source_type) AS edge_type, source_id AS target_id, delay_days, impact_band,
    shipment_type, carrier
FROM graph_nodes_shipment
SEMI JOIN places ON location_type = source_type AND location_id = source_id
UNION ALL BY NAME
SELECT shipment_id, 'TO_' || upper(destination_type) AS edge_type, destination_id AS target_id, delay_days,
    impact_band, shipment_type, carrier
FROM graph_nodes_shipment
SEMI JOIN places ON location_type = destination_type AND location_id = destination_id
