SELECT row_number() OVER (ORDER BY delay_days DESC, shipment_id)::INTEGER AS rank_no,
    shipment_id, carrier, delay_days, delay_severity, impact_band, product_id, product_name,
    to_store AS destination_store_id, store_name AS destination_store_name,
    to_warehouse AS destination_warehouse_id, warehouse_name AS destination_warehouse_name
FROM shipment_routes
JOIN silver_products ON product_id = moves
LEFT JOIN silver_stores ON store_id = to_store
LEFT JOIN silver_warehouses AS depot ON depot.warehouse_id = to_warehouse
WHERE is_delayed OR impact_band IN ('high', 'critical')
QUALIFY rank_no <= 20
