SELECT row_number() OVER (ORDER BY delay_days DESC, shipment_id)::INTEGER AS rank_no,
    shipment_id, carrier, delay_days, impact_band, product_id, product_name, store_id, store_name
FROM shipment_routes
JOIN silver_products ON product_id = moves
JOIN silver_stores ON store_id = to_store
WHERE impact_band IN ('high', 'critical')
QUALIFY rank_no <= 20
