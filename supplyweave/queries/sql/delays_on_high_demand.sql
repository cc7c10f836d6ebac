SELECT shipment_id, product_id, product_name, total_quantity_sold,
    destination_type, destination_id, quantity, delay_days, impact_band
FROM shipment_routes
JOIN graph_nodes_product ON product_id = moves
WHERE is_delayed AND demand_band = 'high'
