SELECT product_id, product_name, supplier_id, high_stockout_location_count,
    count(*) AS delayed_shipment_count, max(delay_days) AS max_delay_days
FROM shipment_routes
JOIN graph_nodes_product ON product_id = moves
WHERE is_delayed AND highest_stockout_risk_band = 'high'
GROUP BY ALL
