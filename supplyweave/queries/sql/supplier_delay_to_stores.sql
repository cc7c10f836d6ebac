SELECT from_supplier AS supplier_id, store_id, warehouse_id, count(*) AS delayed_shipment_count,
    sum(quantity)::BIGINT AS delayed_quantity, max(delay_days) AS max_delay_days,
    count(DISTINCT product_id) AS stocked_product_count
FROM shipment_routes
JOIN graph_edges_serves ON warehouse_id = to_warehouse
LEFT JOIN graph_edges_stocks ON location_type = 'store' AND location_id = store_id AND product_id = moves
WHERE is_delayed AND from_supplier IS NOT NULL
GROUP BY ALL
