SELECT product_id, product_name, category, sub_category, brand, supplier_id, active_flag,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT header.customer_id) AS customer_count,
    count(DISTINCT header.store_id) AS store_count,
    sum(quantity)::BIGINT AS total_quantity_sold,
    sum(line_total) AS total_revenue,
    avg(item.unit_price) AS avg_sold_unit_price,
    avg(discount_pct) AS avg_discount_pct,
    max(header.event_timestamp) AS latest_order_timestamp,
    CASE WHEN sum(quantity) >= 1000 THEN 'high' WHEN sum(quantity) >= 100 THEN 'medium' ELSE 'low' END AS demand_band
FROM silver_order_items AS item
LEFT JOIN silver_orders AS header USING (order_id)
LEFT JOIN silver_products USING (product_id)
GROUP BY ALL
