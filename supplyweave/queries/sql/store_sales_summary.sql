SELECT header.store_id, order_channel, store_name, country, city, region, store_type, store_size_band, warehouse_id,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT header.customer_id) AS customer_count,
    count(DISTINCT product_id) AS distinct_product_count,
    sum(quantity)::BIGINT AS total_items_sold,
    sum(line_total) AS total_revenue,
    avg(order_total) AS avg_order_value,
    max(header.event_timestamp) AS latest_order_timestamp,
    CASE
        WHEN sum(line_total::DECIMAL(38, 9)) >= 500000 THEN 'high'
        WHEN sum(line_total::DECIMAL(38, 9)) >= 100000 THEN 'medium'
        ELSE 'low'
    END AS store_performance_band
FROM silver_orders AS header
LEFT JOIN silver_stores USING (store_id)
LEFT JOIN silver_order_items USING (order_id)
GROUP BY ALL
