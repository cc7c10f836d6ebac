SELECT header.customer_id, customer_name, country, city, customer_segment, loyalty_tier, loyalty_rank,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS distinct_product_count,
    sum(quantity)::BIGINT AS total_items_purchased,
    sum(line_total) AS total_spend,
    avg(order_total) AS avg_order_value,
    max(header.event_timestamp) AS latest_order_timestamp,
    CASE
        WHEN sum(line_total::DECIMAL(38, 9)) >= 10000 THEN 'high_value'
        WHEN sum(line_total::DECIMAL(38, 9)) >= 1000 THEN 'medium_value'
        ELSE 'low_value'
    END AS customer_value_band
FROM silver_orders AS header
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN silver_order_items USING (order_id)
GROUP BY ALL
