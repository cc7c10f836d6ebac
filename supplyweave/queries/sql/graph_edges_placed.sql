SELECT customer_id, order_id, count(*) AS announcement_count, min(event_timestamp) AS placed_at
FROM silver_orders
SEMI JOIN silver_customers USING (customer_id)
GROUP BY ALL
