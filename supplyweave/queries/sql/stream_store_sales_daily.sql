SELECT store_id, order_channel, event_timestamp::DATE AS sales_date,
    count(*) AS order_event_count, sum(order_total) AS order_value, max(event_timestamp) AS latest_order_timestamp
FROM silver_orders
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
