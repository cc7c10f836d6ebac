SELECT order_id, store_id, order_channel, order_status, currency, order_total, event_timestamp
FROM silver_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
