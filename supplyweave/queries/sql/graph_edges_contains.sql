SELECT order_id, product_id, sum(quantity)::BIGINT AS quantity, sum(line_total) AS amount
FROM silver_order_items
SEMI JOIN silver_orders USING (order_id)
SEMI JOIN silver_products USING (product_id)
GROUP BY order_id, product_id, event_id
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY max(event_timestamp) DESC NULLS LAST, event_id DESC
) = 1
