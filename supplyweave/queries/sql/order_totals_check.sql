SELECT event_id, header.order_id, order_total, coalesce(sum(line_total), 0) AS lines_total,
    count(order_item_id) AS line_count,
    count(order_item_id) FILTER (
        unit_price IS NULL OR discount_pct IS NULL
        OR abs(line_total - quantity * unit_price * (1 - discount_pct)) > 0.006
    ) AS bad_line_count,
    abs(order_total - lines_total) <= 0.006 AS total_matches
FROM silver_orders AS header
LEFT JOIN silver_order_items USING (event_id)
GROUP BY event_id, header.order_id, order_total
HAVING bad_line_count > 0 OR NOT total_matches
