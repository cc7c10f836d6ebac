-- Every element of every order's item list, with the outcome of each rule.
WITH items AS (
    SELECT * EXCLUDE (is_first, rules, failed),
        unnest(json_extract(payload, '$.items[*]')) AS item,
        generate_subscripts(json_extract(payload, '$.items[*]'), 1) AS place
    FROM judged_orders
)
SELECT *,
    item ->> 'order_item_id' AS order_item_id,
    item ->> 'product_id' AS product_id,
    TRY_CAST(regexp_extract((item -> 'quantity')::VARCHAR, '^-?\d+$') AS INTEGER) AS quantity,
    TRY_CAST((item -> 'unit_price')::VARCHAR AS DOUBLE) AS unit_price,
    TRY_CAST((item -> 'discount_pct')::VARCHAR AS DOUBLE) AS discount_pct,
    TRY_CAST((item -> 'line_total')::VARCHAR AS DOUBLE) AS line_total,
    row_number() OVER (PARTITION BY event_id, order_item_id ORDER BY arrival, place) = 1 AS is_first,
    MAP {
        'valid_event_id': event_id IS NOT NULL,
        'valid_order_id': order_id IS NOT NULL,
        'valid_order_item_id': order_item_id IS NOT NULL,
        'valid_product_id': product_id IS NOT NULL,
        'valid_quantity': quantity > 0,
        'valid_line_total': line_total >= 0
    } AS rules,
    [name FOR name IN map_keys(rules) IF rules[name] IS NOT TRUE] AS failed
FROM items
