-- Every order message with its payload fields and the outcome of each rule.
SELECT *,
    payload ->> 'order_id' AS order_id,
    payload ->> 'customer_id' AS customer_id,
    payload ->> 'store_id' AS store_id,
    payload ->> 'order_channel' AS order_channel,
    payload ->> 'order_status' AS order_status,
    payload ->> 'payment_method' AS payment_method,
    payload ->> 'currency' AS currency,
    TRY_CAST((payload -> 'order_total')::VARCHAR AS DOUBLE) AS order_total,
    arrival = min(arrival) OVER (PARTITION BY event_id) AS is_first,
    MAP {
        'valid_event_id': event_id IS NOT NULL,
        'valid_order_id': order_id IS NOT NULL,
        'valid_customer_id': customer_id IS NOT NULL,
        'valid_store_id': store_id IS NOT NULL,
        'valid_order_total': order_total >= 0,
        'valid_event_type': event_type = 'order_created'
    } AS rules,
    [name FOR name IN map_keys(rules) IF rules[name] IS NOT TRUE] AS failed
FROM feed_messages
WHERE feed = 'order_feed'
