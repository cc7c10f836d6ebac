SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id,
    order_id, customer_id, store_id, order_item_id, product_id, quantity, unit_price, discount_pct, line_total,
    COLUMNS('^eventhub_'), sha256(concat_ws('||', event_id, order_item_id)) AS order_item_record_hash
FROM judged_order_items
WHERE is_first AND failed = []
