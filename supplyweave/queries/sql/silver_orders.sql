SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id,
    order_id, customer_id, store_id, order_channel, order_status, payment_method, currency, order_total,
    COLUMNS('^eventhub_'), sha256(concat_ws('||', event_id, order_id)) AS event_record_hash
FROM judged_orders
WHERE is_first AND failed = []
