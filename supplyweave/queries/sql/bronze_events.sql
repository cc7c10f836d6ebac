-- The four bronze tables together, without their load time.
SELECT table_name, msg_key AS event_key, raw_payload, COLUMNS('^eventhub_'),
    msg_timestamp_type AS eventhub_timestamp_type, _event_type, 'azure_event_hubs' AS _source_system
FROM feed_messages
JOIN (
    VALUES ('order_feed', 'orders_events_raw', 'order_created'),
        ('inventory_feed', 'inventory_events_raw', 'inventory_updated'),
        ('shipment_feed', 'shipment_events_raw', 'shipment_created'),
        ('performance_feed', 'supplier_performance_events_raw', 'supplier_performance')
) AS feeds (feed, table_name, _event_type) USING (feed)
