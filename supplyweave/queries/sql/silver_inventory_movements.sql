SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id,
    inventory_event_id, product_id, location_type, location_id, movement_type, quantity_change,
    stock_on_hand_after, reserved_stock_after, reorder_point, safety_stock, COLUMNS('^eventhub_'),
    sha256(concat_ws('||', event_id, inventory_event_id, product_id, location_type, location_id))
        AS inventory_record_hash
FROM judged_movements
WHERE is_first AND failed = []
