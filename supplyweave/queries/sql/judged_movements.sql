-- Every inventory message with its payload fields and the outcome of each rule.
SELECT *,
    payload ->> 'inventory_event_id' AS inventory_event_id,
    payload ->> 'product_id' AS product_id,
    payload ->> 'location_type' AS location_type,
    payload ->> 'location_id' AS location_id,
    payload ->> 'movement_type' AS movement_type,
    TRY_CAST(regexp_extract((payload -> 'quantity_change')::VARCHAR, '^-?\d+$') AS INT) AS quantity_change,
    TRY_CAST(regexp_extract((payload -> 'stock_on_hand_after')::VARCHAR, '^-?\d+$') AS INT) AS stock_on_hand_after,
    TRY_CAST(regexp_extract((payload -> 'reserved_stock_after')::VARCHAR, '^-?\d+$') AS INT) AS reserved_stock_after,
    TRY_CAST(regexp_extract((payload -> 'reorder_point')::VARCHAR, '^-?\d+$') AS INT) AS reorder_point,
    TRY_CAST(regexp_extract((payload -> 'safety_stock')::VARCHAR, '^-?\d+$') AS INT) AS safety_stock,
    arrival = min(arrival) OVER (PARTITION BY event_id) AS is_first,
    MAP {
        'valid_event_id': event_id IS NOT NULL,
        'valid_inventory_event_id': inventory_event_id IS NOT NULL,
        'valid_product_id': product_id IS NOT NULL,
        'valid_location_id': location_id IS NOT NULL,
        'valid_movement_type': movement_type IS NOT NULL,
        'valid_location_type': location_type IN ('warehouse', 'store'),
        'valid_stock_on_hand_after': stock_on_hand_after >= 0,
        'valid_reserved_stock_after': reserved_stock_after >= 0,
        'valid_reorder_point': reorder_point >= 0,
        'valid_safety_stock': safety_stock >= 0,
        'valid_event_type': event_type = 'inventory_updated'
    } AS rules,
    [name FOR name IN map_keys(rules) IF rules[name] IS NOT TRUE] AS failed
FROM feed_messages
WHERE feed = 'inventory_feed'
