-- Every shipment message with its payload fields and the outcome of each rule.
SELECT *,
    payload ->> 'shipment_id' AS shipment_id,
    payload ->> 'shipment_type' AS shipment_type,
    payload ->> 'source_type' AS source_type,
    payload ->> 'source_id' AS source_id,
    payload ->> 'destination_type' AS destination_type,
    payload ->> 'destination_id' AS destination_id,
    payload ->> 'product_id' AS product_id,
    TRY_CAST(regexp_extract((payload -> 'quantity')::VARCHAR, '^-?\d+$') AS INTEGER) AS quantity,
    try_strptime(payload ->> 'shipment_date', '%Y-%m-%d')::DATE AS shipment_date,
    try_strptime(payload ->> 'expected_delivery_date', '%Y-%m-%d')::DATE AS expected_delivery_date,
    try_strptime(payload ->> 'actual_delivery_date', '%Y-%m-%d')::DATE AS actual_delivery_date,
    payload ->> 'shipment_status' AS shipment_status,
    payload ->> 'carrier' AS carrier,
    TRY_CAST(regexp_extract((payload -> 'delay_days')::VARCHAR, '^-?\d+$') AS INTEGER) AS delay_days,
    arrival = min(arrival) OVER (PARTITION BY event_id) AS is_first,
    MAP {
        'valid_event_id': event_id IS NOT NULL,
        'valid_shipment_id': shipment_id IS NOT NULL,
        'valid_source_id': source_id IS NOT NULL,
        'valid_destination_id': destination_id IS NOT NULL,
        'valid_product_id': product_id IS NOT NULL,
        'valid_event_type': event_type = 'shipment_created',
        'valid_shipment_type': shipment_type IN ('supplier_to_warehouse', 'warehouse_to_store'),
        'valid_source_type': source_type IN ('supplier', 'warehouse'),
        'valid_destination_type': destination_type IN ('warehouse', 'store'),
        'valid_shipment_status': shipment_status IN ('created', 'in_transit', 'delivered', 'delayed'),
        'valid_quantity': quantity > 0,
        'valid_delay_days': delay_days >= 0,
        'valid_supplier_to_warehouse_flow':
            shipment_type != 'supplier_to_warehouse' OR (source_type = 'supplier' AND destination_type = 'warehouse'),
        'valid_warehouse_to_store_flow':
            shipment_type != 'warehouse_to_store' OR (source_type = 'warehouse' AND destination_type = 'store')
    } AS rules,
    [name FOR name IN map_keys(rules) IF rules[name] IS NOT TRUE] AS failed
FROM feed_messages
WHERE feed = 'shipment_feed'
