-- The senders' schema: each field's feed, parent object, type, and the pattern or limits of its values.
WITH envelopes (feed, event_type, source_systems) AS (
    VALUES ('order_feed', 'order_created', 'ecommerce|pos'),
        ('inventory_feed', 'inventory_updated', 'warehouse_management_system|store_inventory_system|pos|ecommerce'),
        ('shipment_feed', 'shipment_created',
            'transport_management_system|supplier_portal|warehouse_management_system'),
        ('performance_feed', 'supplier_performance',
            'supplier_management_system|procurement_system|quality_management_system')
), texts (feed, parent, names, pattern) AS (
    VALUES ('order_feed', 'payload', ['order_id', 'customer_id', 'store_id'], NULL),
        ('order_feed', 'payload', ['order_channel'], 'store|ecommerce|mobile_app'),
        ('order_feed', 'payload', ['order_status'], 'created|paid|cancelled'),
        ('order_feed', 'payload', ['payment_method'], 'card|invoice|wallet|gift_card'),
        ('order_feed', 'payload', ['currency'], 'SEK|EUR|USD|GBP'),
        ('order_feed', 'item', ['order_item_id', 'product_id'], NULL),
        ('inventory_feed', 'payload', ['inventory_event_id', 'product_id', 'location_id'], NULL),
        ('inventory_feed', 'payload', ['location_type'], 'warehouse|store'),
        ('inventory_feed', 'payload', ['movement_type'],
            'sale|return|replenishment|shipment_out|shipment_in|adjustment|damage|reservation|reservation_release'),
        ('shipment_feed', 'payload', ['shipment_id', 'source_id', 'destination_id', 'product_id'], NULL),
        ('shipment_feed', 'payload', ['shipment_date', 'expected_delivery_date', 'actual_delivery_date'], NULL),
        ('shipment_feed', 'payload', ['shipment_type'], 'supplier_to_warehouse|warehouse_to_store'),
        ('shipment_feed', 'payload', ['source_type'], 'supplier|warehouse'),
        ('shipment_feed', 'payload', ['destination_type'], 'warehouse|store'),
        ('shipment_feed', 'payload', ['shipment_status'], 'created|in_transit|delivered|delayed'),
        ('shipment_feed', 'payload', ['carrier'], 'DHL|PostNord|DB Schenker|Maersk|UPS|FedEx'),
        ('performance_feed', 'payload', ['performance_id', 'supplier_id', 'product_id'], NULL),
        ('performance_feed', 'payload', ['performance_month'], '[0-9]{4}-[0-9]{2}')
    UNION ALL SELECT feed, 'message', ['event_id', 'event_timestamp', 'correlation_id'], NULL FROM envelopes
    UNION ALL SELECT feed, 'message', ['event_version'], '1\.0' FROM envelopes
    UNION ALL SELECT feed, 'message', ['event_type'], event_type FROM envelopes
    UNION ALL SELECT feed, 'message', ['source_system'], source_systems FROM envelopes
), others (feed, parent, names, kind, minimum, maximum) AS (
    VALUES ('order_feed', 'payload', ['order_total'], 'number', 0, NULL),
        ('order_feed', 'payload', ['items'], 'list', NULL, NULL),
        ('order_feed', 'item', ['quantity'], 'integer', 1, NULL),
        ('order_feed', 'item', ['unit_price', 'line_total'], 'number', 0, NULL),
        ('order_feed', 'item', ['discount_pct'], 'number', 0, 1),
        ('inventory_feed', 'payload', ['quantity_change'], 'integer', NULL, NULL),
        ('inventory_feed', 'payload', ['stock_on_hand_after', 'reserved_stock_after'], 'integer', 0, NULL),
        ('inventory_feed', 'payload', ['reorder_point', 'safety_stock'], 'integer', 0, NULL),
        ('shipment_feed', 'payload', ['quantity'], 'integer', 1, NULL),
        ('shipment_feed', 'payload', ['delay_days'], 'integer', 0, NULL),
        ('performance_feed', 'payload', ['on_time_delivery_rate', 'defect_rate', 'risk_score'], 'number', 0, 1),
        ('performance_feed', 'payload', ['avg_delay_days'], 'number', 0, NULL),
        ('performance_feed', 'payload', ['fulfilled_quantity', 'rejected_quantity'], 'integer', 0, NULL)
    UNION ALL SELECT feed, 'message', ['payload'], 'object', NULL, NULL FROM envelopes
)
SELECT * EXCLUDE (names), unnest(names) AS name
FROM (SELECT *, 'text' AS kind FROM texts UNION ALL BY NAME SELECT * FROM others)
