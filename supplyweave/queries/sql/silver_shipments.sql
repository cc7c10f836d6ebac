SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id,
    shipment_id, shipment_type, source_type, source_id, destination_type, destination_id, product_id, quantity,
    shipment_date, expected_delivery_date, actual_delivery_date, shipment_status, carrier, delay_days,
    COLUMNS('^eventhub_'),
    sha256(concat_ws('||', event_id, shipment_id, product_id, source_id, destination_id)) AS shipment_record_hash
FROM judged_shipments
WHERE is_first AND failed = []
