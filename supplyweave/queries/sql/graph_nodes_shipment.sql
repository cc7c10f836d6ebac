SELECT shipment_id, product_id, shipment_type, shipment_status, carrier, source_type, source_id, destination_type,
    destination_id, quantity, is_delayed, delay_days, delay_severity, impact_band, recommended_action,
    estimated_shipment_retail_value, estimated_shipment_cost_value
FROM shipment_delay_impact
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
