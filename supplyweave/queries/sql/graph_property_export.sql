SELECT event_id, shipment_id, NULL::VARCHAR AS order_id, product_id, category AS product_category,
    computed_supplier_risk_band AS supplier_risk_band,
    replace(strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_timestamp,
    shipment_date::VARCHAR AS shipment_date,
    expected_delivery_date::VARCHAR AS expected_delivery_date,
    actual_delivery_date::VARCHAR AS actual_delivery_date,
    quantity, is_delayed, nullif(estimated_shipment_retail_value, 'NaN') AS estimated_shipment_retail_value
FROM shipment_delay_impact
