SELECT event_id, shipment_id, event_timestamp, shipment_type,
    source_type, source_id, origin.location_name AS source_name, origin.location_country AS source_country,
    origin.location_city AS source_city, origin.location_region AS source_region,
    destination_type, destination_id, target.location_name AS destination_name,
    target.location_country AS destination_country, target.location_city AS destination_city,
    target.location_region AS destination_region,
    product_id, product_name, category, sub_category, brand, supplier_id, record.supplier_name,
    record.country AS supplier_country, record.region AS supplier_region, record.supplier_type,
    record.preferred_supplier_flag, record.supplier_risk_band AS master_supplier_risk_band,
    computed_supplier_risk_score, risk_band AS computed_supplier_risk_band, primary_risk_reason,
    quantity, unit_price, unit_cost, shipment_date, expected_delivery_date, actual_delivery_date,
    shipment_status, carrier, delay_days,
    quantity * unit_price AS estimated_shipment_retail_value,
    quantity * unit_cost AS estimated_shipment_cost_value,
    shipment_status = 'delayed' OR delay_days > 0 AS is_delayed,
    CASE WHEN delay_days >= 7 THEN 'severe' WHEN delay_days >= 3 THEN 'moderate' WHEN delay_days >= 1 THEN 'minor'
        ELSE 'none' END AS delay_severity,
    CASE delay_severity
        WHEN 'severe' THEN IF(estimated_shipment_retail_value >= 50000, 'critical', 'high')
        WHEN 'moderate' THEN 'medium'
        WHEN 'minor' THEN 'low'
        ELSE 'none'
    END AS impact_band,
    CASE impact_band
        WHEN 'critical' THEN 'escalate_supplier_and_carrier'
        WHEN 'high' THEN 'expedite_or_reroute'
        WHEN 'medium' THEN 'monitor_and_update_eta'
        WHEN 'low' THEN 'monitor'
        ELSE 'none'
    END AS recommended_action
FROM silver_shipments
LEFT JOIN silver_products USING (product_id)
LEFT JOIN silver_suppliers AS record USING (supplier_id)
LEFT JOIN supplier_risk_score USING (supplier_id)
LEFT JOIN stock_locations AS origin ON origin.location_type = source_type AND origin.location_id = source_id
LEFT JOIN stock_locations AS target ON target.location_type = destination_type AND target.location_id = destination_id
