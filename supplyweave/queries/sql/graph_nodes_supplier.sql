SELECT supplier_id, record.supplier_name, record.country, record.region, record.supplier_type,
    record.preferred_supplier_flag, risk_band, computed_supplier_risk_score, primary_risk_reason
FROM silver_suppliers AS record
LEFT JOIN supplier_risk_score USING (supplier_id)
