SELECT * EXCLUDE (landed_updated_at, failed_columns),
    CASE WHEN reliability_score < 0.80 THEN 'high' WHEN reliability_score < 0.90 THEN 'medium' ELSE 'low' END
        AS supplier_risk_band
FROM cleaned_suppliers
WHERE failed_columns = ''
QUALIFY row_number() OVER (
    PARTITION BY supplier_id
    ORDER BY updated_at DESC, supplier_name DESC, country DESC, region DESC, supplier_type DESC, lead_time_days DESC,
        reliability_score DESC, quality_score DESC, contract_start_date DESC, contract_end_date DESC,
        preferred_supplier_flag DESC, created_at DESC
) = 1
