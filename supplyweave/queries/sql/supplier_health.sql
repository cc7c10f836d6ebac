WITH delays AS (
    SELECT supplier_id, count(*) FILTER (is_delayed) AS delayed_shipment_count,
        count(*) FILTER (impact_band IN ('high', 'critical')) AS high_impact_delay_count
    FROM shipment_delay_impact
    GROUP BY ALL
)
SELECT 'supplier' AS entity_type, supplier_id AS entity_id, record.supplier_name AS entity_name,
    record.supplier_type AS entity_category, true AS is_active,
    delayed_shipment_count, high_impact_delay_count, total_revenue,
    CASE risk_band WHEN 'high' THEN 35 WHEN 'medium' THEN 65 ELSE 90 END AS health_score,
    coalesce(risk_band, 'low') AS risk_band,
    coalesce(primary_risk_reason, 'healthy') AS main_risk_reason
FROM silver_suppliers AS record
LEFT JOIN delays USING (supplier_id)
LEFT JOIN supplier_risk_score USING (supplier_id)
