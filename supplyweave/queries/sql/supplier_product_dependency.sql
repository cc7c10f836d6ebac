WITH sales AS (
    SELECT product_id, sum(quantity)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue,
        count(*) AS order_line_count, max(event_timestamp) AS latest_order_event_timestamp
    FROM silver_order_items
    GROUP BY ALL
)
SELECT product_id, product_name, category, sub_category, brand, supplier_id, active_flag, unit_price, unit_cost,
    gross_margin, gross_margin_pct, record.supplier_name, record.country AS supplier_country,
    record.region AS supplier_region, record.supplier_type, record.preferred_supplier_flag,
    sales.* EXCLUDE (product_id), computed_supplier_risk_score, risk_band, primary_risk_reason,
    CASE WHEN risk_band = 'high' AND sales.total_revenue > 0 THEN 'critical' ELSE coalesce(risk_band, 'low') END
        AS dependency_risk_band
FROM silver_products
LEFT JOIN silver_suppliers AS record USING (supplier_id)
LEFT JOIN sales USING (product_id)
LEFT JOIN supplier_risk_score USING (supplier_id)
