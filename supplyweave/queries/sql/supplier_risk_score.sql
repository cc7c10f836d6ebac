WITH scorecards AS (
    SELECT supplier_id,
        avg(on_time_delivery_rate) AS avg_on_time_delivery_rate,
        avg(defect_rate) AS avg_defect_rate,
        avg(avg_delay_days) AS avg_delay_days,
        avg(risk_score) AS avg_source_risk_score,
        sum(fulfilled_quantity)::BIGINT AS total_fulfilled_quantity,
        sum(rejected_quantity)::BIGINT AS total_rejected_quantity,
        count(*) AS performance_observation_count,
        max(event_timestamp) AS latest_performance_event_timestamp
    FROM silver_supplier_performance
    GROUP BY ALL
), assortment AS (
    SELECT supplier_id, count(*) AS product_count FROM silver_products GROUP BY ALL
), sales AS (
    SELECT supplier_id,
        sum(quantity)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue, count(*) AS order_line_count
    FROM silver_order_items
    JOIN silver_products USING (product_id)
    GROUP BY ALL
)
SELECT scorecards.*, supplier_name, country, region, supplier_type, lead_time_days, reliability_score, quality_score,
    preferred_supplier_flag, supplier_risk_band, product_count, total_units_sold, total_revenue, order_line_count,
    0.30 * (1 - avg_on_time_delivery_rate) + 0.25 * avg_defect_rate + 0.20 * least(avg_delay_days / 15, 1)
        + 0.15 * (1 - reliability_score) + 0.10 * (1 - quality_score) AS computed_supplier_risk_score,
    CASE WHEN computed_supplier_risk_score >= 0.60 THEN 'high' WHEN computed_supplier_risk_score >= 0.30 THEN 'medium'
        ELSE 'low' END AS risk_band,
    CASE
        WHEN avg_on_time_delivery_rate < 0.80 THEN 'poor_on_time_delivery'
        WHEN avg_defect_rate > 0.05 THEN 'high_defect_rate'
        WHEN avg_delay_days > 5 THEN 'high_average_delay'
        WHEN reliability_score < 0.80 THEN 'low_supplier_reliability'
        WHEN quality_score < 0.80 THEN 'low_quality_score'
        ELSE 'healthy'
    END AS primary_risk_reason
FROM scorecards
LEFT JOIN silver_suppliers USING (supplier_id)
LEFT JOIN assortment USING (supplier_id)
LEFT JOIN sales USING (supplier_id)
