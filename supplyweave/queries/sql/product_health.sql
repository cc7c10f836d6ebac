WITH stock AS (
    SELECT product_id, sum(stock_on_hand_after)::BIGINT AS total_stock_on_hand,
        sum(available_stock)::BIGINT AS total_available_stock,
        count(*) FILTER (stockout_risk_band = 'high') AS high_stockout_location_count,
        count(*) FILTER (stockout_risk_band = 'medium') AS medium_stockout_location_count
    FROM stockout_risk
    GROUP BY ALL
), delays AS (
    SELECT product_id, count(*) FILTER (is_delayed) AS delayed_shipment_count,
        count(*) FILTER (impact_band IN ('high', 'critical')) AS high_impact_delay_count
    FROM shipment_delay_impact
    GROUP BY ALL
)
SELECT 'product' AS entity_type, product_id AS entity_id, record.product_name AS entity_name,
    record.category AS entity_category, record.supplier_id AS related_entity_id, record.active_flag AS is_active,
    stock.* EXCLUDE (product_id), delays.* EXCLUDE (product_id), total_quantity_sold, total_revenue, demand_band,
    CASE WHEN high_stockout_location_count > 0 THEN 40 WHEN high_impact_delay_count > 0 THEN 50
        WHEN medium_stockout_location_count > 0 THEN 70 ELSE 90 END AS health_score,
    CASE WHEN health_score < 50 THEN 'high' WHEN health_score < 75 THEN 'medium' ELSE 'low' END AS risk_band,
    CASE health_score WHEN 40 THEN 'stockout_risk' WHEN 50 THEN 'shipment_delay' WHEN 70 THEN 'reorder_risk'
        ELSE 'healthy' END AS main_risk_reason
FROM silver_products AS record
LEFT JOIN stock USING (product_id)
LEFT JOIN delays USING (product_id)
LEFT JOIN product_demand_summary USING (product_id)
