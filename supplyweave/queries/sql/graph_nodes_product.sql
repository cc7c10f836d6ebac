WITH stock AS (
    SELECT product_id, count(DISTINCT location_id) AS stockout_location_count,
        count(*) FILTER (stockout_risk_band = 'high') AS high_stockout_location_count,
        arg_min(stockout_risk_band, mildness) AS highest_stockout_risk_band,
        arg_min(inventory_status, mildness) AS sample_inventory_status,
        arg_min(recommended_action, mildness) AS sample_stockout_action
    FROM (SELECT *, list_position(['high', 'medium', 'low'], stockout_risk_band) AS mildness FROM stockout_risk)
    GROUP BY ALL
)
SELECT product_id, record.product_name, record.category, record.sub_category, record.brand, record.supplier_id,
    unit_price, unit_cost, gross_margin, gross_margin_pct, record.active_flag,
    demand_band, total_quantity_sold, total_revenue, stock.* EXCLUDE (product_id)
FROM silver_products AS record
LEFT JOIN product_demand_summary USING (product_id)
LEFT JOIN stock USING (product_id)
