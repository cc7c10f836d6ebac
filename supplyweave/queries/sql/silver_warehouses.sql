SELECT * EXCLUDE (landed_updated_at, failed_columns),
    CASE WHEN current_utilization_pct >= 0.85 THEN 'high' WHEN current_utilization_pct >= 0.60 THEN 'medium'
        ELSE 'low' END AS utilization_band
FROM cleaned_warehouses
WHERE failed_columns = ''
QUALIFY row_number() OVER (
    PARTITION BY warehouse_id
    ORDER BY updated_at DESC, warehouse_name DESC, country DESC, city DESC, region DESC, capacity_units DESC,
        current_utilization_pct DESC, created_at DESC
) = 1
