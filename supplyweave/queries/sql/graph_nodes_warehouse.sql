WITH service AS (
    SELECT serving_warehouse_id AS warehouse_id, warehouse_utilization_pct, warehouse_utilization_band,
        count(DISTINCT store_id) AS served_store_count
    FROM store_replenishment
    GROUP BY ALL
)
SELECT warehouse_id, warehouse_name, country AS warehouse_country, city AS warehouse_city, region AS warehouse_region,
    capacity_units, service.* EXCLUDE (warehouse_id)
FROM silver_warehouses
LEFT JOIN service USING (warehouse_id)
