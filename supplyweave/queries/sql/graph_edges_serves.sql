SELECT DISTINCT serving_warehouse_id AS warehouse_id, store_id,
    warehouse_utilization_pct, warehouse_utilization_band, store_region
FROM store_replenishment
WHERE serving_warehouse_id IN (SELECT warehouse_id FROM silver_warehouses)
    AND store_id IN (SELECT store_id FROM silver_stores)
