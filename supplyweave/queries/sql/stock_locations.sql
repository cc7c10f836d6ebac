-- Stores and warehouses as one dimension.
SELECT 'store' AS location_type, store_id AS location_id, store_name AS location_name, country AS location_country,
    city AS location_city, region AS location_region, store_type AS location_subtype,
    warehouse_id AS serving_warehouse_id
FROM silver_stores
UNION ALL
SELECT 'warehouse', warehouse_id, warehouse_name, country, city, region, utilization_band, NULL
FROM silver_warehouses
