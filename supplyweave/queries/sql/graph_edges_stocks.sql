WITH candidates AS (
    SELECT 'store' AS location_type, store_id AS location_id, * FROM store_replenishment
    UNION ALL BY NAME
    SELECT * FROM inventory_position WHERE location_type = 'warehouse'
)
SELECT location_type, location_id, product_id, stock_on_hand_after, available_stock, reorder_point, safety_stock,
    inventory_status, stockout_risk_band, replenishment_priority, warehouse_action
FROM candidates
SEMI JOIN silver_products USING (product_id)
SEMI JOIN stock_locations USING (location_type, location_id)
QUALIFY row_number() OVER (
    PARTITION BY location_type, location_id, product_id
    ORDER BY stock_on_hand_after, available_stock, reorder_point, safety_stock,
        list_position(['high', 'medium', 'low'], stockout_risk_band)
) = 1
