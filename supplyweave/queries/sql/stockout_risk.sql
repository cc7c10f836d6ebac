WITH history AS (
    SELECT product_id, location_type, location_id,
        count(*) AS movement_event_count,
        coalesce(sum(-quantity_change::BIGINT) FILTER (quantity_change < 0), 0)::BIGINT AS total_outflow_quantity,
        coalesce(sum(quantity_change) FILTER (quantity_change > 0), 0)::BIGINT AS total_inflow_quantity,
        avg(quantity_change) AS avg_quantity_change,
        max(event_timestamp) AS last_movement_timestamp
    FROM silver_inventory_movements
    GROUP BY ALL
)
SELECT event_id, product_id, product_name, category, sub_category, brand, supplier_id,
    location_type, location_id, location_name, location_country, location_city, location_region,
    stock_on_hand_after, reserved_stock_after, available_stock, reorder_point, safety_stock, inventory_status,
    movement_event_count, total_outflow_quantity, total_inflow_quantity, avg_quantity_change, last_movement_timestamp,
    CASE inventory_status WHEN 'critical' THEN 'high' WHEN 'reorder' THEN 'medium' ELSE 'low' END AS stockout_risk_band,
    CASE inventory_status WHEN 'critical' THEN 'urgent_replenishment' WHEN 'reorder' THEN 'plan_replenishment'
        ELSE 'monitor' END AS recommended_action,
    greatest(reorder_point - stock_on_hand_after, 0) AS replenishment_gap
FROM inventory_position
JOIN history USING (product_id, location_type, location_id)
