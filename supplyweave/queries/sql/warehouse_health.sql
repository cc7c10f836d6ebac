WITH shelves AS (
    SELECT serving_warehouse_id AS warehouse_id, sum(stock_on_hand_after)::BIGINT AS total_stock_on_hand,
        sum(available_stock)::BIGINT AS total_available_stock,
        count(*) FILTER (replenishment_priority = 'urgent') AS high_stockout_location_count,
        count(*) FILTER (replenishment_priority = 'planned') AS medium_stockout_location_count,
        count(*) FILTER (high_impact_inbound_delay_count > 0) AS delayed_shipment_count,
        count(*) FILTER (warehouse_action LIKE 'rebalance%') AS high_impact_delay_count
    FROM store_replenishment
    GROUP BY ALL
)
SELECT 'warehouse' AS entity_type, warehouse_id AS entity_id, warehouse_name AS entity_name,
    utilization_band AS entity_category, true AS is_active, shelves.* EXCLUDE (warehouse_id),
    CASE WHEN high_impact_delay_count > 0 THEN 45 WHEN high_stockout_location_count > 0 THEN 55
        WHEN medium_stockout_location_count > 0 THEN 75 ELSE 90 END AS health_score,
    CASE WHEN health_score < 60 THEN 'high' WHEN health_score < 80 THEN 'medium' ELSE 'low' END AS risk_band,
    CASE health_score WHEN 45 THEN 'warehouse_capacity_pressure' WHEN 55 THEN 'served_store_urgent_replenishment'
        WHEN 75 THEN 'served_store_planned_replenishment' ELSE 'healthy' END AS main_risk_reason
FROM silver_warehouses
LEFT JOIN shelves USING (warehouse_id)
