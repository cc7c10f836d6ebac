WITH shelves AS (
    SELECT store_id, sum(stock_on_hand_after)::BIGINT AS total_stock_on_hand,
        sum(available_stock)::BIGINT AS total_available_stock,
        count(*) FILTER (replenishment_priority = 'urgent') AS high_stockout_location_count,
        count(*) FILTER (replenishment_priority = 'planned') AS medium_stockout_location_count,
        count(*) FILTER (replenishment_priority = 'monitor_delay') AS delayed_shipment_count,
        count(*) FILTER (high_impact_inbound_delay_count > 0) AS high_impact_inbound_delay_count,
        sum(store_total_items_sold)::BIGINT AS total_quantity_sold,
        sum(store_total_revenue) AS total_revenue
    FROM store_replenishment
    GROUP BY ALL
)
SELECT 'store' AS entity_type, store_id AS entity_id, store_name AS entity_name, store_type AS entity_category,
    warehouse_id AS related_entity_id, true AS is_active, shelves.* EXCLUDE (store_id),
    CASE WHEN high_stockout_location_count > 0 THEN 40 WHEN high_impact_inbound_delay_count > 0 THEN 55
        WHEN medium_stockout_location_count > 0 THEN 70 ELSE 90 END AS health_score,
    CASE WHEN health_score < 50 THEN 'high' WHEN health_score < 75 THEN 'medium' ELSE 'low' END AS risk_band,
    CASE health_score WHEN 40 THEN 'urgent_replenishment_required' WHEN 55 THEN 'inbound_shipment_delay'
        WHEN 70 THEN 'planned_replenishment_required' ELSE 'healthy' END AS main_risk_reason
FROM silver_stores
LEFT JOIN shelves USING (store_id)
