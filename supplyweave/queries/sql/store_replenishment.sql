WITH stock AS (
    SELECT location_id AS store_id, * FROM inventory_position WHERE location_type = 'store'
), risk AS (
    SELECT location_id AS store_id, product_id, stockout_risk_band, replenishment_gap, total_outflow_quantity,
        total_inflow_quantity, movement_event_count, last_movement_timestamp
    FROM stockout_risk
    WHERE location_type = 'store'
), inbound AS (
    SELECT destination_id AS store_id, product_id, count(*) AS inbound_shipment_count,
        count(*) FILTER (is_delayed) AS delayed_inbound_shipment_count,
        count(*) FILTER (impact_band IN ('high', 'critical')) AS high_impact_inbound_delay_count
    FROM shipment_delay_impact
    WHERE destination_type = 'store'
    GROUP BY ALL
), sales AS (
    SELECT store_id, sum(total_revenue) AS store_total_revenue,
        sum(total_items_sold)::BIGINT AS store_total_items_sold, sum(order_count)::BIGINT AS store_order_count
    FROM store_sales_summary
    GROUP BY ALL
)
SELECT store_id, product_id, store_name, shop.country AS store_country, shop.city AS store_city,
    shop.region AS store_region, store_type, store_size_band,
    serving_warehouse_id, warehouse_name AS serving_warehouse_name, depot.country AS warehouse_country,
    depot.city AS warehouse_city, depot.region AS warehouse_region, capacity_units AS warehouse_capacity_units,
    current_utilization_pct AS warehouse_utilization_pct, utilization_band AS warehouse_utilization_band,
    product_name, category, sub_category, brand, supplier_id, stock_on_hand_after, reserved_stock_after,
    available_stock, reorder_point, safety_stock, inventory_status, inventory_value_at_cost,
    inventory_value_at_retail, latest_inventory_event_timestamp,
    risk.* EXCLUDE (store_id, product_id), inbound.* EXCLUDE (store_id, product_id), sales.* EXCLUDE (store_id),
    CASE
        WHEN stockout_risk_band = 'high' THEN 'urgent'
        WHEN stockout_risk_band = 'medium' THEN 'planned'
        WHEN high_impact_inbound_delay_count > 0 THEN 'monitor_delay'
        ELSE 'normal'
    END AS replenishment_priority,
    CASE replenishment_priority
        WHEN 'urgent' THEN IF(
            utilization_band = 'high',
            'rebalance_or_expedite_from_alternate_warehouse',
            'replenish_from_serving_warehouse'
        )
        WHEN 'planned' THEN 'schedule_replenishment'
        WHEN 'monitor_delay' THEN 'track_inbound_shipment'
        ELSE 'no_action'
    END AS warehouse_action
FROM stock
JOIN risk USING (store_id, product_id)
LEFT JOIN inbound USING (store_id, product_id)
LEFT JOIN sales USING (store_id)
LEFT JOIN silver_stores AS shop USING (store_id)
LEFT JOIN silver_warehouses AS depot USING (warehouse_id)
