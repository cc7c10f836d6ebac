SELECT event_id, product_id, product_name, category, sub_category, brand, supplier_id, unit_price, unit_cost,
    active_flag, location_type, location_id, location_name, location_country, location_city, location_region,
    location_subtype, serving_warehouse_id, movement_type, quantity_change, stock_on_hand_after, reserved_stock_after,
    available_stock, reorder_point, safety_stock, inventory_status,
    stock_on_hand_after * unit_cost AS inventory_value_at_cost,
    stock_on_hand_after * unit_price AS inventory_value_at_retail,
    event_timestamp AS latest_inventory_event_timestamp
FROM dated_movements
LEFT JOIN silver_products USING (product_id)
LEFT JOIN stock_locations USING (location_type, location_id)
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY product_id, location_type, location_id)
