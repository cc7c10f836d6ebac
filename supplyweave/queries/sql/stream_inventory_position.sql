SELECT product_id, location_type, location_id, event_id, event_timestamp,
    stock_on_hand_after, reserved_stock_after, available_stock, reorder_point, safety_stock, inventory_status
FROM dated_movements
QUALIFY row_number() OVER (
    PARTITION BY product_id, location_type, location_id ORDER BY event_timestamp DESC, arrival DESC
) = 1
