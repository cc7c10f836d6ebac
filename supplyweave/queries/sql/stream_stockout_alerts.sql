WITH followed AS (
    SELECT *
    FROM dated_movements
    QUALIFY event_timestamp
        = max(event_timestamp) OVER (PARTITION BY product_id, location_type, location_id ORDER BY arrival)
)
SELECT event_id, product_id, location_type, location_id, event_timestamp, stock_on_hand_after, safety_stock,
    lag(inventory_status) OVER (PARTITION BY product_id, location_type, location_id ORDER BY arrival) AS previous_status
FROM followed
QUALIFY inventory_status = 'critical' AND previous_status IS DISTINCT FROM 'critical'
