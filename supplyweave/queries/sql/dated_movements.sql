-- The movements that have a time, with the stock status that each leaves behind.
SELECT *,
    row_number() OVER (ORDER BY eventhub_enqueued_timestamp, eventhub_partition, eventhub_offset) AS arrival,
    stock_on_hand_after - reserved_stock_after AS available_stock,
    CASE WHEN stock_on_hand_after <= safety_stock THEN 'critical'
        WHEN stock_on_hand_after <= reorder_point THEN 'reorder' ELSE 'healthy' END AS inventory_status
FROM silver_inventory_movements
WHERE event_timestamp IS NOT NULL
