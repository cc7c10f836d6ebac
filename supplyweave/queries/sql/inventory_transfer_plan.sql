WITH spares AS (
    SELECT product_id, sum(greatest(available_stock::BIGINT - reorder_point, 0)) AS spare
    FROM graph_edges_stocks
    WHERE location_type = 'warehouse'
    GROUP BY ALL
), needs AS (
    SELECT product_id, location_id AS store_id, replenishment_priority,
        reorder_point::BIGINT - stock_on_hand_after AS need
    FROM graph_edges_stocks
    WHERE location_type = 'store' AND need > 0
), queue AS (
    SELECT *, sum(need) OVER (
        PARTITION BY product_id ORDER BY replenishment_priority != 'urgent', need DESC, store_id
    ) - need AS ahead
    FROM needs
)
SELECT product_id, store_id, replenishment_priority, need,
    least(need, greatest(coalesce(spare, 0) - ahead, 0))::BIGINT AS transfer_quantity,
    need - transfer_quantity AS unmet_quantity
FROM queue
LEFT JOIN spares USING (product_id)
