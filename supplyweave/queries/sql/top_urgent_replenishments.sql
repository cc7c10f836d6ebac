SELECT row_number() OVER (ORDER BY reorder_point DESC, store_id, product_id)::INTEGER AS rank_no, *
FROM risk_urgent_replenishment
WHERE replenishment_priority = 'urgent'
QUALIFY rank_no <= 20
