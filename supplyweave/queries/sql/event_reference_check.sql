WITH records AS (
    SELECT location_type AS entity, location_id AS id FROM stock_locations
    UNION ALL SELECT 'supplier', supplier_id FROM silver_suppliers
    UNION ALL SELECT 'product', product_id FROM silver_products
    UNION ALL SELECT 'customer', customer_id FROM silver_customers
), mentions AS (
    SELECT arrival, 'customer_id' AS field, 'customer' AS entity, customer_id AS id FROM judged_orders
    UNION ALL SELECT arrival, 'store_id', 'store', store_id FROM judged_orders
    UNION ALL SELECT arrival, 'product_id', 'product', product_id FROM judged_order_items
    UNION ALL SELECT arrival, 'product_id', 'product', product_id FROM judged_movements
    UNION ALL SELECT arrival, 'product_id', 'product', product_id FROM judged_shipments
    UNION ALL SELECT arrival, 'product_id', 'product', product_id FROM judged_scorecards
    UNION ALL SELECT arrival, 'supplier_id', 'supplier', supplier_id FROM judged_scorecards
    UNION ALL SELECT arrival, 'location_id', location_type, location_id FROM judged_movements
        WHERE location_type IN ('warehouse', 'store')
    UNION ALL SELECT arrival, 'source_id', source_type, source_id FROM judged_shipments
        WHERE source_type IN ('supplier', 'warehouse')
    UNION ALL SELECT arrival, 'destination_id', destination_type, destination_id FROM judged_shipments
        WHERE destination_type IN ('warehouse', 'store')
), violations AS (
    SELECT arrival, 'unknown_' || field AS violation, id AS bad_value
    FROM mentions ANTI JOIN records USING (entity, id)
    WHERE id IS NOT NULL
    UNION ALL
    SELECT arrival, 'wrong_flow', shipment_type
    FROM judged_shipments
    WHERE shipment_type IN ('supplier_to_warehouse', 'warehouse_to_store')
        AND shipment_type IS DISTINCT FROM (source_type || '_to_' || destination_type)
    UNION ALL
    SELECT arrival, 'supplier_mismatch', scorecard.supplier_id
    FROM judged_scorecards AS scorecard JOIN silver_products AS record USING (product_id)
    WHERE scorecard.supplier_id != record.supplier_id
)
SELECT DISTINCT feed, msg_partition, msg_offset, violation, bad_value FROM violations JOIN feed_messages USING (arrival)
