WITH counted AS (
    SELECT 'silver_orders' AS table_name, count(*) AS total, MAP {
        'not_null event_id': total - count(event_id),
        'unique_key event_id': total - count(DISTINCT event_id),
        'not_null order_id': total - count(order_id),
        'non_negative order_total': total - count(*) FILTER (order_total >= 0),
        'referential_integrity customer_id':
            count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM silver_customers)),
        'referential_integrity store_id': count(*) FILTER (store_id NOT IN (SELECT store_id FROM silver_stores))
    } AS failures
    FROM silver_orders
    UNION ALL
    SELECT 'silver_order_items', count(*) AS total, MAP {
        'not_null event_id': total - count(event_id),
        'unique_key event_id_order_item_id': total - count(DISTINCT (event_id, order_item_id)),
        'not_null order_id': total - count(order_id),
        'not_null order_item_id': total - count(order_item_id),
        'non_negative quantity': total - count(*) FILTER (quantity >= 0),
        'non_negative unit_price': total - count(*) FILTER (unit_price >= 0),
        'non_negative line_total': total - count(*) FILTER (line_total >= 0),
        'referential_integrity product_id': count(*) FILTER (product_id NOT IN (SELECT product_id FROM silver_products))
    }
    FROM silver_order_items
    UNION ALL
    SELECT 'silver_inventory_movements', count(*) AS total, MAP {
        'not_null event_id': total - count(event_id),
        'unique_key event_id': total - count(DISTINCT event_id),
        'not_null inventory_event_id': total - count(inventory_event_id),
        'non_negative stock_on_hand_after': total - count(*) FILTER (stock_on_hand_after >= 0),
        'non_negative reserved_stock_after': total - count(*) FILTER (reserved_stock_after >= 0),
        'non_negative reorder_point': total - count(*) FILTER (reorder_point >= 0),
        'non_negative safety_stock': total - count(*) FILTER (safety_stock >= 0),
        'allowed_values location_type': total - count(*) FILTER (location_type IN ('warehouse', 'store')),
        'referential_integrity product_id': count(*) FILTER (product_id NOT IN (SELECT product_id FROM silver_products))
    }
    FROM silver_inventory_movements
    UNION ALL
    SELECT 'silver_shipments', count(*) AS total, MAP {
        'not_null event_id': total - count(event_id),
        'unique_key event_id': total - count(DISTINCT event_id),
        'not_null shipment_id': total - count(shipment_id),
        'non_negative quantity': total - count(*) FILTER (quantity >= 0),
        'non_negative delay_days': total - count(*) FILTER (delay_days >= 0),
        'allowed_values shipment_status':
            total - count(*) FILTER (shipment_status IN ('created', 'in_transit', 'delivered', 'delayed')),
        'allowed_values shipment_type':
            total - count(*) FILTER (shipment_type IN ('supplier_to_warehouse', 'warehouse_to_store')),
        'referential_integrity product_id': count(*) FILTER (product_id NOT IN (SELECT product_id FROM silver_products))
    }
    FROM silver_shipments
    UNION ALL
    SELECT 'silver_supplier_performance', count(*) AS total, MAP {
        'not_null event_id': total - count(event_id),
        'unique_key event_id': total - count(DISTINCT event_id),
        'not_null performance_id': total - count(performance_id),
        'non_negative avg_delay_days': total - count(*) FILTER (avg_delay_days >= 0),
        'non_negative fulfilled_quantity': total - count(*) FILTER (fulfilled_quantity >= 0),
        'non_negative rejected_quantity': total - count(*) FILTER (rejected_quantity >= 0),
        'numeric_range on_time_delivery_rate': total - count(*) FILTER (on_time_delivery_rate BETWEEN 0 AND 1),
        'numeric_range defect_rate': total - count(*) FILTER (defect_rate BETWEEN 0 AND 1),
        'numeric_range risk_score': total - count(*) FILTER (risk_score BETWEEN 0 AND 1),
        'referential_integrity supplier_id':
            count(*) FILTER (supplier_id NOT IN (SELECT supplier_id FROM silver_suppliers)),
        'referential_integrity product_id': count(*) FILTER (product_id NOT IN (SELECT product_id FROM silver_products))
    }
    FROM silver_supplier_performance
), typed_ids AS (
    SELECT 'silver_inventory_movements' AS table_name, 'location_id' AS field, location_type, location_id
    FROM silver_inventory_movements
    UNION ALL SELECT 'silver_shipments', 'source_id', source_type, source_id FROM silver_shipments
    UNION ALL SELECT 'silver_shipments', 'destination_id', destination_type, destination_id FROM silver_shipments
), places AS (
    SELECT location_type, location_id FROM stock_locations
    UNION ALL SELECT 'supplier', supplier_id FROM silver_suppliers
), outcomes AS (
    SELECT table_name, unnest(map_keys(failures)) AS rule, unnest(map_values(failures)) AS failed, total FROM counted
    UNION ALL SELECT table_name, 'table_exists', 0, 1 FROM counted
    UNION ALL SELECT table_name, 'row_count', IF(total = 0, 1, 0), total FROM counted
    UNION ALL
    SELECT table_name, 'conditional_referential_integrity ' || field || '_' || location_type,
        count(*) - count(places.location_id), count(*)
    FROM typed_ids
    LEFT JOIN places USING (location_type, location_id)
    GROUP BY ALL
)
SELECT table_name, split_part(rule, ' ', 1) AS rule_type, split_part(rule, ' ', 2) AS column_name,
    'critical' AS severity, IF(failed = 0, 'PASS', 'FAIL') AS status, failed AS failed_count, total AS total_count
FROM outcomes
