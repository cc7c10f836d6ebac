WITH counted AS (
    SELECT 'product_demand_summary' AS table_name, count(*) AS total, MAP {
        'not_null product_id': total - count(product_id),
        'unique_key product_id': total - count(DISTINCT product_id),
        'allowed_values demand_band': total - count(*) FILTER (demand_band IN ('high', 'medium', 'low')),
        'non_negative order_count': count(*) FILTER (order_count < 0),
        'non_negative customer_count': count(*) FILTER (customer_count < 0),
        'non_negative total_quantity_sold': count(*) FILTER (total_quantity_sold < 0),
        'non_negative total_revenue': count(*) FILTER (total_revenue < 0)
    } AS failures
    FROM product_demand_summary
    UNION ALL
    SELECT 'store_sales_summary', count(*) AS total, MAP {
        'not_null store_id': total - count(store_id),
        'allowed_values store_performance_band':
            total - count(*) FILTER (store_performance_band IN ('high', 'medium', 'low')),
        'non_negative order_count': count(*) FILTER (order_count < 0),
        'non_negative customer_count': count(*) FILTER (customer_count < 0),
        'non_negative total_items_sold': count(*) FILTER (total_items_sold < 0),
        'non_negative total_revenue': count(*) FILTER (total_revenue < 0)
    }
    FROM store_sales_summary
    UNION ALL
    SELECT 'customer_order_summary', count(*) AS total, MAP {
        'not_null customer_id': total - count(customer_id),
        'unique_key customer_id': total - count(DISTINCT customer_id),
        'allowed_values customer_value_band':
            total - count(*) FILTER (customer_value_band IN ('high_value', 'medium_value', 'low_value')),
        'non_negative order_count': count(*) FILTER (order_count < 0),
        'non_negative total_items_purchased': count(*) FILTER (total_items_purchased < 0),
        'non_negative total_spend': count(*) FILTER (total_spend < 0)
    }
    FROM customer_order_summary
    UNION ALL
    SELECT 'store_replenishment', count(*) AS total, MAP {
        'not_null store_id': total - count(store_id),
        'not_null product_id': total - count(product_id),
        'not_null serving_warehouse_id': total - count(serving_warehouse_id),
        'allowed_values replenishment_priority':
            total - count(*) FILTER (replenishment_priority IN ('urgent', 'planned', 'monitor_delay', 'normal')),
        'allowed_values warehouse_action': total - count(*) FILTER (warehouse_action IN (
            'rebalance_or_expedite_from_alternate_warehouse', 'replenish_from_serving_warehouse',
            'schedule_replenishment', 'track_inbound_shipment', 'no_action'
        )),
        'non_negative stock_on_hand_after': count(*) FILTER (stock_on_hand_after < 0),
        'non_negative available_stock': count(*) FILTER (available_stock < 0),
        'non_negative replenishment_gap': count(*) FILTER (replenishment_gap < 0)
    }
    FROM store_replenishment
    UNION ALL
    SELECT 'entity_health', count(*) AS total, MAP {
        'not_null entity_type': total - count(entity_type),
        'not_null entity_id': total - count(entity_id),
        'not_null entity_name': total - count(entity_name),
        'unique_key entity_type_entity_id': total - count(DISTINCT (entity_type, entity_id)),
        'allowed_values entity_type':
            total - count(*) FILTER (entity_type IN ('product', 'supplier', 'store', 'warehouse')),
        'allowed_values risk_band': total - count(*) FILTER (risk_band IN ('high', 'medium', 'low')),
        'numeric_range health_score': total - count(*) FILTER (health_score BETWEEN 0 AND 100)
    }
    FROM entity_health
), outcomes AS (
    SELECT table_name, unnest(map_keys(failures)) AS rule, unnest(map_values(failures)) AS failed, total FROM counted
    UNION ALL SELECT table_name, 'table_exists', 0, 1 FROM counted
    UNION ALL SELECT table_name, 'row_count', IF(total = 0, 1, 0), total FROM counted
)
SELECT table_name, split_part(rule, ' ', 1) AS rule_type, split_part(rule, ' ', 2) AS column_name,
    'critical' AS severity, IF(failed = 0, 'PASS', 'FAIL') AS status, failed AS failed_count, total AS total_count
FROM outcomes
