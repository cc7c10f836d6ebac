WITH counted AS (
    SELECT 'silver_suppliers' AS table_name, count(*) AS total, MAP {
        'not_null supplier_id': total - count(supplier_id),
        'unique_key supplier_id': total - count(DISTINCT supplier_id),
        'numeric_range reliability_score': total - count(*) FILTER (reliability_score BETWEEN 0 AND 1),
        'numeric_range quality_score': total - count(*) FILTER (quality_score BETWEEN 0 AND 1),
        'non_negative lead_time_days': total - count(*) FILTER (lead_time_days >= 0)
    } AS failures
    FROM silver_suppliers
    UNION ALL
    SELECT 'silver_products', count(*) AS total, MAP {
        'not_null product_id': total - count(product_id),
        'unique_key product_id': total - count(DISTINCT product_id),
        'non_negative unit_price': total - count(*) FILTER (unit_price >= 0),
        'non_negative unit_cost': total - count(*) FILTER (unit_cost >= 0),
        'non_negative weight_kg': total - count(*) FILTER (weight_kg >= 0),
        'non_negative volume_m3': total - count(*) FILTER (volume_m3 >= 0),
        'referential_integrity supplier_id':
            count(*) FILTER (supplier_id NOT IN (SELECT supplier_id FROM silver_suppliers))
    }
    FROM silver_products
    UNION ALL
    SELECT 'silver_warehouses', count(*) AS total, MAP {
        'not_null warehouse_id': total - count(warehouse_id),
        'unique_key warehouse_id': total - count(DISTINCT warehouse_id),
        'non_negative capacity_units': total - count(*) FILTER (capacity_units >= 0),
        'numeric_range current_utilization_pct': total - count(*) FILTER (current_utilization_pct BETWEEN 0 AND 1)
    }
    FROM silver_warehouses
    UNION ALL
    SELECT 'silver_stores', count(*) AS total, MAP {
        'not_null store_id': total - count(store_id),
        'unique_key store_id': total - count(DISTINCT store_id),
        'non_negative size_sq_m': total - count(*) FILTER (size_sq_m >= 0),
        'referential_integrity warehouse_id':
            count(*) FILTER (warehouse_id NOT IN (SELECT warehouse_id FROM silver_warehouses))
    }
    FROM silver_stores
    UNION ALL
    SELECT 'silver_customers', count(*) AS total, MAP {
        'not_null customer_id': total - count(customer_id),
        'unique_key customer_id': total - count(DISTINCT customer_id)
    }
    FROM silver_customers
), outcomes AS (
    SELECT table_name, unnest(map_keys(failures)) AS rule, unnest(map_values(failures)) AS failed, total FROM counted
    UNION ALL SELECT table_name, 'row_count', IF(total = 0, 1, 0), total FROM counted
)
SELECT table_name, split_part(rule, ' ', 1) AS rule_type, split_part(rule, ' ', 2) AS column_name,
    'critical' AS severity, IF(failed = 0, 'PASS', 'FAIL') AS status, failed AS failed_count, total AS total_count
FROM outcomes
