WITH counted AS (
    SELECT 'supplier_master' AS table_name, count(*) AS total, MAP {
        'not_null supplier_id': total - count(supplier_id),
        'unique_key supplier_id':
            (SELECT count(*) FROM (SELECT 1 FROM supplier_master GROUP BY supplier_id HAVING count(*) > 1)),
        'numeric_range reliability_score': total - count(*) FILTER (reliability_score BETWEEN 0 AND 1),
        'numeric_range quality_score': total - count(*) FILTER (quality_score BETWEEN 0 AND 1),
        'allowed_values supplier_type':
            total - count(*) FILTER (supplier_type IN ('manufacturer', 'distributor', 'wholesaler'))
    } AS failures
    FROM supplier_master
    UNION ALL
    SELECT 'product_master', count(*) AS total, MAP {
        'not_null product_id': total - count(product_id),
        'unique_key product_id':
            (SELECT count(*) FROM (SELECT 1 FROM product_master GROUP BY product_id HAVING count(*) > 1)),
        'non_negative unit_price': total - count(*) FILTER (unit_price >= 0),
        'non_negative weight_kg': total - count(*) FILTER (weight_kg >= 0),
        'referential_integrity supplier_id':
            (SELECT count(supplier_id) FROM product_master ANTI JOIN supplier_master USING (supplier_id))
    }
    FROM product_master
), outcomes AS (
    SELECT table_name, unnest(map_keys(failures)) AS rule, unnest(map_values(failures)) AS failed, total FROM counted
    UNION ALL SELECT table_name, 'table_exists', 0, 1 FROM counted
    UNION ALL SELECT table_name, 'row_count', IF(total = 0, 1, 0), total FROM counted
)
SELECT table_name, split_part(rule, ' ', 1) AS rule_type, split_part(rule, ' ', 2) AS column_name,
    'warning' AS severity, IF(failed = 0, 'PASS', 'FAIL') AS status, failed AS failed_count, total AS total_count
FROM outcomes
