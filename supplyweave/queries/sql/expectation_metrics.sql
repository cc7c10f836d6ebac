WITH judged AS (
    SELECT 'silver_orders' AS table_name, rules, is_first FROM judged_orders
    UNION ALL SELECT 'silver_order_items', rules, is_first FROM judged_order_items
    UNION ALL SELECT 'silver_inventory_movements', rules, is_first FROM judged_movements
    UNION ALL SELECT 'silver_shipments', rules, is_first FROM judged_shipments
    UNION ALL SELECT 'silver_supplier_performance', rules, is_first FROM judged_scorecards
), outcomes AS (
    SELECT table_name, unnest(map_keys(rules)) AS rule_name, unnest(map_values(rules)) AS passed
    FROM judged
    WHERE is_first
)
SELECT table_name, rule_name,
    count(*) FILTER (passed) AS passed_count, count(*) FILTER (passed IS NOT TRUE) AS failed_count
FROM outcomes
GROUP BY ALL
