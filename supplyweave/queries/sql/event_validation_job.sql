WITH outcomes AS (
    SELECT 'validate_bronze_events' AS task_key, 2 AS task_order, status FROM dq_bronze_events
    UNION ALL SELECT 'validate_silver_events', 3, status FROM dq_silver_events
    UNION ALL SELECT 'validate_gold_tables', 4, status FROM dq_gold_supply
    UNION ALL SELECT 'validate_gold_tables', 4, status FROM dq_gold_demand
), gates AS (
    SELECT task_key, task_order, count(*) AS rules, count(*) FILTER (status = 'FAIL') AS failed,
        task_order > (SELECT min(task_order) FROM outcomes WHERE status = 'FAIL') AS skipped
    FROM outcomes
    GROUP BY task_key, task_order
)
SELECT task_key, task_order,
    CASE WHEN skipped THEN 'SKIPPED' WHEN failed > 0 THEN 'FAILED' ELSE 'SUCCEEDED' END AS task_status,
    IF(skipped, NULL, rules) AS rule_count, IF(skipped, NULL, failed) AS failed_rule_count
FROM gates
UNION ALL SELECT 'run_update', 1, 'SUCCEEDED', NULL, NULL
