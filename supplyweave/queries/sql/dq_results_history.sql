WITH runs AS (
    SELECT 1 AS run_number, NULL AS layer, * FROM dq_silver_masters
    UNION ALL SELECT 2, 'bronze', * FROM dq_bronze_events
    UNION ALL SELECT 3, 'silver_events', * FROM dq_silver_events
)
SELECT run_number, table_name, layer, count(*) AS rule_count, count(*) FILTER (status = 'FAIL') AS failed_rule_count,
    sum(failed_count)::BIGINT AS failed_count,
    run_number NOT IN (SELECT run_number FROM runs WHERE status = 'FAIL') AS gate_passed
FROM runs
GROUP BY run_number, table_name, layer
