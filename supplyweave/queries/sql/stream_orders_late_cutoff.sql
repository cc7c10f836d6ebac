WITH runs AS (
    SELECT strftime(msg_timestamp, '%Y-%m') AS run_month, max(event_timestamp) AS newest FROM judged_orders GROUP BY ALL
), cutoffs AS (
    SELECT run_month,
        date_trunc('millisecond', max(newest) OVER (ORDER BY run_month ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))
            - INTERVAL 10 MINUTE AS cutoff
    FROM runs
)
SELECT event_id, event_timestamp, order_id, customer_id, store_id, order_total,
    eventhub_partition, eventhub_offset, run_month
FROM judged_orders
JOIN cutoffs ON run_month = strftime(msg_timestamp, '%Y-%m')
WHERE (event_timestamp <= cutoff) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1 AND failed = []
