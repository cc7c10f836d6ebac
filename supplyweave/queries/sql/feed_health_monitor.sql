WITH positions AS (
    SELECT feed, msg_partition, msg_offset, count(*) AS copies,
        max(epoch_us(msg_timestamp) - epoch_us(event_timestamp)) / 1e6 AS lag_seconds,
        msg_offset - lag(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset) - 1 AS skipped
    FROM feed_messages
    GROUP BY feed, msg_partition, msg_offset
)
SELECT feed, msg_partition, count(*) AS message_count, sum(copies - 1)::BIGINT AS repeated_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_count, count(*) FILTER (skipped > 0) AS gap_count,
    count(*) FILTER (lag_seconds > 600) AS late_count, max(lag_seconds) AS max_lag_seconds
FROM positions
GROUP BY ALL
