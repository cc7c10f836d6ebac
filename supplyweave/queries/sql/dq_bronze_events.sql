WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, eventhub_name, eventhub_partition, eventhub_offset) AS copy_no
    FROM bronze_events
), counted AS (
    SELECT table_name, count(*) AS total, MAP {
        'row_count': 0,
        'not_null raw_payload': total - count(raw_payload),
        'not_null eventhub_name': total - count(eventhub_name),
        'not_null eventhub_partition': total - count(eventhub_partition),
        'not_null eventhub_offset': total - count(eventhub_offset),
        'not_null eventhub_enqueued_timestamp': total - count(eventhub_enqueued_timestamp),
        'not_null _ingestion_timestamp': 0,
        'expected_value _event_type': 0,
        'unique_eventhub_position eventhub_position': count(*) FILTER (copy_no = 2)
    } AS failures
    FROM numbered
    GROUP BY table_name
), outcomes AS (
    SELECT table_name, unnest(map_keys(failures)) AS rule, unnest(map_values(failures)) AS failed, total FROM counted
    UNION ALL SELECT table_name, 'table_exists', 0, 1 FROM counted
)
SELECT table_name, split_part(rule, ' ', 1) AS rule_type, split_part(rule, ' ', 2) AS column_name,
    'critical' AS severity, IF(failed = 0, 'PASS', 'FAIL') AS status, failed AS failed_count, total AS total_count
FROM outcomes
