WITH judged AS (
    SELECT * FROM judged_orders
    UNION ALL BY NAME SELECT * FROM judged_movements
    UNION ALL BY NAME SELECT * FROM judged_shipments
    UNION ALL BY NAME SELECT * FROM judged_scorecards
), messages AS (
    SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY feed, msg_partition, msg_offset ORDER BY arrival) = 1
)
SELECT feed, msg_partition, msg_offset, event_id,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN event_id IS NOT NULL AND NOT is_first THEN 'duplicate'
        ELSE 'invalid'
    END AS reason,
    CASE WHEN reason = 'invalid' THEN array_to_string(list_sort(failed), ',') END AS failed_rules,
    raw_payload
FROM messages
WHERE NOT (is_first AND failed = [])
