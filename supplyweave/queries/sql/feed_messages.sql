-- Every row of the four feeds, with its text and, if that is a JSON object, its envelope. Times are UTC.
WITH records AS (
    SELECT 'order_feed' AS feed, * FROM order_feed
    UNION ALL SELECT 'inventory_feed', * FROM inventory_feed
    UNION ALL SELECT 'shipment_feed', * FROM shipment_feed
    UNION ALL SELECT 'performance_feed', * FROM performance_feed
), texts AS (
    SELECT * EXCLUDE (msg_value) REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp),
        decode(msg_value) AS raw_payload,
        TRY_CAST(decode(msg_value) AS JSON) AS parsed
    FROM records
), objects AS (
    SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS message FROM texts
)
SELECT *,
    row_number() OVER (ORDER BY msg_timestamp, msg_partition, msg_offset) AS arrival,
    message IS NOT NULL AS well_formed,
    message ->> 'event_id' AS event_id,
    message ->> 'event_type' AS event_type,
    message ->> 'event_version' AS event_version,
    make_timestamp(epoch_us(TRY_CAST(message ->> 'event_timestamp' AS TIMESTAMPTZ))) AS event_timestamp,
    message ->> 'source_system' AS source_system,
    message ->> 'correlation_id' AS correlation_id,
    message -> 'payload' AS payload,
    msg_topic AS eventhub_name,
    msg_partition AS eventhub_partition,
    msg_offset AS eventhub_offset,
    msg_timestamp AS eventhub_enqueued_timestamp
FROM objects
