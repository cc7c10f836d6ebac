-- Every departure of every message of the four feeds from the senders' schema.
WITH elements AS (
    SELECT arrival, feed, 'payload.items.' || (place - 1) AS path, item FROM judged_order_items
), objects AS (
    SELECT arrival, feed, 'message' AS parent, '' AS prefix, message AS body FROM feed_messages
    UNION ALL SELECT arrival, feed, 'payload', 'payload.', payload FROM feed_messages
    UNION ALL SELECT arrival, feed, 'item', path || '.', item FROM elements
), members AS (
    SELECT *, json_type(body, name) AS found, body ->> name AS content, TRY_CAST(content AS DOUBLE) AS amount
    FROM objects
    JOIN agreed_fields USING (feed, parent)
    WHERE json_type(body) = 'OBJECT'
), faults AS (
    SELECT arrival, prefix || name AS path,
        CASE
            WHEN found IS NULL THEN 'missing'
            WHEN found = 'NULL' AND name = 'actual_delivery_date' THEN NULL
            WHEN kind = 'text' AND found != 'VARCHAR' THEN 'type'
            WHEN kind = 'object' AND found != 'OBJECT' THEN 'type'
            WHEN kind = 'list' AND found != 'ARRAY' THEN 'type'
            WHEN kind IN ('integer', 'number') AND found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type'
            WHEN kind = 'integer' AND amount != floor(amount) THEN 'type'
            WHEN amount < minimum OR amount > maximum OR NOT regexp_full_match(content, pattern) THEN 'value'
            WHEN kind = 'list' AND content = '[]' THEN 'value'
        END AS violation
    FROM members
    UNION ALL
    SELECT arrival, prefix || name, 'unknown'
    FROM (SELECT *, unnest(json_keys(body)) AS name FROM objects)
    ANTI JOIN agreed_fields USING (feed, parent, name)
    UNION ALL SELECT arrival, path, 'type' FROM elements WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION ALL SELECT arrival, '', 'malformed' FROM feed_messages WHERE NOT well_formed
)
SELECT DISTINCT feed, msg_partition, msg_offset, path, violation
FROM faults
JOIN feed_messages USING (arrival)
WHERE violation IS NOT NULL
