SELECT feed, event_timestamp::DATE AS event_date, count(*) AS line_count,
    count(*) FILTER (NOT well_formed) AS malformed_count, count(DISTINCT event_id) AS event_count
FROM feed_messages
WHERE regexp_matches(raw_payload, '\S')
GROUP BY ALL
