SELECT feed, msg_partition, msg_offset, well_formed,
    event_id, event_type, event_version, event_timestamp, source_system, correlation_id
FROM feed_messages
