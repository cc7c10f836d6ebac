SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id,
    performance_id, supplier_id, product_id, performance_month, on_time_delivery_rate, defect_rate, avg_delay_days,
    fulfilled_quantity, rejected_quantity, risk_score, COLUMNS('^eventhub_'),
    sha256(concat_ws('||', event_id, performance_id, supplier_id, product_id, performance_month))
        AS supplier_performance_record_hash
FROM judged_scorecards
WHERE is_first AND failed = []
