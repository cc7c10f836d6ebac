-- Every supplier scorecard message with its payload fields and the outcome of each rule.
SELECT *,
    payload ->> 'performance_id' AS performance_id,
    payload ->> 'supplier_id' AS supplier_id,
    payload ->> 'product_id' AS product_id,
    payload ->> 'performance_month' AS performance_month,
    TRY_CAST((payload -> 'on_time_delivery_rate')::VARCHAR AS DOUBLE) AS on_time_delivery_rate,
    TRY_CAST((payload -> 'defect_rate')::VARCHAR AS DOUBLE) AS defect_rate,
    TRY_CAST((payload -> 'avg_delay_days')::VARCHAR AS DOUBLE) AS avg_delay_days,
    TRY_CAST(regexp_extract((payload -> 'fulfilled_quantity')::VARCHAR, '^-?\d+$') AS INTEGER) AS fulfilled_quantity,
    TRY_CAST(regexp_extract((payload -> 'rejected_quantity')::VARCHAR, '^-?\d+$') AS INTEGER) AS rejected_quantity,
    TRY_CAST((payload -> 'risk_score')::VARCHAR AS DOUBLE) AS risk_score,
    arrival = min(arrival) OVER (PARTITION BY event_id) AS is_first,
    MAP {
        'valid_event_id': event_id IS NOT NULL,
        'valid_performance_id': performance_id IS NOT NULL,
        'valid_supplier_id': supplier_id IS NOT NULL,
        'valid_product_id': product_id IS NOT NULL,
        'valid_event_type': event_type = 'supplier_performance',
        'valid_performance_month': regexp_full_match(performance_month, '[0-9]{4}-[0-9]{2}'),
        'valid_on_time_delivery_rate': on_time_delivery_rate BETWEEN 0 AND 1,
        'valid_defect_rate': defect_rate BETWEEN 0 AND 1,
        'valid_risk_score': risk_score BETWEEN 0 AND 1,
        'valid_avg_delay_days': avg_delay_days >= 0,
        'valid_fulfilled_quantity': fulfilled_quantity >= 0,
        'valid_rejected_quantity': rejected_quantity >= 0
    } AS rules,
    [name FOR name IN map_keys(rules) IF rules[name] IS NOT TRUE] AS failed
FROM feed_messages
WHERE feed = 'performance_feed'
