SELECT event_id, supplier_id, product_id, performance_month, risk_score,
    0.45 * (1 - on_time_delivery_rate) + 0.35 * least(avg_delay_days / 15, 1) + 0.20 * least(defect_rate / 0.15, 1)
        AS recomputed_risk_score,
    abs(risk_score - recomputed_risk_score) <= 0.00006 AS score_matches
FROM silver_supplier_performance
