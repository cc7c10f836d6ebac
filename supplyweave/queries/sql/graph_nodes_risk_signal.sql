SELECT 'entity_health_risk|' || entity_type || '|' || entity_id AS risk_signal_id, 'entity_health_risk' AS risk_type,
    entity_type, entity_id, health_score, risk_band, main_risk_reason AS risk_reason
FROM entity_health
