SELECT row_number() OVER (ORDER BY health_score, entity_type, entity_id)::INTEGER AS rank_no,
    entity_type, entity_id, entity_name, health_score, risk_band, main_risk_reason
FROM entity_health
QUALIFY rank_no <= 20
