SELECT entity_type, entity_id, risk_signal_id, health_score, risk_band, risk_reason FROM graph_nodes_risk_signal
