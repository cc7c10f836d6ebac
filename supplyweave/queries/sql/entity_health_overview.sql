SELECT entity_type, risk_band, count(*) AS entity_count FROM entity_health GROUP BY ALL
