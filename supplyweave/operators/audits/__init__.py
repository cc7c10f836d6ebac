"""Data quality audits for source feeds: schema, referential integrity, arithmetic and offset continuity."""
