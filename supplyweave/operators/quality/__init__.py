"""Data quality rules and the rule suites for each layer."""
