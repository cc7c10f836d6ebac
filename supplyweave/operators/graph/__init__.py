"""Node tables, edge tables and queries for the supply graph."""
