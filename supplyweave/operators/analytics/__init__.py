"""Planning and dashboard metrics built on the gold views and the graph."""
