"""Machine learning models. Features are DataFrame aggregates and training runs in Spark ML."""
