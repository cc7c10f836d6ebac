"""Retail supply-chain analytics on Spark: ingestion, cleaning, gold views, quality gates and a risk graph."""

__version__ = "0.1.0"
