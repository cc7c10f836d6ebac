"""Data sources and sinks: landing files, message logs and lakehouse tables."""
