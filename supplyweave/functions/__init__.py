"""Builders of Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.

Rules defined as strings can be declared before a session exists and shown in reports, and each needs only one
JVM call instead of one per operator. Values are always quoted with ``sql.literal``.
"""
