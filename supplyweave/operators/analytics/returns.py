"""Detect customers with anomalously high return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.relational import first_per_key, aggregate_by
from supplyweave.sources.lakehouse import materialise


def distinct_returns(product_returns: DataFrame) -> DataFrame:
    """Deduplicate returns by ``return_id``. Rows that share an id are exact duplicates."""
    return first_per_key(product_returns, ["return_id"], ["return_id"])


def return_rate_anomalies(
    order_items: DataFrame,
    returns: DataFrame,
    least_returns: int = 3,
    least_score: float = 3.0,
) -> DataFrame:
    """Find customers whose return count has a Poisson z-score of at least ``least_score`` given the overall rate."""
    line_counts = aggregate_by(
        order_items.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        "count(*) AS line_count",
    )
    return_totals = aggregate_by(
        returns,
        ["customer_id"],
        "count(*) AS return_count",
        "sum(refund_amount) AS claimed",
    )
    customer_stats = materialise(line_counts.join(return_totals, "customer_id", "left"))
    overall_rate = customer_stats.selectExpr(
        "sum(return_count) / sum(line_count)"
    ).scalar()
    candidates = customer_stats.filter(f"return_count >= {least_returns}").withColumn(
        "rate", overall_rate
    )
    return candidates.selectExpr(
        "customer_id",
        "line_count",
        "return_count",
        "line_count * rate AS expected_returns",
        "(return_count - line_count * rate) / sqrt(line_count * rate) AS anomaly_score",
        "coalesce(claimed, 0) AS claimed_amount",
    ).filter(f"anomaly_score >= {least_score}")
