"""Reconcile producer-reported totals and scores against recomputed values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.relational import aggregate_by

# The producers' risk score: a weighted sum of late delivery rate, delay (capped at 15 days) and defects (at 15%).
SENDER_RISK_SCORE = (
    "0.45D * (1 - on_time_delivery_rate)"
    " + 0.35D * least(avg_delay_days / 15, 1D)"
    " + 0.20D * least(defect_rate / 0.15D, 1D)"
)


def inconsistent_orders(
    orders: DataFrame, order_items: DataFrame, margin: float = 0.006
) -> DataFrame:
    """Return order events with a mispriced line or a total that differs from the sum of their accepted lines.

    ``margin`` is the tolerance for rounding to cents. A line with a null price or discount counts as mispriced.
    """
    line_total_matches = (
        f"abs(line_total - quantity * unit_price * (1 - discount_pct)) <= {margin}D"
    )
    line_totals = aggregate_by(
        order_items,
        ["event_id"],
        "sum(line_total) AS total",
        "count(*) AS lines",
        f"count_if(({line_total_matches}) IS NOT TRUE) AS bad_lines",
    )
    reconciliation = orders.join(line_totals, "event_id", "left").selectExpr(
        "event_id",
        "order_id",
        "order_total",
        "coalesce(total, 0D) AS lines_total",
        "coalesce(lines, 0) AS line_count",
        "coalesce(bad_lines, 0) AS bad_line_count",
        f"abs(order_total - coalesce(total, 0D)) <= {margin}D AS total_matches",
    )
    return reconciliation.filter("bad_line_count > 0 OR NOT total_matches")


def recomputed_risk_scores(
    performance: DataFrame, margin: float = 0.00006
) -> DataFrame:
    """Compare each scorecard's reported and recomputed risk. ``margin`` allows for rounding to four decimals."""
    return performance.selectExpr(
        "event_id",
        "supplier_id",
        "product_id",
        "performance_month",
        "risk_score",
        f"{SENDER_RISK_SCORE} AS recomputed_risk_score",
        f"abs(risk_score - ({SENDER_RISK_SCORE})) <= {margin}D AS score_matches",
    )
