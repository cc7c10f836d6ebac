"""Approximate dashboard metrics computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.functions.instants import utc_month
from supplyweave.operators.relational import aggregate_by


def product_reach(order_items: DataFrame, precision: int = 13) -> DataFrame:
    """Count order lines and estimate distinct customers per product, for each UTC month and for period ``all``.

    The input is scanned once: the all-time estimate merges the monthly HyperLogLog sketches. A sketch has
    ``2 ** precision`` registers; 13 gives a standard error of 1.2%, and small counts are nearly exact.
    """
    # Hash the ids first: sketches ignore the empty string, which is a possible id.
    customer_hash = "IF(customer_id IS NULL, NULL, xxhash64(customer_id))"
    monthly_sketches = aggregate_by(
        order_items.filter("event_timestamp IS NOT NULL"),
        ["product_id", f"{utc_month('event_timestamp')} AS month"],
        "count(*) AS lines",
        f"hll_sketch_agg({customer_hash}, {precision}) AS customers",
    )
    return aggregate_by(
        monthly_sketches.selectExpr("*", "explode(array(month, 'all')) AS period"),
        ["product_id", "period"],
        "sum(lines) AS line_count",
        "hll_sketch_estimate(hll_union_agg(customers)) AS approx_customer_count",
    )


def delay_quantiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delay and value percentiles of delayed shipments. Relative rank error is at most ``1 / accuracy``."""
    quantiles = aggregate_by(
        shipments.filter("is_delayed"),
        ["carrier", "shipment_type"],
        "count(*) AS delayed_count",
        f"percentile_approx(delay_days, array(0.5, 0.9, 0.99), {accuracy}) AS delay",
        f"percentile_approx(estimated_shipment_retail_value, array(0.5, 0.9), {accuracy}) AS value",
    )
    return quantiles.selectExpr(
        "* EXCEPT (delay, value)",
        "delay[0] AS delay_p50",
        "delay[1] AS delay_p90",
        "delay[2] AS delay_p99",
        "value[0] AS value_p50",
        "value[1] AS value_p90",
    )
