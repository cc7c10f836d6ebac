"""Supplier risk scores and supplier-product dependencies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from supplyweave.functions.sql import band, case_when, round_for_comparison
from supplyweave.operators.gold.demand import PRODUCT_ATTRIBUTES
from supplyweave.operators.relational import join_dimension, aggregate_by

SUPPLIER_ATTRIBUTE_COLUMNS = (
    "supplier_name",
    "supplier_country",
    "supplier_region",
    "supplier_type",
    "preferred_supplier_flag",
)
RISK_ASSESSMENT_COLUMNS = (
    "computed_supplier_risk_score",
    "risk_band",
    "primary_risk_reason",
)


@dataclass(frozen=True)
class RiskPolicy:
    """Supplier risk score weights, band thresholds, and the metric thresholds that determine the risk reason."""

    lateness_weight: float = 0.30
    defect_weight: float = 0.25
    delay_weight: float = 0.20
    unreliability_weight: float = 0.15
    poor_quality_weight: float = 0.10
    worst_delay_days: float = 15.0
    high_from: float = 0.60
    medium_from: float = 0.30
    least_on_time_rate: float = 0.80
    greatest_defect_rate: float = 0.05
    greatest_delay_days: float = 5.0
    least_rating: float = 0.80


def supplier_ratings(
    performance: DataFrame, suppliers: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Score every supplier that has scorecards. Those missing from master data get a null score and low risk."""
    scorecards = aggregate_by(
        performance,
        ["supplier_id"],
        "avg(on_time_delivery_rate) AS avg_on_time_delivery_rate",
        "avg(defect_rate) AS avg_defect_rate",
        "avg(avg_delay_days) AS avg_delay_days",
        "avg(risk_score) AS avg_source_risk_score",
        "sum(fulfilled_quantity) AS total_fulfilled_quantity",
        "sum(rejected_quantity) AS total_rejected_quantity",
        "count(*) AS performance_observation_count",
        "max(event_timestamp) AS latest_performance_event_timestamp",
    )
    supplier_dim = suppliers.selectExpr(
        "supplier_id",
        "supplier_name",
        "country",
        "region",
        "supplier_type",
        "lead_time_days",
        "reliability_score",
        "quality_score",
        "preferred_supplier_flag",
        "supplier_risk_band",
    )
    score_expr = (
        f"{policy.lateness_weight}D * (1 - avg_on_time_delivery_rate)"
        f" + {policy.defect_weight}D * avg_defect_rate"
        f" + {policy.delay_weight}D * least(avg_delay_days / {policy.worst_delay_days}D, 1D)"
        f" + {policy.unreliability_weight}D * (1 - reliability_score)"
        f" + {policy.poor_quality_weight}D * (1 - quality_score)"
    )
    enriched = scorecards.join(supplier_dim, "supplier_id", "left")
    risk_score, on_time_rate, defect_rate, delay_days = (
        round_for_comparison(measure, decimals=12)
        for measure in (
            score_expr,
            "avg_on_time_delivery_rate",
            "avg_defect_rate",
            "avg_delay_days",
        )
    )
    return enriched.selectExpr(
        "*", f"{score_expr} AS computed_supplier_risk_score"
    ).selectExpr(
        "*",
        band("risk_band", risk_score, policy.high_from, policy.medium_from),
        case_when(
            "primary_risk_reason",
            (f"{on_time_rate} < {policy.least_on_time_rate}D", "poor_on_time_delivery"),
            (f"{defect_rate} > {policy.greatest_defect_rate}D", "high_defect_rate"),
            (f"{delay_days} > {policy.greatest_delay_days}D", "high_average_delay"),
            (f"reliability_score < {policy.least_rating}D", "low_supplier_reliability"),
            (f"quality_score < {policy.least_rating}D", "low_quality_score"),
            otherwise="healthy",
        ),
    )


def supplier_risk_score(
    performance: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    product_sales: DataFrame,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Enrich ``supplier_ratings`` with each supplier's product count and sales totals."""
    supplier_sales = aggregate_by(
        products.join(product_sales, "product_id", "left"),
        ["supplier_id"],
        "count(*) AS product_count",
        "sum(total_units_sold) AS total_units_sold",
        "sum(total_revenue) AS total_revenue",
        "sum(order_line_count) AS order_line_count",
    )
    enriched = supplier_ratings(performance, suppliers, policy).join(
        supplier_sales, "supplier_id", "left"
    )
    return enriched.selectExpr(
        f"* EXCEPT ({', '.join(RISK_ASSESSMENT_COLUMNS)})", *RISK_ASSESSMENT_COLUMNS
    )


def enrich_with_supplier(
    products: DataFrame, suppliers: DataFrame, risk_scores: DataFrame
) -> DataFrame:
    """Add supplier attributes and risk assessment columns to each product. Either may be null if unmatched."""
    renamed = suppliers.withColumnsRenamed(
        {"country": "supplier_country", "region": "supplier_region"}
    )
    supplier_dim = renamed.selectExpr(
        "supplier_id", *SUPPLIER_ATTRIBUTE_COLUMNS, "supplier_risk_band"
    )
    enriched = join_dimension(products, supplier_dim, "supplier_id")
    return join_dimension(
        enriched,
        risk_scores.selectExpr("supplier_id", *RISK_ASSESSMENT_COLUMNS),
        "supplier_id",
    )


def supplier_product_dependency(
    products: DataFrame,
    suppliers: DataFrame,
    product_sales: DataFrame,
    risk_scores: DataFrame,
) -> DataFrame:
    """Join each product to its sales and supplier risk. Positive revenue with a high-risk supplier is critical."""
    return enrich_with_supplier(
        products.join(product_sales, "product_id", "left"), suppliers, risk_scores
    ).selectExpr(
        *PRODUCT_ATTRIBUTES,
        "active_flag",
        "unit_price",
        "unit_cost",
        "gross_margin",
        "gross_margin_pct",
        *SUPPLIER_ATTRIBUTE_COLUMNS,
        *product_sales.columns[1:],
        *RISK_ASSESSMENT_COLUMNS,
        case_when(
            "dependency_risk_band",
            ("risk_band = 'high' AND total_revenue > 0", "critical"),
            ("risk_band = 'high'", "high"),
            ("risk_band = 'medium'", "medium"),
            otherwise="low",
        ),
    )
