"""Return fraud model: predicts the probability that staff reject a return."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from supplyweave.models import classifier
from supplyweave.operators.relational import first_per_key, join_dimension, aggregate_by

LABEL = "was_rejected"
SCORE = "fraud_score"

# Leave-one-out encoding: exclude a return's own label from its reason's counts, or rare reasons would leak the label.
_OTHERS_REJECTED = "reason_rejected - int(known_verdict IS TRUE)"
_OTHERS_APPROVED = "reason_approved - int(known_verdict IS FALSE)"

FEATURES = {
    "no_purchase": "double(paid IS NULL)",
    "claims_more_than_paid": "double(claim > 1.02 * paid)",
    "claim_size": "log10(1 + claim)",
    "months_since_order": "least(greatest(unix_date(return_date) - order_day, 0), 90) / 30",
    "other_store": "double(store_id != order_store_id)",
    "customer_returns": "ln(least(greatest(return_count, 1), 10))",
    "returns_per_line": "ln((return_count + 1) / (coalesce(line_count, 0) / 20 + 1))",
    "reason_odds": f"ln((coalesce({_OTHERS_REJECTED}, 0) + 2) / (coalesce({_OTHERS_APPROVED}, 0) + 10))",
}


def build_features(
    returns: DataFrame, orders: DataFrame, order_items: DataFrame, cutoff: date
) -> DataFrame:
    """Build features for every dated return, filling nulls with 0. Features use only labels from before the cutoff."""
    label_expr = "CASE lower(trim(return_status)) WHEN 'rejected' THEN true WHEN 'approved' THEN false END"
    is_before_cutoff = f"return_date < DATE '{cutoff.isoformat()}'"
    claims = returns.filter("return_date IS NOT NULL").selectExpr(
        "*",
        f"{label_expr} AS {LABEL}",
        f"{is_before_cutoff} AS is_past",
        f"IF({is_before_cutoff}, {label_expr}, NULL) AS known_verdict",
        "least(greatest(nanvl(refund_amount, 0D), 0), 1e9) AS claim",
        "regexp_extract(lower(coalesce(return_reason, '')), '[a-z_]+', 0) AS reason",
    )
    purchases = aggregate_by(
        order_items, ["order_id", "product_id"], "max(line_total) AS paid"
    )
    deduped_orders = first_per_key(
        orders, ["order_id"], ["event_timestamp NULLS LAST", "store_id"]
    ).selectExpr(
        "order_id",
        "store_id AS order_store_id",
        "unix_seconds(event_timestamp) DIV 86400 AS order_day",
    )
    customer_stats = aggregate_by(
        returns, ["customer_id"], "count(*) AS return_count"
    ).join(
        aggregate_by(order_items, ["customer_id"], "count(*) AS line_count"),
        "customer_id",
        "left",
    )
    reason_stats = aggregate_by(
        claims,
        ["reason"],
        "count_if(known_verdict) AS reason_rejected",
        "count_if(NOT known_verdict) AS reason_approved",
    )
    enriched = join_dimension(claims, purchases, ["order_id", "product_id"])
    enriched = join_dimension(
        join_dimension(
            join_dimension(enriched, deduped_orders, "order_id"),
            customer_stats,
            "customer_id",
        ),
        reason_stats,
        "reason",
    )
    return enriched.selectExpr(
        "return_id",
        "is_past",
        LABEL,
        *(f"coalesce({expr}, 0D) AS {name}" for name, expr in FEATURES.items()),
    )


def train(features_df: DataFrame) -> PipelineModel:
    """Train the classifier on labelled returns from before the cutoff."""
    return classifier.fit(features_df.filter("is_past"), list(FEATURES), LABEL)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Score returns dated on or after the cutoff, including pending ones."""
    return model.transform(features_df.filter("NOT is_past")).selectExpr(
        "return_id", LABEL, f"probability AS {SCORE}"
    )
