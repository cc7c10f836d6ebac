"""Delay severity, affected value and recommended action for each shipment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from supplyweave.functions.sql import decision_table
from supplyweave.operators.gold.demand import PRODUCT_ATTRIBUTES
from supplyweave.operators.gold.inventory import LOCATION_ATTRIBUTES
from supplyweave.operators.gold.suppliers import (
    SUPPLIER_ATTRIBUTE_COLUMNS,
    enrich_with_supplier,
)
from supplyweave.operators.relational import join_dimension

HIGH_IMPACT = "impact_band IN ('high', 'critical')"

SHIPMENT_FACTS = (
    "shipment_id",
    "product_id",
    "shipment_type",
    "shipment_status",
    "carrier",
    "source_type",
    "source_id",
    "destination_type",
    "destination_id",
    "quantity",
    "is_delayed",
    "delay_days",
    "delay_severity",
    "impact_band",
    "recommended_action",
    "estimated_shipment_retail_value",
    "estimated_shipment_cost_value",
)

_DELAY_ASSESSMENT_COLUMNS = ("delay_severity", "impact_band", "recommended_action")


@dataclass(frozen=True)
class DelayPolicy:
    """Minimum days for a severe or moderate delay, and the minimum retail value that makes a severe delay critical."""

    severe_days: int = 7
    moderate_days: int = 3
    critical_value: float = 50_000


def shipment_ratings(
    shipments: DataFrame, products: DataFrame, policy: DelayPolicy = DelayPolicy()
) -> DataFrame:
    """Return the rows of ``shipment_delay_impact`` without product, supplier or location attributes."""
    return _classify_shipments(shipments, products, policy).selectExpr(
        "event_id", "event_timestamp", "supplier_id", *SHIPMENT_FACTS
    )


def shipment_delay_impact(
    shipments: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    risk_scores: DataFrame,
    locations: DataFrame,
    policy: DelayPolicy = DelayPolicy(),
) -> DataFrame:
    """Classify each shipment event's delay impact and add product, supplier and location attributes.

    The supplier is the product's supplier, regardless of shipment source. The location dimension covers only
    stores and warehouses, so the source attributes are null for a shipment from a supplier.
    """
    source = _alias_location_columns(locations, "source")
    destination = _alias_location_columns(locations, "destination")
    enriched = _classify_shipments(
        shipments, enrich_with_supplier(products, suppliers, risk_scores), policy
    )
    enriched = join_dimension(enriched, source, ["source_type", "source_id"])
    enriched = join_dimension(
        enriched, destination, ["destination_type", "destination_id"]
    )
    return enriched.selectExpr(
        "event_id",
        "shipment_id",
        "event_timestamp",
        "shipment_type",
        *source.columns,
        *destination.columns,
        *PRODUCT_ATTRIBUTES,
        *SUPPLIER_ATTRIBUTE_COLUMNS,
        "supplier_risk_band AS master_supplier_risk_band",
        "computed_supplier_risk_score",
        "risk_band AS computed_supplier_risk_band",
        "primary_risk_reason",
        "quantity",
        "unit_price",
        "unit_cost",
        "shipment_date",
        "expected_delivery_date",
        "actual_delivery_date",
        "shipment_status",
        "carrier",
        "delay_days",
        "estimated_shipment_retail_value",
        "estimated_shipment_cost_value",
        "is_delayed",
        *_DELAY_ASSESSMENT_COLUMNS,
    )


def _classify_shipments(
    shipments: DataFrame, products: DataFrame, policy: DelayPolicy
) -> DataFrame:
    retail_value = "quantity * unit_price"
    is_severe = f"delay_days >= {policy.severe_days}"
    is_critical = f"{is_severe} AND {retail_value} >= {policy.critical_value}"
    return join_dimension(shipments, products, "product_id").selectExpr(
        "*",
        f"{retail_value} AS estimated_shipment_retail_value",
        "quantity * unit_cost AS estimated_shipment_cost_value",
        "shipment_status = 'delayed' OR delay_days > 0 AS is_delayed",
        *decision_table(
            _DELAY_ASSESSMENT_COLUMNS,
            (is_critical, "severe", "critical", "escalate_supplier_and_carrier"),
            (is_severe, "severe", "high", "expedite_or_reroute"),
            (
                f"delay_days >= {policy.moderate_days}",
                "moderate",
                "medium",
                "monitor_and_update_eta",
            ),
            ("delay_days > 0", "minor", "low", "monitor"),
            otherwise=("none", "none", "none"),
        ),
    )


def _alias_location_columns(locations: DataFrame, prefix: str) -> DataFrame:
    return locations.selectExpr(
        *(
            f"{column} AS {column.replace('location', prefix)}"
            for column in LOCATION_ATTRIBUTES
        )
    )
