"""Data quality rule suites for each lakehouse layer."""

from __future__ import annotations

from dataclasses import dataclass, replace

from supplyweave.functions.sql import LEVELS
from supplyweave.operators.gold.inventory import STOCK_KEY
from supplyweave.operators.gold.replenishment import REBALANCE
from supplyweave.operators.masters import MASTERS_BY_ENTITY
from supplyweave.operators.messages import ARRIVAL_TIME_COLUMN, LOG_POSITION_COLUMNS
from supplyweave.operators.quality.rules import (
    Rule,
    RulesByTable,
    allowed_values,
    as_warnings,
    conditional_referential_integrity,
    expected_value,
    non_negative,
    not_null,
    numeric_range,
    referential_integrity,
    row_count,
    table_exists,
    unique_key,
)
from supplyweave.sources.feeds import FEEDS, INVENTORY_FEED, SHIPMENT_FEED, Feed

_NON_EMPTY_RULES = (table_exists(), row_count())


@dataclass(frozen=True)
class RuleSuite:
    """Rules for the tables in one lakehouse ``folder``. Stored results are tagged with ``layer`` when it is set."""

    name: str
    folder: str
    layer: str | None
    rules: RulesByTable


def _primary_key_rules(*columns: str) -> list[Rule]:
    return [*map(not_null, columns), unique_key(*columns)]


def _foreign_key_rule(entity: str) -> Rule:
    return referential_integrity(
        MASTERS_BY_ENTITY[entity].key, MASTERS_BY_ENTITY[entity].silver_table
    )


def _conditional_foreign_key_rules(feed: Feed, prefix: str) -> list[Rule]:
    masters = (
        MASTERS_BY_ENTITY[entity] for entity in feed.field(f"{prefix}_type").allowed
    )
    return [
        conditional_referential_integrity(
            f"{prefix}_id",
            f"{prefix}_type",
            master.entity,
            master.silver_table,
            master.key,
        )
        for master in masters
    ]


def _feed_allowed_values_rule(feed: Feed, column: str) -> Rule:
    return allowed_values(column, feed.field(column).allowed)


def _non_negative_rules(*columns: str) -> list[Rule]:
    """Build non-negative rules that allow nulls, since gold measures are null when there is no underlying data."""
    return [non_negative(column, null_passes=True) for column in columns]


LANDED_MASTERS = {
    "supplier_master": as_warnings(
        *_NON_EMPTY_RULES,
        *_primary_key_rules("supplier_id"),
        *map(numeric_range, ("reliability_score", "quality_score")),
        allowed_values("supplier_type", ("manufacturer", "distributor", "wholesaler")),
    ),
    "product_master": as_warnings(
        *_NON_EMPTY_RULES,
        *_primary_key_rules("product_id"),
        *map(non_negative, ("unit_price", "weight_kg")),
        referential_integrity("supplier_id", "supplier_master"),
    ),
}

BRONZE_EVENTS = RuleSuite(
    name="bronze_events",
    folder="bronze",
    layer="bronze",
    rules={
        feed.bronze_table: [
            *_NON_EMPTY_RULES,
            *map(
                not_null,
                (
                    "raw_payload",
                    "eventhub_name",
                    *LOG_POSITION_COLUMNS,
                    ARRIVAL_TIME_COLUMN,
                    "_ingestion_timestamp",
                ),
            ),
            expected_value("_event_type", feed.event_type),
            replace(
                unique_key("eventhub_name", *LOG_POSITION_COLUMNS),
                rule_type="unique_eventhub_position",
                column_name="eventhub_position",
            ),
        ]
        for feed in FEEDS
    },
)

SILVER_MASTERS = RuleSuite(
    name="silver_masters",
    folder="silver",
    layer=None,
    rules={
        "silver_suppliers": [
            row_count(),
            *_primary_key_rules("supplier_id"),
            *map(numeric_range, ("reliability_score", "quality_score")),
            non_negative("lead_time_days"),
        ],
        "silver_products": [
            row_count(),
            *_primary_key_rules("product_id"),
            *map(non_negative, ("unit_price", "unit_cost", "weight_kg", "volume_m3")),
            _foreign_key_rule("supplier"),
        ],
        "silver_warehouses": [
            row_count(),
            *_primary_key_rules("warehouse_id"),
            non_negative("capacity_units"),
            numeric_range("current_utilization_pct"),
        ],
        "silver_stores": [
            row_count(),
            *_primary_key_rules("store_id"),
            non_negative("size_sq_m"),
            _foreign_key_rule("warehouse"),
        ],
        "silver_customers": [row_count(), *_primary_key_rules("customer_id")],
    },
)

SILVER_EVENTS = RuleSuite(
    name="silver_events",
    folder="silver",
    layer="silver_events",
    rules={
        "silver_orders": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("event_id"),
            not_null("order_id"),
            non_negative("order_total"),
            *map(_foreign_key_rule, ("customer", "store")),
        ],
        "silver_order_items": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("event_id", "order_item_id"),
            not_null("order_id"),
            *map(non_negative, ("quantity", "unit_price", "line_total")),
            _foreign_key_rule("product"),
        ],
        "silver_inventory_movements": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("event_id"),
            not_null("inventory_event_id"),
            *map(
                non_negative,
                (
                    "stock_on_hand_after",
                    "reserved_stock_after",
                    "reorder_point",
                    "safety_stock",
                ),
            ),
            _feed_allowed_values_rule(INVENTORY_FEED, "location_type"),
            _foreign_key_rule("product"),
            *_conditional_foreign_key_rules(INVENTORY_FEED, "location"),
        ],
        "silver_shipments": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("event_id"),
            not_null("shipment_id"),
            *map(non_negative, ("quantity", "delay_days")),
            _feed_allowed_values_rule(SHIPMENT_FEED, "shipment_status"),
            _feed_allowed_values_rule(SHIPMENT_FEED, "shipment_type"),
            _foreign_key_rule("product"),
            *_conditional_foreign_key_rules(SHIPMENT_FEED, "source"),
            *_conditional_foreign_key_rules(SHIPMENT_FEED, "destination"),
        ],
        "silver_supplier_performance": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("event_id"),
            not_null("performance_id"),
            *map(
                non_negative,
                ("avg_delay_days", "fulfilled_quantity", "rejected_quantity"),
            ),
            *map(numeric_range, ("on_time_delivery_rate", "defect_rate", "risk_score")),
            *map(_foreign_key_rule, ("supplier", "product")),
        ],
    },
)

GOLD_SUPPLY = RuleSuite(
    name="gold_supply",
    folder="gold",
    layer="gold",
    rules={
        "inventory_position": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules(*STOCK_KEY),
            _feed_allowed_values_rule(INVENTORY_FEED, "location_type"),
            allowed_values("inventory_status", ("critical", "reorder", "healthy")),
            *_non_negative_rules(
                "stock_on_hand_after", "reserved_stock_after", "available_stock"
            ),
        ],
        "stockout_risk": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules(*STOCK_KEY),
            allowed_values("stockout_risk_band", LEVELS),
            allowed_values(
                "recommended_action",
                ("urgent_replenishment", "plan_replenishment", "monitor"),
            ),
            *_non_negative_rules("replenishment_gap"),
        ],
        "supplier_risk_score": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("supplier_id"),
            numeric_range("computed_supplier_risk_score"),
            allowed_values("risk_band", LEVELS),
            *_non_negative_rules("total_fulfilled_quantity", "total_rejected_quantity"),
        ],
        "supplier_product_dependency": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("product_id"),
            not_null("supplier_id"),
            allowed_values("dependency_risk_band", ("critical", *LEVELS)),
            *_non_negative_rules("total_units_sold", "total_revenue"),
        ],
        "shipment_delay_impact": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("shipment_id"),
            not_null("product_id"),
            allowed_values("delay_severity", ("severe", "moderate", "minor", "none")),
            allowed_values("impact_band", ("critical", *LEVELS, "none")),
            *_non_negative_rules(
                "delay_days",
                "estimated_shipment_retail_value",
                "estimated_shipment_cost_value",
            ),
        ],
    },
)

GOLD_DEMAND = RuleSuite(
    name="gold_demand",
    folder="gold",
    layer="gold",
    rules={
        "product_demand_summary": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("product_id"),
            allowed_values("demand_band", LEVELS),
            *_non_negative_rules(
                "order_count", "customer_count", "total_quantity_sold", "total_revenue"
            ),
        ],
        "store_sales_summary": [
            *_NON_EMPTY_RULES,
            not_null("store_id"),
            allowed_values("store_performance_band", LEVELS),
            *_non_negative_rules(
                "order_count", "customer_count", "total_items_sold", "total_revenue"
            ),
        ],
        "customer_order_summary": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("customer_id"),
            allowed_values(
                "customer_value_band", ("high_value", "medium_value", "low_value")
            ),
            *_non_negative_rules("order_count", "total_items_purchased", "total_spend"),
        ],
        "store_replenishment": [
            *_NON_EMPTY_RULES,
            *map(not_null, ("store_id", "product_id", "serving_warehouse_id")),
            allowed_values(
                "replenishment_priority",
                ("urgent", "planned", "monitor_delay", "normal"),
            ),
            allowed_values(
                "warehouse_action",
                (
                    REBALANCE,
                    "replenish_from_serving_warehouse",
                    "schedule_replenishment",
                    "track_inbound_shipment",
                    "no_action",
                ),
            ),
            *_non_negative_rules(
                "stock_on_hand_after", "available_stock", "replenishment_gap"
            ),
        ],
        "entity_health": [
            *_NON_EMPTY_RULES,
            *_primary_key_rules("entity_type", "entity_id"),
            not_null("entity_name"),
            allowed_values(
                "entity_type", ("product", "supplier", "store", "warehouse")
            ),
            allowed_values("risk_band", LEVELS),
            numeric_range("health_score", 0, 100),
        ],
    },
)

GOLD = RuleSuite(
    name="gold_tables",
    folder="gold",
    layer="gold",
    rules={**GOLD_SUPPLY.rules, **GOLD_DEMAND.rules},
)

SUITES = {
    suite.name: suite
    for suite in (
        BRONZE_EVENTS,
        SILVER_MASTERS,
        SILVER_EVENTS,
        GOLD_SUPPLY,
        GOLD_DEMAND,
        GOLD,
    )
}
