"""Tests for the business rules of the gold views, using cases small enough to verify by hand."""

from datetime import datetime

import pytest

from supplyweave.operators.gold.demand import DemandPolicy
from supplyweave.operators.gold.shipments import DelayPolicy, shipment_ratings
from supplyweave.plans.definitions import (
    SLIM_TO_FULL_TABLE,
    GOLD,
    SILVER_EVENTS,
    SILVER_MASTERS,
)
from supplyweave.plans.tables import TableResolver
from supplyweave.queries import gold
from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
)
from tests.support.landing import delivery, item, movement, order, scorecard, shipment
from tests.support.results import (
    assert_rows_equal,
    index_by_key,
    run_plain_sql,
    collect_records,
    rows,
)

EARLIER_TIMESTAMP = "2026-01-09T12:00:00Z"


def test_duplicate_order_id_joins_every_header_to_every_line(spark, landing):
    landing.send(
        ORDER_FEED,
        order(
            "E1",
            order_id="O1",
            items=[item(quantity=2, unit_price=10, line_total=20)],
            event_timestamp=EARLIER_TIMESTAMP,
        ),
        order(
            "E2",
            order_id="O1",
            customer_id="C2",
            items=[item(quantity=3, unit_price=None, line_total=30)],
        ),
        order(
            "E3", order_total=-1, items=[item(quantity=90, unit_price=40, line_total=1)]
        ),
    )
    (demand,) = collect_records(
        TableResolver.landed(spark, landing.path)["product_demand_summary"]
    )
    assert (demand["order_count"], demand["customer_count"], demand["store_count"]) == (
        2,
        2,
        1,
    )
    assert (
        demand["total_quantity_sold"],
        demand["total_revenue"],
        demand["demand_band"],
    ) == (100, 101.0, "medium")
    assert (demand["avg_sold_unit_price"], demand["product_name"]) == (20.0, None)
    assert demand["latest_order_timestamp"] == datetime(2026, 1, 10, 12)


def test_summaries_weight_orders_by_line_count_and_keep_orders_without_lines(
    spark, landing
):
    landing.send(
        ORDER_FEED,
        order("E1", order_total=90, items=[item("A", line_total=99_990), item("B")]),
        order("E2", order_total=30, items=[]),
        order("E3", order_total=5, items=[], order_channel=None, customer_id="C2"),
    )
    tables = TableResolver.landed(spark, landing.path)
    sales_columns = ("order_count", "distinct_product_count", "avg_order_value")
    assert index_by_key(
        tables["store_sales_summary"],
        "order_channel",
        *sales_columns,
        "store_performance_band",
    ) == {
        "store": (2, 1, 70.0, "medium"),
        None: (1, 0, 5.0, "low"),
    }
    assert index_by_key(
        tables["customer_order_summary"],
        "customer_id",
        *sales_columns,
        "total_spend",
        "customer_value_band",
    ) == {
        "C1": (2, 1, 70.0, 100_000.0, "high_value"),
        "C2": (1, 0, 5.0, None, "low_value"),
    }


def test_thresholds_tolerate_floating_point_error_in_sums_and_averages(spark, landing):
    landing.send(
        ORDER_FEED,
        order("E", items=[item(f"I{i}", line_total=0.8) for i in range(1250)]),
    )
    landing.send(
        PERFORMANCE_FEED, *(scorecard(f"E{i}", defect_rate=0.05) for i in range(3))
    )
    tables = TableResolver.landed(spark, landing.path)
    customers_df, suppliers_df = tables.fetch(
        "customer_order_summary", "supplier_ratings"
    )
    assert rows(customers_df, "total_spend < 1000", "customer_value_band") == [
        (True, "medium_value")
    ]
    assert rows(suppliers_df, "avg_defect_rate > 0.05D", "primary_risk_reason") == [
        (True, "healthy")
    ]


def test_inventory_status_checks_safety_stock_first(spark, landing):
    stock_levels = {
        "10": (10, 10),
        "11": (11, 10),
        "20": (20, 10),
        "21": (21, 10),
        "inverted": (25, 30),
    }
    landing.send(
        INVENTORY_FEED,
        *(
            movement(name, stock, location_id=name, safety_stock=safety)
            for name, (stock, safety) in stock_levels.items()
        ),
    )
    risks_df = TableResolver.landed(spark, landing.path)["stockout_risk"]
    assert index_by_key(
        risks_df,
        "event_id",
        "inventory_status",
        "stockout_risk_band",
        "replenishment_gap",
    ) == {
        "10": ("critical", "high", 10),
        "11": ("reorder", "medium", 9),
        "20": ("reorder", "medium", 0),
        "21": ("healthy", "low", 0),
        "inverted": ("critical", "high", 0),
    }


def test_latest_positions_keep_ties_and_history_includes_null_timestamps(
    spark, landing
):
    landing.land_sound_masters()
    landing.send(
        INVENTORY_FEED,
        movement("old", quantity_change=8, event_timestamp=EARLIER_TIMESTAMP),
        movement("tie 1", 5, quantity_change=-2),
        movement("tie 2", 50, quantity_change=None),
        movement("undated", quantity_change=-3, event_timestamp=None),
        movement("never dated", location_id="S2", event_timestamp=None),
    )
    tables = TableResolver.landed(spark, landing.path)
    movement_columns = (
        "movement_event_count",
        "total_outflow_quantity",
        "total_inflow_quantity",
        "avg_quantity_change",
    )
    assert index_by_key(tables["stockout_risk"], "event_id", *movement_columns) == {
        "tie 1": (4, 5, 8, 1.0),
        "tie 2": (4, 5, 8, 1.0),
    }
    replenishment_rows = rows(
        tables["store_replenishment"], "stock_on_hand_after", "replenishment_priority"
    )
    assert replenishment_rows == [
        (5, "normal"),
        (5, "urgent"),
        (50, "normal"),
        (50, "urgent"),
    ]
    assert rows(
        tables["store_health"], "total_stock_on_hand", "high_stockout_location_count"
    ) == [(110, 2)]


def test_supplier_primary_risk_reason_is_first_breached_threshold(spark, landing):
    overrides = {
        "poor_on_time_delivery": (
            {"on_time_delivery_rate": 0.0, "defect_rate": 1.0, "avg_delay_days": 30},
            {},
        ),
        "high_defect_rate": ({"on_time_delivery_rate": 0.8, "defect_rate": 1.0}, {}),
        "high_average_delay": ({"defect_rate": 0.05, "avg_delay_days": 7.5}, {}),
        "low_supplier_reliability": (
            {},
            {"reliability_score": 0.5, "quality_score": 0.5},
        ),
        "low_quality_score": ({}, {"quality_score": 0.5}),
        "healthy": ({}, {}),
    }
    landing.land(
        "supplier_master",
        *({"supplier_id": name} | master for name, (_, master) in overrides.items()),
    )
    landing.send(
        PERFORMANCE_FEED,
        *(
            scorecard(name, supplier_id=name, **metrics)
            for name, (metrics, _) in overrides.items()
        ),
    )
    landing.send(
        PERFORMANCE_FEED, scorecard("E", supplier_id="unknown", on_time_delivery_rate=0)
    )
    scores_df = TableResolver.landed(spark, landing.path)["supplier_risk_score"]
    risk_columns = (
        "primary_risk_reason",
        "round(computed_supplier_risk_score, 6)",
        "risk_band",
    )
    assert index_by_key(scores_df, "supplier_id", *risk_columns) == {
        "poor_on_time_delivery": ("poor_on_time_delivery", 0.75, "high"),
        "high_defect_rate": ("high_defect_rate", 0.31, "medium"),
        "high_average_delay": ("high_average_delay", 0.1125, "low"),
        "low_supplier_reliability": ("low_supplier_reliability", 0.125, "low"),
        "low_quality_score": ("low_quality_score", 0.05, "low"),
        "healthy": ("healthy", 0.0, "low"),
        "unknown": ("poor_on_time_delivery", None, "low"),
    }


def test_high_risk_supplier_product_is_critical_only_with_revenue(spark, landing):
    landing.land("supplier_master", {})
    landing.land(
        "product_master",
        {},
        {"product_id": "unsold"},
        {"product_id": "other", "supplier_id": "SUP2"},
    )
    landing.send(
        PERFORMANCE_FEED,
        scorecard("E", on_time_delivery_rate=0, defect_rate=1, avg_delay_days=15),
    )
    landing.send(ORDER_FEED, order("E"))
    dependencies_df = TableResolver.landed(spark, landing.path)[
        "supplier_product_dependency"
    ]
    bands = index_by_key(dependencies_df, "product_id", "dependency_risk_band")
    assert bands == {"P1": "critical", "unsold": "high", "other": "low"}


def test_delay_impact_depends_on_duration_and_shipment_value(spark, landing):
    landing.land_sound_masters()
    landing.send(
        SHIPMENT_FEED,
        shipment("flagged", shipment_status="delayed"),
        *(
            shipment(f"{days} days", delay_days=days, quantity=4999)
            for days in (0, 2, 3, 6, 7)
        ),
        delivery("dear", delay_days=7, quantity=5000),
        shipment("unpriced", delay_days=7, quantity=5000, product_id="unknown"),
    )
    tables = TableResolver.landed(spark, landing.path)
    assert index_by_key(
        tables["shipment_delay_impact"],
        "event_id",
        "is_delayed",
        "impact_band",
        "source_name",
    ) == {
        "flagged": (True, "none", "Warehouse"),
        "0 days": (False, "none", "Warehouse"),
        "2 days": (True, "low", "Warehouse"),
        "3 days": (True, "medium", "Warehouse"),
        "6 days": (True, "medium", "Warehouse"),
        "7 days": (True, "high", "Warehouse"),
        "dear": (True, "critical", None),
        "unpriced": (True, "high", "Warehouse"),
    }
    strict_ratings_df = shipment_ratings(
        *tables.fetch("silver_shipments", "silver_products"), DelayPolicy(2, 1, 100)
    )
    assert (
        index_by_key(strict_ratings_df, "event_id", "impact_band")["2 days"]
        == "critical"
    )


def test_replenishment_priority_action_and_health_score_per_scenario(spark, landing):
    stock = {"full": 5, "urgent": 5, "planned": 15, "waiting": 50, "calm": 50}
    landing.land("product_master", *({"product_id": name} for name in [*stock, "idle"]))
    landing.land(
        "store_master",
        *({"store_id": name, "warehouse_id": name} for name in [*stock, "idle"]),
    )
    landing.land(
        "warehouse_master", *({"warehouse_id": name} for name in [*stock, "idle"])
    )
    landing.land(
        "warehouse_master", {"warehouse_id": "full", "current_utilization_pct": 0.9}
    )
    landing.send(
        INVENTORY_FEED,
        *(
            movement(name, stock[name], location_id=name, product_id=name)
            for name in stock
        ),
    )
    landing.send(
        SHIPMENT_FEED,
        shipment("late", destination_id="waiting", product_id="waiting", delay_days=9),
    )
    tables = TableResolver.landed(spark, landing.path)
    assert index_by_key(
        tables["store_replenishment"],
        "store_id",
        "replenishment_priority",
        "warehouse_action",
    ) == {
        "full": ("urgent", "rebalance_or_expedite_from_alternate_warehouse"),
        "urgent": ("urgent", "replenish_from_serving_warehouse"),
        "planned": ("planned", "schedule_replenishment"),
        "waiting": ("monitor_delay", "track_inbound_shipment"),
        "calm": ("normal", "no_action"),
    }
    scores = index_by_key(
        tables["entity_verdicts"], "concat(entity_type, ' ', entity_id)", "health_score"
    )
    assert {
        entity_type: [scores[f"{entity_type} {name}"] for name in [*stock, "idle"]]
        for entity_type in ("product", "store")
    } == {
        "product": [40, 40, 70, 50, 90, 90],
        "store": [40, 40, 70, 55, 90, 90],
    }
    assert [scores[f"warehouse {name}"] for name in [*stock, "idle"]] == [
        45,
        55,
        75,
        90,
        90,
        90,
    ]


def test_refresh_overwrites_stored_view_and_updates_timestamp(spark, landing, lake):
    snapshots = []
    for event_id in ("E1", "E2"):
        landing.send(ORDER_FEED, order(event_id))
        gold.product_demand_summary(spark, landing.path, lake.root)
        snapshots += rows(
            lake.read("gold/product_demand_summary"), "gold_updated_at", "order_count"
        )
    assert [order_count for _, order_count in snapshots] == [1, 2]
    assert snapshots[0][0] < snapshots[1][0]


@pytest.fixture(scope="module")
def messy_tables(spark, messy_dir):
    return TableResolver.landed(spark, messy_dir).sharing(
        *SILVER_EVENTS, *SILVER_MASTERS
    )


@pytest.mark.parametrize("slim_table", SLIM_TO_FULL_TABLE)
def test_slim_table_is_projection_of_full_table(messy_tables, slim_table):
    slim_df, full_df = messy_tables.fetch(slim_table, SLIM_TO_FULL_TABLE[slim_table])
    slim_df = slim_df.drop(
        "_ingestion_timestamp"
    )  # Set at read time, so it differs between runs.
    assert_rows_equal(
        collect_records(slim_df), collect_records(full_df.select(slim_df.columns))
    )


@pytest.mark.parametrize(
    "view", ["product_demand_summary", "store_sales_summary", "customer_order_summary"]
)
@pytest.mark.parametrize("pairs_per_row", [0, 1])
def test_treating_some_or_all_order_ids_as_skewed_preserves_results(
    messy_tables, messy_dir, view, pairs_per_row
):
    operator, *inputs = GOLD[view]
    actual_df = operator(
        *messy_tables.fetch(*inputs), DemandPolicy(pairs_per_row=pairs_per_row)
    )
    assert_rows_equal(collect_records(actual_df), run_plain_sql(view, messy_dir))
