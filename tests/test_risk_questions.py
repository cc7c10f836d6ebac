"""Tests for risk queries and sourcing reports on small graphs with hand-computed expected results."""

import pyarrow as pa
import pytest

from supplyweave.operators.analytics import returns, sourcing
from supplyweave.operators.graph import questions
from supplyweave.queries import risk
from supplyweave.sources.feeds import INVENTORY_FEED
from tests.support.landing import movement
from tests.support.results import index_by_key, rows

# Default row for each table. Tests override only the columns they need.
DEFAULT_ROWS = {
    "suppliers": {
        "supplier_id": "calm",
        "supplier_name": "Supplier",
        "risk_band": "low",
        "computed_supplier_risk_score": 0.1,
        "primary_risk_reason": "healthy",
    },
    "products": {
        "product_id": "P",
        "product_name": "Product",
        "category": "Home",
        "supplier_id": "calm",
        "demand_band": "low",
        "total_quantity_sold": 1,
        "total_revenue": 1.0,
        "highest_stockout_risk_band": "low",
        "high_stockout_location_count": 0,
    },
    "stores": {"store_id": "S", "store_name": "Store"},
    "warehouses": {"warehouse_id": "W", "warehouse_name": "Warehouse"},
    "shipments": {
        "shipment_id": "SH",
        "product_id": "P",
        "source_type": "warehouse",
        "source_id": "W",
        "destination_type": "store",
        "destination_id": "S",
        "carrier": "UPS",
        "quantity": 1,
        "is_delayed": True,
        "delay_days": 1,
        "delay_severity": "minor",
        "impact_band": "low",
    },
    "supplies": {
        "supplier_id": "calm",
        "product_id": "P",
        "dependency_risk_band": "low",
        "total_revenue": 1.0,
        "primary_risk_reason": "healthy",
    },
    "serves": {"warehouse_id": "W", "store_id": "S"},
    "stocks": {
        "location_type": "store",
        "location_id": "S",
        "product_id": "P",
        "available_stock": 50,
        "reorder_point": 20,
        "inventory_status": "healthy",
        "stockout_risk_band": "low",
        "replenishment_priority": "normal",
        "warehouse_action": "no_action",
    },
    "dependencies": {
        "category": "Home",
        "sub_category": "Kitchen",
        "supplier_id": "a",
        "risk_band": "low",
        "total_revenue": 1.0,
    },
    "lines": {"product_id": "P", "customer_id": "C", "line_total": 1.0},
    "returns": {"return_id": "R", "customer_id": "C", "refund_amount": 1.0},
}
HIGH_RISK_SUPPLIER = {"supplier_id": "risky", "risk_band": "high"}


@pytest.fixture
def make(spark):
    def create_df(table_name, *overrides):
        schema = pa.Table.from_pylist([DEFAULT_ROWS[table_name]]).schema
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [DEFAULT_ROWS[table_name] | override for override in overrides or [{}]],
                schema,
            )
        )

    return create_df


def test_supplier_impact_ranks_null_revenue_first_and_breaks_ties_by_product_id(make):
    revenues = {f"P{index:02}": 5.0 for index in range(22)} | {
        "unsold": None,
        "top": 9.0,
    }
    supplies = [
        {"supplier_id": "risky", "product_id": product, "total_revenue": revenue}
        for product, revenue in revenues.items()
    ]
    supplies += [
        {"total_revenue": 99.0},
        {"product_id": "own", "dependency_risk_band": "high", "total_revenue": 7.0},
    ]
    products_df = make(
        "products", *({"product_id": product} for product in (*revenues, "P", "own"))
    )
    result_df = questions.supplier_impact(
        make("supplies", *supplies),
        make("suppliers", {}, HIGH_RISK_SUPPLIER),
        products_df,
    )
    expected = ["unsold", "top", "own", *(f"P{index:02}" for index in range(17))]
    assert rows(result_df, "rank_no", "product_id") == list(
        enumerate(expected, start=1)
    )


def test_high_demand_queries_filter_by_supplier_risk_and_shipment_delay(make):
    demand_bands = {"both": "high", "wanted": "high", "exposed": "medium"}
    products_df = make(
        "products",
        *(
            {"product_id": product, "demand_band": band}
            for product, band in demand_bands.items()
        ),
    )
    supplies_df = make(
        "supplies",
        *(
            {"product_id": product, "supplier_id": "risky"}
            for product in ("both", "exposed")
        ),
        {},
    )
    result_df = questions.high_demand_high_risk(
        supplies_df, make("suppliers", {}, HIGH_RISK_SUPPLIER), products_df
    )
    assert rows(result_df, "product_id", "supplier_id") == [("both", "risky")]
    shipments_df = make(
        "shipments",
        {"product_id": "wanted"},
        {"product_id": "exposed"},
        {"product_id": "both", "is_delayed": False},
    )
    assert rows(
        questions.delays_on_high_demand(shipments_df, products_df), "product_id"
    ) == [("wanted",)]


def test_urgent_replenishment_requires_serving_warehouse_and_enforces_limit_on_ties(
    make,
):
    urgent = {"replenishment_priority": "urgent"}
    stocks_df = make(
        "stocks",
        *(urgent | {"product_id": product} for product in "cba"),
        urgent | {"product_id": "d", "reorder_point": 21},
        urgent | {"location_id": "unserved"},
        {},
    )
    products_df = make("products", *({"product_id": product} for product in "abcdP"))
    stores_df = make("stores", {}, {"store_id": "unserved"})
    result_df = questions.urgent_replenishment(
        stocks_df, make("serves"), make("warehouses"), stores_df, products_df
    )
    assert rows(result_df, "warehouse_id", "product_id") == [
        ("W", product) for product in "abcd"
    ]
    assert rows(questions.most_urgent(result_df, 3), "rank_no", "product_id") == [
        (1, "d"),
        (2, "a"),
        (3, "b"),
    ]


def test_delayed_shipments_require_matching_product_but_not_destination(make):
    shipments_df = make(
        "shipments",
        {
            "shipment_id": "astray",
            "delay_days": 9,
            "destination_id": "unknown",
            "impact_band": "high",
        },
        {"shipment_id": "b", "delay_days": 8, "impact_band": "critical"},
        {
            "shipment_id": "a",
            "delay_days": 8,
            "destination_type": "warehouse",
            "destination_id": "W",
        },
        {
            "shipment_id": "unknown goods",
            "delay_days": 99,
            "product_id": "unknown",
            "impact_band": "high",
        },
        {"shipment_id": "on time", "delay_days": 0, "is_delayed": False},
    )
    result_df = questions.delayed_shipments(
        shipments_df, make("products"), make("stores"), make("warehouses")
    )
    assert rows(
        result_df,
        "rank_no",
        "shipment_id",
        "destination_store_id",
        "destination_warehouse_id",
    ) == [
        (1, "astray", None, None),
        (2, "a", None, "W"),
        (3, "b", "S", None),
    ]
    store_shipments_df = questions.delayed_shipments_to_stores(
        shipments_df, make("products"), make("stores")
    )
    assert rows(store_shipments_df, "shipment_id") == [("b",)]
    stockout_risk_df = make(
        "products",
        *(
            {"product_id": product, "highest_stockout_risk_band": "high"}
            for product in "PQ"
        ),
    )
    stockout_and_delay_df = questions.stockout_and_delay_products(
        shipments_df, stockout_risk_df
    )
    assert rows(
        stockout_and_delay_df, "product_id", "delayed_shipment_count", "max_delay_days"
    ) == [("P", 3, 9)]


def test_supplier_delay_propagates_to_all_stores_served_by_warehouse(make):
    delayed_inbound = {
        "source_type": "supplier",
        "source_id": "calm",
        "destination_type": "warehouse",
        "destination_id": "W",
    }
    overrides = [
        {},
        {"quantity": 2},
        {"product_id": "Q", "delay_days": 4},
        {"is_delayed": False},
        {"source_id": "?"},
    ]
    serves_df = make(
        "serves", {}, {"store_id": "bare"}, {"warehouse_id": "other", "store_id": "far"}
    )
    shipments_df = make(
        "shipments", *(delayed_inbound | override for override in overrides)
    )
    assert rows(
        questions.supplier_delay_to_stores(
            shipments_df, make("suppliers"), serves_df, make("stocks")
        )
    ) == [
        ("calm", "S", "W", 3, 4, 4, 1),
        ("calm", "bare", "W", 3, 4, 4, 0),
    ]


def test_path_is_kept_without_shipments_but_dropped_when_all_shipments_are_filtered_out(
    make,
):
    supplier_by_product = {
        "idle": "risky",
        "twice": "risky",
        "mixed": "calm",
        "harmless": "calm",
        "quiet": "calm",
    }
    shipment_impacts = [
        ("twice", "low"),
        ("twice", None),
        ("mixed", "low"),
        ("mixed", "critical"),
        ("harmless", "medium"),
    ]
    shipments = [
        {"shipment_id": str(index), "product_id": product, "impact_band": band}
        for index, (product, band) in enumerate(shipment_impacts)
    ]
    result_df = questions.end_to_end_paths(
        make(
            "supplies",
            *(
                {"product_id": product, "supplier_id": supplier}
                for product, supplier in supplier_by_product.items()
            ),
        ),
        make("stocks", *({"product_id": product} for product in supplier_by_product)),
        make("serves"),
        make(
            "shipments",
            *shipments,
            {"product_id": "quiet", "destination_id": "other", "impact_band": "high"},
        ),
        make("suppliers", {}, HIGH_RISK_SUPPLIER),
        make("products", *({"product_id": product} for product in supplier_by_product)),
        make("stores"),
        make("warehouses"),
    )
    assert rows(result_df, "product_id", "shipment_id") == [
        ("idle", None),
        ("mixed", "3"),
        ("twice", "0"),
        ("twice", "1"),
    ]


def test_outage_impact_counts_distinct_stores_and_customers(make):
    critical = {"inventory_status": "critical"}
    warehouse = {"location_type": "warehouse", "location_id": "W"}
    stocks_df = make(
        "stocks",
        {},
        critical | {"product_id": "Q"},
        {"location_id": "S2"},
        critical | warehouse,
    )
    lines_df = make(
        "lines",
        {},
        {"product_id": "Q", "line_total": 2.0},
        {"customer_id": None},
        {"product_id": "other"},
    )
    supplies_df = make("supplies", {}, {"product_id": "Q"})
    result_df = sourcing.outage_impact(
        make("suppliers", {}, HIGH_RISK_SUPPLIER), supplies_df, stocks_df, lines_df
    )
    assert rows(result_df) == [
        ("calm", "low", 2, 1, 2, 1, 1, 4.0),
        ("risky", "high", 0, 0, 0, 0, 0, 0.0),
    ]


def test_concentration_breaks_cent_rounded_ties_by_lowest_supplier_id(make):
    dependencies_df = make(
        "dependencies",
        {"supplier_id": "b", "total_revenue": 40.001},
        {"total_revenue": 30.0},
        {"total_revenue": 10.0},
        {"supplier_id": "c", "total_revenue": 19.999, "risk_band": "high"},
        {"supplier_id": "unsold", "total_revenue": None},
        {"sub_category": None, "total_revenue": 5.0},
        {"sub_category": "Bath", "total_revenue": 0.0},
    )
    result_df = sourcing.concentration(dependencies_df)
    assert index_by_key(result_df, *result_df.columns[1:]) == {
        "Kitchen": pytest.approx((100, 3, "a", 0.4, 0.36, 0.2), abs=1e-4),
        None: (5, 1, "a", 1, 1, 0),
    }


def test_return_anomaly_requires_three_returns_and_three_standard_deviations(make):
    line_counts = {"odd": 4, "few": 1, "steady": 155}
    lines_df = make(
        "lines",
        *(
            {"customer_id": customer}
            for customer, count in line_counts.items()
            for _ in range(count)
        ),
    )
    refunds = [
        ("odd", 5.0),
        ("odd", -1.0),
        ("odd", None),
        ("odd", 2.0),
        *[("few", 1.0)] * 2,
        *[("steady", 1.0)] * 4,
    ]
    refunds += [("never bought", 1.0)] * 9
    return_rows = [
        {"return_id": str(index), "customer_id": customer, "refund_amount": amount}
        for index, (customer, amount) in enumerate(refunds)
    ]
    result_df = returns.return_rate_anomalies(
        lines_df,
        returns.distinct_returns(make("returns", *return_rows, return_rows[0])),
    )
    # The overall rate is 10 returns per 160 order lines, so the expected count for 4 lines is 0.25.
    assert rows(result_df) == [("odd", 4, 4, 0.25, 7.5, 6.0)]


def test_explanation_does_not_truncate_long_product_name(spark, landing):
    product_name = "Kettle " * 60 + "XL"
    landing.land("product_master", {"product_name": product_name})
    landing.send(INVENTORY_FEED, movement("E1", stock=0))
    assert (
        product_name
        in index_by_key(
            risk.risk_explanation_texts(spark, landing.path), "entity_id", "explanation"
        )["P1"]
    )
