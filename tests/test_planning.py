"""Tests for inventory transfers and approximate dashboard aggregates."""

from collections import Counter, defaultdict
from random import Random

import pytest

from supplyweave.operators.analytics import sketches, transfers
from supplyweave.operators.relational import create_literal_df
from supplyweave.queries import planning
from tests.support.results import index_by_key, run_plain_sql, collect_records, rows

STOCKS = (
    "product_id STRING, location_type STRING, location_id STRING, stock_on_hand_after INT, available_stock INT, "
    "reorder_point INT, replenishment_priority STRING"
)


def allocate_unit_by_unit(stocks):
    orders = Counter()
    for product in {edge[0] for edge in stocks}:
        shortage_units, surplus_units = [], []
        for (
            _,
            location_type,
            location_id,
            on_hand,
            available,
            reorder_point,
            priority,
        ) in (edge for edge in stocks if edge[0] == product):
            if location_type == "store":
                shortage_units += [
                    (priority != "urgent", on_hand - reorder_point, location_id)
                ] * (reorder_point - on_hand)
            else:
                surplus_units += [(reorder_point - available, location_id)] * (
                    available - reorder_point
                )
        orders.update(
            (product, surplus[-1], shortage[-1])
            for surplus, shortage in zip(sorted(surplus_units), sorted(shortage_units))
        )
    return orders


def test_transfers_match_unit_by_unit_allocation(spark):
    rng = Random(3)
    stocks = [
        (
            f"P{product}",
            location_type,
            f"L{location}",
            on_hand,
            on_hand - rng.randrange(3),
            6,
            rng.choice(priorities),
        )
        for product in range(25)
        for location_type, priorities in (
            ("store", ["urgent", "planned"]),
            ("warehouse", [None]),
        )
        for location in range(rng.randrange(5))
        for on_hand in [rng.randrange(14)]
    ]
    expected = allocate_unit_by_unit(stocks)
    stocks_df = create_literal_df(spark, STOCKS, stocks)
    assert rows(transfers.transfer_orders(stocks_df)) == sorted(
        (*route, units) for route, units in expected.items()
    )
    for row in collect_records(transfers.transfer_plan(stocks_df)):
        product_store_key = (row["product_id"], row["store_id"])
        received = sum(
            units
            for (product, _, store), units in expected.items()
            if (product, store) == product_store_key
        )
        assert (row["transfer_quantity"], row["unmet_quantity"]) == (
            received,
            row["need"] - received,
        )


def test_stored_transfer_orders_match_plan(spark, messy_dir, lake):
    plan_df = planning.inventory_transfer_plan(spark, messy_dir, lake.root).filter(
        "transfer_quantity > 0"
    )
    stored_df = lake.read("gold/inventory_transfer_orders").drop("gold_updated_at")
    ordered_quantities = rows(
        stored_df.groupBy("product_id", "store_id").sum("quantity")
    )
    assert ordered_quantities and ordered_quantities == rows(
        plan_df, "product_id", "store_id", "transfer_quantity"
    )
    assert rows(planning.inventory_transfer_orders(spark, messy_dir)) == rows(stored_df)


@pytest.mark.parametrize("data", ["generated_dir", "messy_dir"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customer_ids = defaultdict(list)
    for line in run_plain_sql("silver_order_items", data_dir):
        for period in (
            (f"{line['event_timestamp']:%Y-%m}", "all")
            if line["event_timestamp"]
            else ()
        ):
            customer_ids[line["product_id"], period].append(line["customer_id"])
    estimates = rows(planning.approx_product_reach(spark, data_dir))
    assert [estimate[:2] for estimate in estimates] == sorted(customer_ids)
    for product, period, line_count, customer_count in estimates:
        assert line_count == len(customer_ids[product, period])
        assert customer_count == pytest.approx(
            len(set(customer_ids[product, period]) - {None}), rel=0.03
        )


def test_approx_reach_is_accurate_at_high_cardinality(spark):
    lines_df = spark.range(400_000).selectExpr(
        "'P1' AS product_id",
        "string(id % 150001) AS customer_id",
        "timestamp_seconds(id % 2 * 3e6) AS event_timestamp",
    )
    reach = index_by_key(
        sketches.product_reach(lines_df), "period", "approx_customer_count"
    )
    assert reach == pytest.approx(
        dict.fromkeys(["1970-01", "1970-02", "all"], 150_001), rel=0.04
    )


@pytest.mark.parametrize("data", ["generated_dir", "messy_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for node in run_plain_sql("graph_nodes_shipment", data_dir):
        if node["is_delayed"]:
            groups[node["carrier"], node["shipment_type"]].append(node)
    estimates = collect_records(planning.approx_delay_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        shipments = groups[row.pop("carrier"), row.pop("shipment_type")]
        assert row.pop("delayed_count") == len(shipments)
        for column, estimate in row.items():
            measure = (
                "delay_days"
                if column.startswith("delay")
                else "estimated_shipment_retail_value"
            )
            values, quantile = [
                node[measure] for node in shipments if node[measure] is not None
            ], int(column[-2:]) / 100
            assert estimate in (values or [None])
            assert sum(value < estimate for value in values) <= (
                quantile + 0.001
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.001
            ) * len(values)
