"""Tests for deduplication and validation in the silver event tables."""

from supplyweave.plans.tables import TableResolver
from supplyweave.queries import audits
from supplyweave.sources.feeds import ORDER_FEED, PERFORMANCE_FEED, SHIPMENT_FEED
from tests.support.landing import FeedRecord, delivery, item, order, scorecard, shipment
from tests.support.results import index_by_key, rows


def test_deduplication_keeps_earliest_arrival_regardless_of_file_order(spark, landing):
    earlier = "2026-01-10T12:00:00Z"
    later = "2026-03-10T12:00:00Z"
    landing.send(
        ORDER_FEED,
        FeedRecord(order("by time", order_total=2), at=later),
        FeedRecord(order("by time", order_total=1), at=earlier, partition=3),
        FeedRecord(order("by partition", order_total=2), at=earlier, partition=2),
        FeedRecord(order("by partition", order_total=1), at=earlier, partition=1),
        FeedRecord(order("by offset", order_total=2), at=earlier, offset=2**40),
        FeedRecord(order("by offset", order_total=1), at=earlier, offset=99),
    )
    orders_df = TableResolver.landed(spark, landing.path)["silver_orders"]
    assert index_by_key(orders_df, "event_id", "order_total") == {
        "by time": 1,
        "by partition": 1,
        "by offset": 1,
    }


def test_correction_of_invalid_event_is_dropped_as_duplicate(spark, landing):
    landing.send(
        ORDER_FEED,
        order("E1", order_total=-1),
        order("E1"),
        order("E2", event_timestamp="unknown"),
    )
    assert rows(
        TableResolver.landed(spark, landing.path)["silver_orders"],
        "event_id",
        "event_timestamp",
    ) == [("E2", None)]


def test_duplicate_event_adds_only_new_items_and_invalid_header_keeps_items(
    spark, landing
):
    landing.send(
        ORDER_FEED,
        order(
            "E1",
            event_type="other",
            items=[item("A", quantity=1), item("A", quantity=2), item("B", quantity=0)],
        ),
        order(
            "E1",
            items=[
                item("A", quantity=3),
                item("B", quantity=4),
                item("C", quantity=5),
                item(None),
            ],
        ),
        order("E2", items=[]),
    )
    items_df = TableResolver.landed(spark, landing.path)["silver_order_items"]
    assert rows(items_df, "order_item_id", "quantity", "eventhub_offset") == [
        ("A", 1, 0),
        ("C", 5, 1),
    ]


def test_shipment_route_must_match_type_but_invalid_dates_are_allowed(spark, landing):
    landing.send(
        SHIPMENT_FEED,
        shipment("store", shipment_date="2026-02-30", carrier="Pigeon"),
        delivery("warehouse"),
        delivery("wrong end", destination_type="store"),
        shipment("no end", source_type=None),
        shipment("wrong case", shipment_status="DELAYED"),
    )
    shipments_df = TableResolver.landed(spark, landing.path)["silver_shipments"]
    assert index_by_key(shipments_df, "event_id", "shipment_date IS NULL") == {
        "store": True,
        "warehouse": False,
    }


def test_performance_month_is_validated_by_format_only(spark, landing):
    months = ["2026-13", "2026-1", "2026-01\n", "２０２６-01", None]
    landing.send(
        PERFORMANCE_FEED,
        *(
            scorecard(f"E{i}", performance_month=month)
            for i, month in enumerate(months)
        ),
    )
    scorecards_df = TableResolver.landed(spark, landing.path)[
        "silver_supplier_performance"
    ]
    assert rows(scorecards_df, "performance_month") == [("2026-13",)]


def test_expectation_metrics_count_deduplicated_rows_and_treat_null_as_failure(
    spark, landing
):
    landing.send(
        ORDER_FEED,
        None,
        order(None),
        order("E1", order_total=None),
        order("E1"),
        order("E2"),
    )
    metrics_df = audits.expectation_metrics(spark, landing.path)
    counts = index_by_key(
        metrics_df, "concat(table_name, '.', rule_name)", "passed_count", "failed_count"
    )
    assert len(counts) == 49
    assert counts["silver_orders.valid_event_id"] == (2, 1)
    assert counts["silver_orders.valid_order_total"] == (1, 2)
    assert counts["silver_shipments.valid_quantity"] == (0, 0)
