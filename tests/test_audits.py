"""Tests for the feed audits. All invalid messages are synthetic."""

import json

from supplyweave.plans.audits import AUDIT_RUNS_TABLE
from supplyweave.queries import audits
from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
)
from tests.support.landing import (
    MISSING,
    FeedRecord,
    delivery,
    item,
    movement,
    order,
    scorecard,
    shipment,
)
from tests.support.results import index_by_key, rows


def test_schema_check_reports_each_invalid_field_once(spark, landing, lake):
    landing.send(
        ORDER_FEED,
        order(
            "E0",
            event_version=1.0,
            correlation_id=MISSING,
            currency="eur",
            Extra={"unchecked": None},
        ),
        order(
            "E1",
            items=[
                item(),
                7,
                item(quantity=0, unit_price="1", discount_pct=1.01),
                item(quantity=1.5),
            ],
        ),
        order("E2", items=[], order_total=None),
        order("E3", payload=[]),
        "[]",
        FeedRecord("[]", offset=4, at="2026-01-10T12:00:04Z"),
    )
    assert rows(
        audits.schema_check_orders(spark, landing.path, lake.root),
        "msg_offset",
        "path",
        "violation",
    ) == [
        (0, "correlation_id", "missing"),
        (0, "event_version", "type"),
        (0, "payload.Extra", "unknown"),
        (0, "payload.currency", "value"),
        (1, "payload.items.1", "type"),
        (1, "payload.items.2.discount_pct", "value"),
        (1, "payload.items.2.quantity", "value"),
        (1, "payload.items.2.unit_price", "type"),
        (1, "payload.items.3.quantity", "type"),
        (2, "payload.items", "value"),
        (2, "payload.order_total", "type"),
        (3, "payload", "type"),
        (4, "", "malformed"),
    ]
    assert rows(lake.read(AUDIT_RUNS_TABLE), "messages_checked", "all_passed") == [
        (5, False)
    ]


def test_schema_check_accepts_valid_messages_with_unusual_formatting(
    spark, landing, lake
):
    landing.send(
        ORDER_FEED,
        json.dumps(order("sorted"), sort_keys=True, indent=2),
        order(
            '"Å"\\',
            event_timestamp="whenever",
            items=[item(quantity=2.0), item(quantity=10**20, unit_price=1e-9)],
        ),
        json.dumps(order("repeated")).replace(
            '"currency"', '"currency": 1, "currency"'
        ),
    )
    assert audits.schema_check_orders(spark, landing.path, lake.root).isEmpty()
    assert rows(lake.read(AUDIT_RUNS_TABLE), "messages_checked", "all_passed") == [
        (3, True)
    ]


def test_schema_check_validates_large_messages_in_full(spark, landing):
    line_items = [item()] * 20_000
    escape_chars = '"\\' * 500_000
    landing.send(
        ORDER_FEED,
        order("E0", items=line_items),
        order("E1", items=[*line_items, item(quantity=0)], note=escape_chars),
    )
    violations_df = audits.schema_check_orders(spark, landing.path)
    assert rows(violations_df, "msg_offset", "path") == [
        (1, "payload.items.20000.quantity"),
        (1, "payload.note"),
    ]


def test_only_actual_delivery_date_is_nullable_but_still_required(spark, landing):
    landing.send(
        SHIPMENT_FEED,
        shipment("E0"),
        shipment("E1", actual_delivery_date=MISSING, shipment_date=None),
    )
    violations_df = audits.schema_check_shipments(spark, landing.path)
    assert index_by_key(violations_df, "path", "violation") == {
        "payload.actual_delivery_date": "missing",
        "payload.shipment_date": "type",
    }


def test_reference_check_selects_master_table_by_entity_type(spark, landing):
    landing.land_sound_masters()
    landing.send(
        ORDER_FEED,
        order(
            "E", customer_id=None, items=[item(name, product_id="p1") for name in "AB"]
        ),
    )
    landing.send(
        INVENTORY_FEED,
        movement("E", location_type="warehouse"),
        movement("F", location_type="supplier"),
    )
    landing.send(
        SHIPMENT_FEED,
        delivery("E"),
        shipment("F", source_type=None, source_id="nowhere"),
    )
    landing.send(PERFORMANCE_FEED, scorecard("E", supplier_id="SUP2"))
    assert rows(
        audits.event_reference_check(spark, landing.path),
        "feed",
        "violation",
        "bad_value",
    ) == [
        ("inventory_feed", "unknown_location_id", "S1"),
        ("order_feed", "unknown_product_id", "p1"),
        ("performance_feed", "supplier_mismatch", "SUP2"),
        ("performance_feed", "unknown_supplier_id", "SUP2"),
        ("shipment_feed", "wrong_flow", "warehouse_to_store"),
    ]


def test_quarantine_assigns_one_reason_per_message_and_is_idempotent(
    spark, landing, lake
):
    landing.send(
        ORDER_FEED,
        order("E1"),
        order("E2", store_id=None, order_total=-1),
        "{",
        order(None),
    )
    audits.event_quarantine(spark, landing.path, lake.root)
    landing.send(
        ORDER_FEED,
        order("E2"),
        order(None),
        FeedRecord(order("E1"), offset=0, at="2026-01-10T12:00:00Z"),
    )
    assert rows(
        audits.event_quarantine(spark, landing.path, lake.root),
        "msg_offset",
        "reason",
        "failed_rules",
    ) == [
        (1, "invalid", "valid_order_total,valid_store_id"),
        (2, "malformed", None),
        (3, "invalid", "valid_event_id"),
        (4, "duplicate", None),
        (5, "invalid", "valid_event_id"),
    ]


def test_offset_gaps_are_counted_across_block_boundaries_and_beyond_32_bits(
    spark, landing
):
    offsets = [*range(60, 128), 129, 191, 193, 255, 256, 2**33, 2**33, 63]
    landing.send(
        ORDER_FEED,
        *(FeedRecord(order("E"), "2026-01-10T12:10:00Z", offset) for offset in offsets),
    )
    landing.send(
        ORDER_FEED,
        *[FeedRecord(order("E"), "2026-01-10T12:10:00.25Z", 63, partition=1)] * 2,
    )
    landing.send(ORDER_FEED, FeedRecord(None, offset=0, partition=2))
    assert rows(audits.feed_health_monitor(spark, landing.path).drop("feed")) == [
        (0, 74, 2, 60, 2**33, 2**33 - 59 - 74, 5, 0, 600.0),
        (1, 1, 1, 63, 63, 0, 0, 1, 600.25),
        (2, 1, 0, 0, 0, 0, 0, 0, None),
    ]


def test_order_totals_check_tolerates_only_rounding_differences(spark, landing):
    discounted_item = item(
        quantity=1, unit_price=10, discount_pct=1 / 3, line_total=6.67
    )
    landing.send(
        ORDER_FEED,
        order("rounded", order_total=6.67, items=[discounted_item]),
        order("mispriced", items=[item(discount_pct=None)]),
        order("lost a line", order_total=20, items=[item("A"), item("B", quantity=0)]),
    )
    mismatches_df = audits.order_totals_check(spark, landing.path)
    assert index_by_key(
        mismatches_df, "event_id", "line_count", "bad_line_count", "total_matches"
    ) == {
        "mispriced": (1, 1, True),
        "lost a line": (1, 0, False),
    }
