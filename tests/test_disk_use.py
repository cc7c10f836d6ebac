"""Tests for the shuffle volume and storage use of event tables and their views. All messages are synthetic."""

from supplyweave.operators import events
from supplyweave.operators.relational import first_per_key
from supplyweave.sources.feeds import ORDER_FEED
from supplyweave.sources.landing import Landing
from supplyweave.streaming import silver
from tests.support.landing import item, order
from tests.support.results import rows


def test_silver_load_shuffles_only_orders_and_items_with_duplicate_keys(
    spark, landing, lake, monkeypatch
):
    shuffled_row_counts = {}

    def first_per_key_spy(df, keys, arrival_order):
        shuffled_row_counts[keys] = df.count()
        return first_per_key(df, keys, arrival_order)

    monkeypatch.setattr(silver, "first_per_key", first_per_key_spy)
    unique_orders = [order(f"E{i}", items=[item("I1", quantity=1)]) for i in range(10)]
    resent_order = order("E0", items=[item("I1", quantity=2), item("I2", quantity=3)])
    duplicate_item_order = order(
        "R", items=[item("I1", quantity=4), item("I1", quantity=5)]
    )
    landing.send(ORDER_FEED, *unique_orders, resent_order, duplicate_item_order)
    order_items_df = silver.load_from_feed(
        lake, Landing(spark, landing.path), events.ORDER_ITEMS, events.ORDERS
    )
    expected = [
        *((f"E{i}", "I1", 1) for i in range(10)),
        ("E0", "I2", 3),
        ("R", "I1", 4),
    ]
    assert rows(order_items_df, "event_id", "order_item_id", "quantity") == sorted(
        expected
    )
    assert shuffled_row_counts == {events.ORDERS.key: 2, events.ORDER_ITEMS.key: 4}
