"""Tests that streaming results are consistent across batch boundaries and restarts."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from supplyweave.operators import events
from supplyweave.operators.relational import create_literal_df
from supplyweave.plans import master_load
from supplyweave.plans.update import run_update
from supplyweave.queries import events as queries
from supplyweave.sources.feeds import INVENTORY_FEED, ORDER_FEED
from supplyweave.sources.keyed_table import KeyedTable
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import Landing
from supplyweave.streaming import bronze, silver
from supplyweave.streaming.bounded_dedup import BoundedDeduplicator
from supplyweave.streaming.inbox import split_by_volume
from supplyweave.streaming.silver import AUDIT_COLUMNS, SilverLoader, load_from_feed
from tests.support.landing import FeedRecord, item, movement, order
from tests.support.results import (
    assert_rows_equal,
    index_by_key,
    run_plain_sql,
    collect_records,
    rows,
)


def crash_after(monkeypatch, target, method_name, calls):
    """Simulate an application crash by patching a method to raise after call number `calls` completes."""
    original = getattr(target, method_name)
    call_log = []

    def wrapper(*args, **kwargs):
        original(*args, **kwargs)
        call_log.append(method_name)
        if len(call_log) == calls:
            raise ConnectionError("simulated crash")

    monkeypatch.setattr(target, method_name, wrapper)


def at(month, minute=0):
    return f"2026-{month:02}-10T12:{minute:02}:00Z"


def test_bronze_keeps_every_record_unchanged(spark, messy_dir):
    bronze_df = queries.event_bronze_ingest(spark, messy_dir)
    assert bronze_df.filter("_ingestion_timestamp IS NULL").isEmpty()
    assert_rows_equal(
        collect_records(bronze_df.drop("_ingestion_timestamp")),
        run_plain_sql("bronze_events", messy_dir),
    )


def test_bronze_ingests_each_file_once(spark, landing, lake):
    source = Landing(spark, landing.path)
    landing.send(ORDER_FEED, order("E1"), None)
    bronze.ingest(lake, source, ORDER_FEED)
    bronze.ingest(lake, source, ORDER_FEED)
    landing.send(ORDER_FEED, FeedRecord("cut off", offset=50))
    bronze_df = bronze.ingest(lake, source, ORDER_FEED)
    assert rows(bronze_df, "eventhub_offset", "raw_payload") == [
        (0, json.dumps(order("E1"))),
        (1, None),
        (50, "cut off"),
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_incremental_silver_load_matches_full_load(
    spark, landing, lake, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(silver, "MAX_BROADCAST_IDS", broadcast_ids)
    loader = SilverLoader(lake, events.ORDER_ITEMS)
    batches = (
        [order("E1", items=[item("A"), item("B", quantity=0)]), order(None)],
        [
            order("E1", items=[item("A", quantity=9), item("B"), item("C")]),
            order(None),
            order("E2"),
        ],
        [order("E2")],
    )
    for messages in batches:
        landing.send(ORDER_FEED, *messages)
        load_from_feed(lake, Landing(spark, landing.path), events.ORDER_ITEMS)
    assert_rows_equal(
        collect_records(loader.read().drop(*AUDIT_COLUMNS)),
        run_plain_sql("silver_order_items", landing.path),
    )
    assert rows(lake.read(loader.rejections), "event_id", "order_item_id") == [
        (None, "I1"),
        ("E1", "B"),
    ]
    totals_df = (
        lake.read(loader.metrics)
        .groupBy("rule_name")
        .sum("passed_count", "failed_count")
        .toDF("rule", "ok", "bad")
    )
    assert index_by_key(totals_df, "rule", "ok", "bad")["valid_quantity"] == (4, 1)


@pytest.mark.parametrize("published_parts", [1, 2, 3])
def test_silver_recovers_from_crash_between_writes(
    spark, landing, lake, monkeypatch, published_parts
):
    source = Landing(spark, landing.path)
    landing.send(ORDER_FEED, order("E1"), order("E2", store_id=None))
    crash_after(monkeypatch, Lakehouse, "publish", published_parts)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        load_from_feed(lake, source, events.ORDERS)
    landing.send(ORDER_FEED, order("E1"), order("E2"), order("E3"))
    assert rows(load_from_feed(lake, source, events.ORDERS), "event_id") == [
        ("E1",),
        ("E3",),
    ]
    metrics_df = lake.read("monitoring/expectation_metrics/silver_orders").filter(
        "rule_name = 'valid_store_id'"
    )
    assert rows(metrics_df, "sum(passed_count)", "sum(failed_count)") == [(2, 1)]


def test_single_day_backlog_loads_in_bounded_batches_and_resumes_after_crash(
    spark, landing, lake, monkeypatch
):
    for minutes in (range(6, 12), range(6)):
        landing.send(
            ORDER_FEED,
            *(FeedRecord(order(f"E{m % 9}", order_total=m), at(1, m)) for m in minutes),
        )
    source = Landing(spark, landing.path)
    batch_splitter = split_by_volume(messages_per_batch=4)
    crash_after(monkeypatch, SilverLoader, "insert", calls=2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        load_from_feed(lake, source, events.ORDERS, cuts=batch_splitter)
    assert index_by_key(
        lake.read("silver/silver_orders").groupBy("batch_id").count(),
        "batch_id",
        "count",
    ) == {0: 4, 1: 4}
    orders_df = load_from_feed(lake, source, events.ORDERS, cuts=batch_splitter)
    assert index_by_key(orders_df, "event_id", "order_total") == {
        f"E{minute}": minute for minute in range(9)
    }


def test_bronze_ingests_backlog_in_micro_batches(spark, landing, lake):
    for event_id in "ABC":
        landing.send(ORDER_FEED, order(event_id))
    assert (
        bronze.ingest(
            lake, Landing(spark, landing.path, portion_bytes=1), ORDER_FEED
        ).count()
        == 3
    )
    assert (
        len(
            lake.files.matching(
                f"{lake.progress('bronze/orders_events_raw')}/commits/[0-9]*"
            )
        )
        == 4
    )


def test_different_jobs_load_same_silver_table_sequentially(spark, landing, lake):
    def load_via_bronze(*_):
        bronze.ingest(lake, Landing(spark, landing.path), ORDER_FEED)
        return silver.load_from_bronze(lake, events.ORDERS, events.ORDER_ITEMS)

    jobs = (
        queries.silver_orders,
        queries.stream_orders_late_cutoff,
        load_via_bronze,
        queries.silver_orders,
    )
    for run_index, job in enumerate(jobs):
        landing.send(ORDER_FEED, order(f"E{run_index}"))
        assert rows(job(spark, landing.path, lake.root), "event_id") == [
            (f"E{i}",) for i in range(run_index + 1)
        ]


def test_bounded_deduplication_retains_state_for_lagging_partition(
    spark, landing, lake
):
    landing.send(
        ORDER_FEED,
        FeedRecord(order("slow"), at(1, 0), partition=1),
        FeedRecord(order("fast"), at(1, 50)),
    )
    queries.stream_dedup_bounded(spark, landing.path, lake.root)
    landing.send(ORDER_FEED, FeedRecord(order("slow"), at(1, 5), partition=1))
    counts_df = queries.stream_dedup_bounded(spark, landing.path, lake.root)
    assert index_by_key(counts_df, "event_id", "received_count", "emitted_count") == {
        "slow": (2, 1),
        "fast": (1, 1),
    }


def test_stream_fails_when_existing_table_has_no_checkpoint(
    spark, landing, lake, tmp_path
):
    source = Landing(spark, landing.path)
    bronze.ingest(lake, source, ORDER_FEED)
    with pytest.raises(RuntimeError, match="Restore it"):
        bronze.ingest(
            Lakehouse(spark, lake.root, str(tmp_path / "elsewhere")), source, ORDER_FEED
        )


def test_incremental_update_ingests_only_new_messages(spark, landing, lake):
    source = Landing(spark, landing.path)
    landing.land_sound_masters()
    landing.send(ORDER_FEED, order("E1"))
    master_load.load_masters(lake, source)
    run_update(lake, source)
    first_load = rows(lake.read("silver/silver_orders"))
    landing.send(ORDER_FEED, order("E1", order_total=99), order("E2", customer_id="C2"))
    counts = index_by_key(run_update(lake, source), "table_name", "row_count")
    assert len(counts) == 19
    assert (
        counts["orders_events_raw"],
        counts["silver_orders"],
        counts["customer_order_summary"],
    ) == (3, 2, 2)
    assert (counts["silver_shipments"], counts["entity_health"]) == (0, 4)
    assert (
        rows(lake.read("silver/silver_orders").filter("event_id = 'E1'")) == first_load
    )


def test_late_events_are_dropped_before_deduplication(spark, landing, lake):
    landing.send(
        ORDER_FEED,
        FeedRecord(order("ancient", event_timestamp="1970-01-01T00:00:00Z"), at(1)),
        FeedRecord(
            order(
                "invalid", event_timestamp="2026-01-10T12:10:00.000900Z", store_id=None
            ),
            at(1),
        ),
        FeedRecord(order("resent", event_timestamp="2026-01-10T12:00:00Z"), at(2)),
        FeedRecord(
            order("resent", event_timestamp="2026-01-10T12:00:00.000001Z"), at(2, 1)
        ),
        FeedRecord(order("undated", event_timestamp=None), at(2)),
        FeedRecord(order("late", event_timestamp=at(1)), at(4)),
    )
    for _ in range(2):
        orders_df = queries.stream_orders_late_cutoff(spark, landing.path, lake.root)
    assert index_by_key(orders_df, "event_id", "eventhub_offset", "run_month") == {
        "ancient": (0, "2026-01"),
        "resent": (3, "2026-02"),
        "undated": (4, "2026-02"),
    }
    report_df = lake.read("monitoring/late_events/silver_orders")
    assert index_by_key(report_df, "run_month", "late_count") == {
        "2026-01": 0,
        "2026-02": 1,
        "2026-04": 1,
    }


def test_bounded_deduplication_retains_ten_minutes_of_state_across_restarts(
    spark, landing, lake
):
    landing.send(
        ORDER_FEED,
        *(
            FeedRecord(order(event_id), at(1, minute))
            for event_id, minute in [("old", 0), ("new", 20)]
        ),
    )
    queries.stream_dedup_bounded(spark, landing.path, lake.root)
    dedup = BoundedDeduplicator(lake, ORDER_FEED)
    assert rows(dedup.memory(), "passed_id") == [("new",)]
    second_batch = [
        ("new", 30),
        ("old", 30),
        ("third", 32),
        ("third", 31),
        (None, 31),
        ("lagging", 1),
    ]
    landing.send(
        ORDER_FEED,
        *(
            FeedRecord(order(event_id), at(1, minute))
            for event_id, minute in second_batch
        ),
    )
    counts_df = queries.stream_dedup_bounded(spark, landing.path, lake.root)
    counts_by_id = index_by_key(
        counts_df, "event_id", "received_count", "emitted_count"
    )
    assert counts_by_id == {
        "old": (2, 2),
        "new": (2, 1),
        "third": (2, 1),
        "lagging": (1, 1),
    }
    emitted_df = dedup.read().filter("event_id = 'third'")
    assert rows(emitted_df, "eventhub_enqueued_timestamp") == [
        (datetime(2026, 1, 10, 12, 31),)
    ]


def test_bounded_deduplication_emits_every_event_and_drops_duplicates_within_window(
    spark, messy_dir
):
    arrival_times = {}
    for message in run_plain_sql("judged_orders", messy_dir):
        if message["event_id"] is not None:
            arrival_times.setdefault(message["event_id"], []).append(
                message["msg_timestamp"]
            )
    counts = collect_records(queries.stream_dedup_bounded(spark, messy_dir))
    assert {row["event_id"] for row in counts} == arrival_times.keys()
    for row in counts:
        times = arrival_times[row["event_id"]]
        assert (row["received_count"], row["first_received_at"]) == (
            len(times),
            min(times),
        )
        assert (
            1
            <= row["emitted_count"]
            <= 1 + sum(time > min(times) + timedelta(minutes=10) for time in times)
        )


def test_inventory_position_ignores_stale_events_and_replayed_batches(
    spark, landing, lake, monkeypatch
):
    landing.send(
        INVENTORY_FEED,
        FeedRecord(movement("straggler", 1, event_timestamp=at(1)), at(5)),
        FeedRecord(movement("equally new", 2, event_timestamp=at(2)), at(3)),
        FeedRecord(movement("first", 3, event_timestamp=at(2)), at(2)),
        FeedRecord(movement("elsewhere", 4, location_id="S2"), at(1)),
        FeedRecord(
            movement("undated", 5, location_id="S3", event_timestamp=None), at(1)
        ),
    )
    crash_after(monkeypatch, KeyedTable, "upsert", calls=2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        queries.stream_inventory_position(spark, landing.path, lake.root)
    stock_df = queries.stream_inventory_position(spark, landing.path, lake.root)
    assert index_by_key(stock_df, "location_id", "event_id") == {
        "S1": "equally new",
        "S2": "elsewhere",
    }


def test_alert_fires_once_per_transition_to_critical_despite_crash(
    spark, landing, lake, monkeypatch
):
    history = [
        ("born critical", 5, 1, 1),
        ("still critical", 4, 3, 3),
        ("stale recovery", 90, 2, 3),
        ("critical again", 3, 3, 4),
        ("recovered", 15, 4, 4),
        ("stale fall", 0, 1, 5),
        ("fell", 10, 4, 5),
    ]
    landing.send(
        INVENTORY_FEED,
        *(
            FeedRecord(
                movement(event_id, stock, event_timestamp=at(event_month)),
                at(arrival_month),
            )
            for event_id, stock, event_month, arrival_month in history
        ),
    )
    crash_after(monkeypatch, KeyedTable, "upsert", calls=3)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        queries.stream_stockout_alerts(spark, landing.path, lake.root)
    alerts_df = queries.stream_stockout_alerts(spark, landing.path, lake.root)
    assert rows(alerts_df, "event_id", "previous_status") == [
        ("born critical", None),
        ("fell", "reorder"),
    ]


def test_late_order_updates_daily_sales_and_replay_is_idempotent(
    spark, landing, lake, monkeypatch
):
    landing.send(
        ORDER_FEED,
        FeedRecord(order("E1"), at(1)),
        FeedRecord(order("E1"), at(3)),
        FeedRecord(order("E2"), at(3)),
    )
    crash_after(monkeypatch, KeyedTable, "upsert", calls=2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        queries.stream_store_sales_daily(spark, landing.path, lake.root)
    daily_sales_df = queries.stream_store_sales_daily(spark, landing.path, lake.root)
    assert rows(daily_sales_df, "sales_date", "order_event_count", "order_value") == [
        (date(2026, 1, 10), 2, 20.0)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_inventory_position,
        queries.stream_stockout_alerts,
        queries.stream_store_sales_daily,
    ],
)
def test_live_table_starts_empty_and_is_populated_when_messages_arrive(
    spark, landing, lake, query
):
    empty_df = query(spark, landing.path, lake.root)
    assert empty_df.isEmpty()
    landing.send(ORDER_FEED, order("E1"))
    landing.send(INVENTORY_FEED, movement("E1", 0))
    populated_df = query(spark, landing.path, lake.root)
    assert (populated_df.count(), populated_df.dtypes) == (1, empty_df.dtypes)


@pytest.mark.parametrize("table", events.EVENT_TABLES, ids=lambda table: table.name)
def test_parsed_schema_matches_declared_schema(spark, table):
    parsed_df = events.silver_events(
        create_literal_df(spark, bronze.BRONZE_SCHEMA), table
    )
    assert parsed_df.schema.simpleString() == table.schema().simpleString()
