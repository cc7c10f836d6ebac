"""Scalability tests for query plans, shuffles and data skew."""

import re
from collections import Counter

import pytest

from supplyweave.operators.gold import live
from supplyweave.operators.relational import (
    first_per_key,
    join_dimension,
    aggregate_by,
    top_n,
)
from supplyweave.plans.definitions import (
    GOLD,
    GRAPH,
    REPORTS,
    SILVER_EVENTS,
    SILVER_MASTERS,
)
from supplyweave.plans.tables import TableResolver
from supplyweave.queries.catalogue import QUERIES
from supplyweave.sources.lakehouse import Lakehouse, materialise
from tests.support.results import rows, settings

ITERATIVE_QUERIES = {"risk_propagation_paths", "risk_exposure_scores"}

# The only plans that shuffle to a single partition: one row per warehouse, and one partial sum per task.
SINGLE_PARTITION_QUERIES = {"warehouses_most_at_risk", "return_rate_anomalies"}

# Make small test tables behave like large ones: disable auto-broadcast and lower the partition size thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_single_key_movements(spark, n_movements, stock="id"):
    """Build movements for one product and store with identical event and enqueue timestamps."""
    return spark.range(n_movements).selectExpr(
        "string(id) AS event_id",
        "'P1' AS product_id",
        "'store' AS location_type",
        "'S1' AS location_id",
        "'sale' AS movement_type",
        *(
            f"TIMESTAMP '2026-01-01T00:00:00Z' AS {name}"
            for name in ("event_timestamp", "eventhub_enqueued_timestamp")
        ),
        *(
            f"0 AS {name}"
            for name in (
                "quantity_change",
                "reserved_stock_after",
                "eventhub_partition",
            )
        ),
        "id AS eventhub_offset",
        f"int({stock}) AS stock_on_hand_after",
        "19 AS reorder_point",
        "9 AS safety_stock",
    )


def count_feed_scans(plan):
    return Counter(re.findall(r"Location: .*/(\w+)_feed\.parquet", plan))


@pytest.mark.parametrize(
    ("table", "feeds"),
    [
        ("Supplier", {"performance": 1}),
        ("Shipment", {"shipment": 1}),
        ("SERVES", {"inventory": 1}),
        ("STOCKS", {"inventory": 1, "shipment": 1}),
        ("shipment_delay_impact", {"shipment": 1, "performance": 1}),
        ("supplier_product_dependency", {"order": 1, "performance": 1}),
        ("stockout_and_delay_products", {"inventory": 1, "shipment": 1}),
        ("supplier_outage_impact", {"order": 1, "inventory": 1, "performance": 1}),
    ],
)
def test_table_scans_only_required_feeds(spark, messy_dir, capsys, table, feeds):
    assert (
        count_feed_scans(
            get_query_plan(TableResolver.landed(spark, messy_dir)[table], capsys)
        )
        == feeds
    )


@pytest.mark.parametrize(
    "name",
    [
        "risk_end_to_end",
        "order_totals_check",
        "product_health",
        "store_health",
        "high_demand_high_risk",
        "delays_on_high_demand",
    ],
)
def test_job_using_orders_and_items_scans_order_feed_once(
    spark, landing, capsys, monkeypatch, name
):
    dfs, create = [], Lakehouse.create
    monkeypatch.setattr(
        Lakehouse,
        "create",
        lambda lake, table, df: dfs.append(df) or create(lake, table, df),
    )
    dfs.append(QUERIES[name](spark, landing.path))
    assert sum(count_feed_scans(get_query_plan(df, capsys))["order"] for df in dfs) == 1


def test_plans_avoid_cross_joins_broadcasts_python_udfs_and_unexpected_single_partitions(
    spark, messy_dir, capsys
):
    tables = TableResolver.landed(spark, messy_dir).sharing(
        *SILVER_EVENTS, *SILVER_MASTERS
    )
    names = sorted((GOLD | GRAPH | REPORTS).keys() - ITERATIVE_QUERIES)
    dfs = tables.fetch(*names)
    with settings(spark, LARGE_SCALE_CONF):
        for name, df in zip(names, dfs):
            plan = get_query_plan(df, capsys)
            assert not re.findall("Cartesian|Broadcast|Python|Pandas", plan), name
            assert ("SinglePartition" in plan) == (
                name in SINGLE_PARTITION_QUERIES
            ), name


def test_deduplication_and_top_n_limit_rows_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    plan = get_query_plan(first_per_key(df, ["key"], ["id"]), capsys)
    assert re.search(r"(?s)row_number\(\), 1, Partial.*\) Exchange", plan)
    assert "TakeOrderedAndProject" in get_query_plan(
        top_n(df, ["key", "id"], 20), capsys
    )


def test_skewed_join_key_is_split_across_partitions(spark):
    fact_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS load"
    )
    dim_df = aggregate_by(spark.range(5000), ["id AS key"], "count(*) AS weight")
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_dimension(
            join_dimension(fact_df, dim_df, "key"), dim_df.toDF("key", "again"), "key"
        )
        with_partition_df = joined_df.selectExpr("*", "spark_partition_id() AS task")
        partition_stats_df = aggregate_by(
            with_partition_df, ["task"], "sum(weight * again)", "max(load)"
        )
        sizes = [size for _, size, _ in rows(partition_stats_df)]
    assert sum(sizes) == 300_000
    assert max(sizes) < 30_000


def test_tied_inventory_timestamps_do_not_cause_join_explosion(spark, landing):
    landing.land_sound_masters()
    landed_tables = TableResolver.landed(spark, landing.path)
    movements_df = make_single_key_movements(spark, 200_000)
    upstream = {
        name: landed_tables[name] for name in (*SILVER_MASTERS, "silver_shipments")
    }
    tables = TableResolver.of(
        spark, silver_inventory_movements=movements_df, **upstream
    )
    assert rows(tables["warehouse_health"], "high_stockout_location_count") == [
        (10 * 200_000,)
    ]
    assert rows(tables["STOCKS"], "stock_on_hand_after", "replenishment_priority") == [
        (0, "urgent")
    ]


def test_join_fan_out_from_tied_movements_is_split_across_partitions(spark, landing):
    landing.land_sound_masters()
    landed_tables = TableResolver.landed(spark, landing.path)
    upstream = {
        name: landed_tables[name]
        for name in (*SILVER_MASTERS, "inbound_delays", "store_volumes")
    }
    movements_df = materialise(make_single_key_movements(spark, 2_000))
    with settings(spark, LARGE_SCALE_CONF):
        pairs_df = TableResolver.of(
            spark, silver_inventory_movements=movements_df, **upstream
        )["store_replenishment"]
        sizes = [
            size
            for _, size in rows(
                aggregate_by(pairs_df, ["spark_partition_id()"], "count(*)")
            )
        ]
    assert sum(sizes) == 2_000**2
    assert max(sizes) < 2_000**2 / 5


def test_alerts_follow_offset_order_when_enqueue_timestamps_tie(spark):
    # Some shortages start exactly on an offset block boundary, and some span two blocks.
    df = make_single_key_movements(
        spark,
        45_000,
        stock="IF(id % 1000 = 0 OR id % 3000 BETWEEN 900 AND 2400, 0, 50)",
    )
    is_critical = [
        offset % 1000 == 0 or 900 <= offset % 3000 <= 2400 for offset in range(45_000)
    ]
    expected = [
        offset
        for offset in range(45_000)
        if is_critical[offset] and not (offset and is_critical[offset - 1])
    ]
    assert rows(live.stockout_alerts(live.stock_readings(df)), "int(event_id)") == [
        (offset,) for offset in expected
    ]


@pytest.mark.parametrize(
    ("order_ids", "headers", "products"), [(1, 1_000, 30_000), (1_500, 100, 100)]
)
def test_all_high_fan_out_order_ids_are_treated_as_hot_keys(
    spark, landing, order_ids, headers, products
):
    def make_events(rows_per_order):
        return spark.range(order_ids * rows_per_order).selectExpr(
            f"string(id DIV {rows_per_order}) AS order_id",
            *(f"string(id) AS {name}" for name in ("customer_id", "product_id")),
            "'S1' AS store_id",
            "TIMESTAMP '2026-01-01T00:00:00Z' AS event_timestamp",
            *(
                f"1 AS {measure}"
                for measure in ("quantity", "unit_price", "discount_pct", "line_total")
            ),
        )

    products_df = TableResolver.landed(spark, landing.path)["silver_products"]
    tables = TableResolver.of(
        spark,
        silver_orders=make_events(headers),
        silver_order_items=make_events(products),
        silver_products=products_df,
    )
    assert rows(tables["product_demand_summary"].groupBy("customer_count").count()) == [
        (headers, order_ids * products)
    ]


def test_placeholder_order_id_does_not_cause_customer_product_join_explosion(
    spark, landing
):
    events_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'placeholder', string(id)) AS order_id",
        "string(id DIV 2) AS customer_id",
        "string(id DIV 3) AS product_id",
        "'S1' AS store_id",
        "TIMESTAMP '2026-01-01T00:00:00Z' AS event_timestamp",
        "1 AS quantity",
        *(
            f"1D AS {measure}"
            for measure in ("unit_price", "discount_pct", "line_total")
        ),
    )
    products_df = TableResolver.landed(spark, landing.path)["silver_products"]
    tables = TableResolver.of(
        spark,
        silver_orders=events_df,
        silver_order_items=events_df,
        silver_products=products_df,
    )
    counts_df = (
        tables["product_demand_summary"]
        .groupBy("customer_count", "total_quantity_sold")
        .count()
    )
    # Every product counts the hot key's 100,000 customers, and half also count one customer from another order.
    assert rows(counts_df) == [(100_000, 100_002, 50_000), (100_001, 100_002, 50_000)]


@pytest.mark.parametrize(
    ("view", "shuffles"),
    [
        ("product_demand_summary", 2),
        ("store_sales_summary", 3),
        ("customer_order_summary", 3),
    ],
)
def test_unique_order_ids_skip_aggregation_before_join(
    spark, landing, capsys, view, shuffles
):
    landing.land_sound_masters()
    df = spark.range(100).selectExpr(
        *(
            f"string(id) AS {name}"
            for name in (
                "order_id",
                "customer_id",
                "product_id",
                "store_id",
                "order_channel",
            )
        ),
        "TIMESTAMP '2026-01-01T00:00:00Z' AS event_timestamp",
        *(
            f"1 AS {measure}"
            for measure in (
                "quantity",
                "unit_price",
                "discount_pct",
                "line_total",
                "order_total",
            )
        ),
    )
    landed_tables = TableResolver.landed(spark, landing.path)
    upstream = {name: landed_tables[name] for name in SILVER_MASTERS}
    tables = TableResolver.of(
        spark,
        silver_orders=materialise(df),
        silver_order_items=materialise(df),
        **upstream,
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_query_plan(tables[view], capsys).count("hashpartitioning(order_id")
            == shuffles
        )
