"""Streaming feed jobs: bronze ingestion, silver loads, the full lakehouse update and live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyweave.functions.instants import utc_month
from supplyweave.operators import events, messages
from supplyweave.operators.events import EventTable
from supplyweave.operators.relational import union_all
from supplyweave.plans.tables import TableResolver
from supplyweave.plans.update import run_update
from supplyweave.session import map_concurrently
from supplyweave.sources.feeds import FEEDS, ORDER_FEED
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import Landing
from supplyweave.streaming import bounded_dedup, bronze, live_tables
from supplyweave.streaming.inbox import BatchSplitter, by_month, split_by_volume
from supplyweave.streaming.lateness import WatermarkedSilverLoader
from supplyweave.streaming.silver import (
    AUDIT_COLUMNS,
    create_feed_stream,
    load_from_feed,
)

# Split even a small backlog into several batches so live tables show partial results early.
MULTI_BATCH_SPLITTER = split_by_volume(fewest_batches=3)


def event_bronze_ingest(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream raw messages from the four feeds into bronze so they can be reprocessed later."""
    lake = Lakehouse(spark, lake_dir)
    landing = Landing(spark, landing_dir)
    bronze_dfs = map_concurrently(
        spark, lambda feed: bronze.ingest(lake, landing, feed), FEEDS
    )
    return union_all(
        df.selectExpr(f"'{feed.bronze_table}' AS table_name", "*")
        for feed, df in zip(FEEDS, bronze_dfs)
    )


def event_parse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse the four feeds' message envelopes into typed columns. Malformed messages do not fail the job."""
    resolver = TableResolver.landed(spark, landing_dir)
    return union_all(
        map_concurrently(
            spark,
            lambda feed: messages.parse_envelopes(resolver[feed.bronze_table], feed),
            FEEDS,
        )
    )


def event_lakehouse_update(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Load master data, ingest new messages into bronze and silver, refresh gold, and return row counts per table."""
    lake = Lakehouse(spark, lake_dir, progress_dir)
    landing = Landing(spark, landing_dir)
    return run_update(lake, landing, masters=landing)


def silver_orders(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream order messages into a table of valid order headers, one row per event."""
    return _load_silver_table(spark, landing_dir, lake_dir, events.ORDERS)


def silver_order_items(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream order messages into a table of valid order lines, whether or not their header is valid."""
    return _load_silver_table(spark, landing_dir, lake_dir, events.ORDER_ITEMS)


def silver_inventory_movements(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream inventory messages into a table of valid stock movements, one row per event."""
    return _load_silver_table(spark, landing_dir, lake_dir, events.INVENTORY_MOVEMENTS)


def silver_shipments(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream shipment messages into a table of events whose route is valid for their shipment type."""
    return _load_silver_table(spark, landing_dir, lake_dir, events.SHIPMENTS)


def silver_supplier_performance(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream scorecard messages into a table of valid supplier scorecards, one row per event."""
    return _load_silver_table(spark, landing_dir, lake_dir, events.SUPPLIER_PERFORMANCE)


def stream_orders_late_cutoff(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load orders in one run per arrival month, dropping events behind the ten-minute watermark from earlier runs."""
    lake = Lakehouse(spark, lake_dir)
    loader = WatermarkedSilverLoader(lake, events.ORDERS)
    create_feed_stream(
        lake,
        Landing(spark, landing_dir),
        events.ORDERS,
        cuts=by_month,
        route="punctual",
    ).drain(loader.insert)
    return loader.finish().selectExpr(
        "event_id",
        "event_timestamp",
        "order_id",
        "customer_id",
        "store_id",
        "order_total",
        *messages.LOG_POSITION_COLUMNS,
        f"{utc_month(messages.ARRIVAL_TIME_COLUMN)} AS run_month",
    )


def stream_dedup_bounded(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    cuts: BatchSplitter = MULTI_BATCH_SPLITTER,
) -> DataFrame:
    """Deduplicate order messages within ten minutes using bounded state; return input and output counts per event."""
    deduplicator = bounded_dedup.BoundedDeduplicator(
        Lakehouse(spark, lake_dir), ORDER_FEED
    )
    landing = Landing(spark, landing_dir)
    received_df = bounded_dedup.extract_event_ids(
        messages.to_bronze(landing.read(ORDER_FEED.name), ORDER_FEED), ORDER_FEED
    )
    deduplicator.run(messages.to_bronze(landing.stream(ORDER_FEED), ORDER_FEED), cuts)
    return bounded_dedup.count_event_copies(received_df, deduplicator.read())


def stream_inventory_position(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    cuts: BatchSplitter = MULTI_BATCH_SPLITTER,
) -> DataFrame:
    """Maintain current stock per product and location by merging inventory movements as they arrive."""
    stock_table = live_tables.CurrentStock(Lakehouse(spark, lake_dir))
    stock_table.catch_up(Landing(spark, landing_dir), cuts)
    return stock_table.read().drop(*messages.ARRIVAL_ORDER)


def stream_stockout_alerts(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    cuts: BatchSplitter = MULTI_BATCH_SPLITTER,
) -> DataFrame:
    """Emit one alert each time a product's stock at a location newly drops to its safety stock threshold."""
    alerts_table = live_tables.StockoutAlerts(Lakehouse(spark, lake_dir))
    alerts_table.catch_up(Landing(spark, landing_dir), cuts)
    return alerts_table.read()


def stream_store_sales_daily(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    cuts: BatchSplitter = MULTI_BATCH_SPLITTER,
) -> DataFrame:
    """Maintain daily sales per store and channel for dashboards. Late-arriving orders update their event date's totals."""
    sales_table = live_tables.DailySales(Lakehouse(spark, lake_dir))
    sales_table.catch_up(Landing(spark, landing_dir), cuts)
    return sales_table.read()


def _load_silver_table(
    spark: SparkSession, landing_dir: str, lake_dir: str | None, table: EventTable
) -> DataFrame:
    return load_from_feed(
        Lakehouse(spark, lake_dir), Landing(spark, landing_dir), table
    ).drop(*AUDIT_COLUMNS)
