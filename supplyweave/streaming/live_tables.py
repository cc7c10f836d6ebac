"""Gold tables updated incrementally from silver streams: current stock, stockout alerts and daily sales.

Each table has its own checkpoint, so it can be scheduled and catch up independently.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from supplyweave.operators.events import INVENTORY_MOVEMENTS, ORDERS, EventTable
from supplyweave.operators.gold import live
from supplyweave.operators.gold.inventory import STOCK_KEY
from supplyweave.session import run_concurrently
from supplyweave.sources.keyed_table import VERSION_METADATA_COLUMNS, KeyedTable
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import FeedSource, stream_folder
from supplyweave.streaming.inbox import BatchSplitter
from supplyweave.streaming.silver import SilverLoader, create_feed_stream
from supplyweave.streaming.triggered import (
    append_batch,
    read_appended,
    run_available_now,
)

# Number of micro-batches written incrementally before a table is compacted into a snapshot.
BATCHES_PER_SNAPSHOT = 24


class LiveTable(ABC):
    """Base class that incrementally updates ``target`` from the upstream silver table ``follows``."""

    follows: EventTable
    target: str

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.silver = SilverLoader(lake, self.follows)
        self.stream_session = lake.spark

    def update(self) -> None:
        """Process the silver rows added since the last update."""
        if self.lake.exists(self.silver.target):
            silver_df = stream_folder(
                self.stream_session,
                self.lake.path(self.silver.target),
                self.silver.schema,
            )
            run_available_now(self._writer(silver_df), self.lake, self.target)

    def catch_up(self, source: FeedSource, splitter: BatchSplitter) -> None:
        """Load the feed's backlog into silver and then into this table, batch by batch in arrival order."""
        feed_stream = create_feed_stream(self.lake, source, self.follows, cuts=splitter)
        # Load each batch into silver while this table processes the previous batch.
        feed_stream.drain(
            lambda batch: run_concurrently(
                self.lake.spark, partial(self.silver.insert, batch), self.update
            )
        )
        self.update()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def _writer(self, silver_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates this table from silver rows."""


class CurrentStock(LiveTable):
    """Latest stock per product and location. A late-arriving older movement never overwrites a newer one."""

    follows = INVENTORY_MOVEMENTS
    target = "gold/current_stock"

    def read(self) -> DataFrame:
        df = _get_stock_table(self.lake, self.target).read()
        return (
            live.stock_readings(self.silver.read()).limit(0)
            if df is None
            else df.drop(*VERSION_METADATA_COLUMNS)
        )

    def merge(self, readings_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch."""
        _get_stock_table(self.lake, self.target).upsert(
            live.latest_stock(readings_df), batch_id
        )

    def _writer(self, silver_df: DataFrame) -> DataStreamWriter:
        return live.stock_readings(silver_df).writeStream.foreachBatch(self.merge)


class StockoutAlerts(LiveTable):
    """Emits an alert each time a movement newly reduces a location's stock to its safety stock threshold."""

    follows = INVENTORY_MOVEMENTS
    target = "gold/stockout_alerts"

    def read(self) -> DataFrame:
        template_df = live.stockout_alerts(live.stock_readings(self.silver.read()))
        return read_appended(self.lake, self.target, template_df.schema)

    def watch(self, readings_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's alerts and upsert each location's latest stock status into the state table."""
        state_table = _get_stock_table(self.lake, f"_state/{self.target}")
        alerts_df = live.stockout_alerts(readings_df, state_table.read(before=batch_id))
        run_concurrently(
            self.lake.spark,
            lambda: append_batch(self.lake, self.target, alerts_df, batch_id),
            lambda: state_table.upsert(live.latest_stock(readings_df), batch_id),
        )

    def _writer(self, silver_df: DataFrame) -> DataStreamWriter:
        return live.stock_readings(silver_df).writeStream.foreachBatch(self.watch)


class DailySales(LiveTable):
    """Sales per store, channel and day, maintained by a stateful aggregation that upserts changed rows.

    No watermark is set, because late orders must always update their day's totals. State is limited to one row
    per store, channel and day regardless of order volume, so the stream runs in a separate session
    with ``state_partitions`` shuffle partitions (by default, one per cluster core).
    """

    follows = ORDERS
    target = "gold/store_sales_daily"

    def __init__(self, lake: Lakehouse, state_partitions: int | None = None):
        super().__init__(lake)
        self.stream_session = lake.spark.newSession()
        num_partitions = state_partitions or lake.spark.sparkContext.defaultParallelism
        self.stream_session.conf.set("spark.sql.shuffle.partitions", num_partitions)

    def read(self) -> DataFrame:
        df = self._table().read()
        return (
            live.daily_sales(self.silver.read()).limit(0)
            if df is None
            else df.drop(*VERSION_METADATA_COLUMNS)
        )

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Replayed batches must still be evaluated for Spark to commit the streaming state."""
        if not self._table().upsert(updates_df, batch_id):
            updates_df.write.format("noop").mode("overwrite").save()

    def _writer(self, silver_df: DataFrame) -> DataStreamWriter:
        return (
            live.daily_sales(silver_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.lake,
            self.target,
            live.DAILY_SALES_KEY,
            max_changes=BATCHES_PER_SNAPSHOT,
        )


LIVE_TABLES = {
    "current_stock": CurrentStock,
    "stockout_alerts": StockoutAlerts,
    "store_sales_daily": DailySales,
}


def _get_stock_table(lake: Lakehouse, table: str) -> KeyedTable:
    return KeyedTable(
        lake,
        table,
        STOCK_KEY,
        precedence=live.MOVEMENT_ORDER,
        max_changes=BATCHES_PER_SNAPSHOT,
    )
