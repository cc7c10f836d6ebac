"""One triggered update of the lakehouse: feeds to bronze, bronze to silver, silver to gold."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame

from supplyweave.operators.events import EVENT_TABLES, EventTable
from supplyweave.operators.masters import MASTERS
from supplyweave.operators.relational import union_all
from supplyweave.plans.definitions import (
    BRONZE_EVENTS,
    GOLD,
    SILVER_EVENTS,
    SILVER_MASTERS,
)
from supplyweave.plans.master_load import clean_landed, load_master
from supplyweave.plans.tables import TableResolver, Writers, build_layer_readers
from supplyweave.sources.feeds import FEEDS, Feed
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import FeedSource, Landing
from supplyweave.streaming import bronze
from supplyweave.streaming.inbox import BatchSplitter, split_by_volume
from supplyweave.streaming.silver import SilverLoader, load_from_bronze, load_from_feed

GOLD_UPDATED_AT_COLUMN = "gold_updated_at"

_LAYERS = {"bronze": BRONZE_EVENTS, "silver": SILVER_EVENTS, "gold": GOLD}


def run_update(
    lake: Lakehouse,
    source: FeedSource,
    masters: Landing | None = None,
    batch_splitter: BatchSplitter = split_by_volume(),
) -> DataFrame:
    """Ingest new messages, refresh the gold views, and return the row count of each of the 19 tables.

    Master tables are reloaded from the ``masters`` landing zone if given; otherwise the stored tables are used.
    ``batch_splitter`` splits any backlog into batches for loading into silver.
    Each table starts loading as soon as its inputs are stored. The update is safe to interrupt and rerun at any point.
    """

    def ingest_feed(feed: Feed) -> DataFrame:
        bronze_df = bronze.ingest(lake, source, feed)
        load_from_bronze(
            lake,
            *(table for table in EVENT_TABLES if table.feed == feed),
            cuts=batch_splitter,
        )
        return bronze_df

    def read_silver(table: EventTable) -> DataFrame:
        resolver.fetch(table.feed.bronze_table)
        return SilverLoader(lake, table).read()

    readers = {
        **build_layer_readers(lake, "silver", SILVER_MASTERS),
        **{feed.bronze_table: partial(ingest_feed, feed) for feed in FEEDS},
        **{table.name: partial(read_silver, table) for table in EVENT_TABLES},
    }
    if masters:
        readers |= {
            master.silver_table: partial(load_master, lake, masters, master)
            for master in MASTERS
        }
    elif missing_tables := [
        name for name in SILVER_MASTERS if not lake.exists(f"silver/{name}")
    ]:
        raise FileNotFoundError(
            f"Load the masters first: {lake.root} lacks {', '.join(missing_tables)}."
        )
    resolver = TableResolver(lake.spark, readers).storing(build_gold_writers(lake))
    resolver.fetch(*GOLD)
    return union_all(
        resolver[name].selectExpr(
            f"'{name}' AS table_name", f"'{layer}' AS layer", "count(*) AS row_count"
        )
        for layer, table_names in _LAYERS.items()
        for name in table_names
    )


def rebuild_tables(
    lake: Lakehouse,
    landing: Landing,
    table_names: Collection[str],
    shared: Iterable[str] = (),
) -> None:
    """Refresh the named tables, and the master tables and views they depend on, directly from the landed files.

    An event table is loaded only if it is in ``table_names``. The others are computed on demand, and materialised
    to scratch storage if listed in ``shared``, the tables that several views read.
    """

    def ingest_feed(feed: Feed) -> DataFrame:
        requested_tables = (
            table
            for table in EVENT_TABLES
            if table.feed == feed and table.name in table_names
        )
        return load_from_feed(lake, landing, *requested_tables)

    def read_silver(table: EventTable) -> DataFrame:
        if table.name not in table_names:
            return landing_resolver[table.name]
        resolver.fetch(table.feed.name)
        return SilverLoader(lake, table).read()

    landing_resolver = TableResolver.landed(lake.spark, landing.folder)
    readers = {
        **{feed.name: partial(ingest_feed, feed) for feed in FEEDS},
        **{
            master.silver_table: partial(clean_landed, lake, landing, master)
            for master in MASTERS
        },
        **{
            feed.bronze_table: partial(bronze.ingest, lake, landing, feed)
            for feed in FEEDS
        },
        **{table.name: partial(read_silver, table) for table in EVENT_TABLES},
    }
    resolver = (
        TableResolver(lake.spark, readers)
        .sharing(*shared)
        .storing(build_gold_writers(lake))
    )
    resolver.fetch(*table_names)


def build_gold_writers(lake: Lakehouse, table_names: Iterable[str] = GOLD) -> Writers:
    """Build writers that overwrite the named gold tables, adding a refresh timestamp column."""

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        timestamped_df = df.selectExpr(
            "*", f"current_timestamp() AS {GOLD_UPDATED_AT_COLUMN}"
        )
        return lake.replace(f"gold/{name}", timestamped_df).drop(GOLD_UPDATED_AT_COLUMN)

    return {name: partial(overwrite_table, name) for name in table_names}
