"""Ingest feeds into append-only bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators.messages import BRONZE_SCHEMA, to_bronze
from supplyweave.sources.feeds import Feed
from supplyweave.sources.lakehouse import TABLE_CODEC, Lakehouse
from supplyweave.sources.landing import FeedSource, stream_folder
from supplyweave.streaming.triggered import run_available_now


def ingest(lake: Lakehouse, source: FeedSource, feed: Feed) -> DataFrame:
    """Append the feed's new messages to its bronze table, and return that table.

    Nothing is parsed, dropped or shuffled. Spark's file sink logs each batch's files, which provides
    exactly-once writes.
    """
    table = _table(feed)
    bronze_df = to_bronze(source.stream(feed, in_portions=True), feed)
    writer = bronze_df.writeStream.format("parquet").options(
        path=lake.path(table), compression=TABLE_CODEC
    )
    run_available_now(writer, lake, table)
    return lake.read(table, BRONZE_SCHEMA)


def stream(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Stream the bronze table. All new rows arrive in one micro-batch so they can be sorted by arrival time."""
    return stream_folder(lake.spark, lake.path(_table(feed)), BRONZE_SCHEMA)


def _table(feed: Feed) -> str:
    return f"bronze/{feed.bronze_table}"
