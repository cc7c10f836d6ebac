"""Landing zone readers. Each feed, master dataset or export is one Parquet file or directory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from supplyweave.sources.feeds import FEED_SCHEMA, FEEDS, Feed
from supplyweave.sources.files import FileSystemClient

_FEED_NAMES = frozenset(feed.name for feed in FEEDS)


class FeedSource(Protocol):
    """Interface for streaming feed sources."""

    def stream(self, feed: Feed, in_portions: bool = False) -> DataFrame:
        """Read a feed as a streaming DataFrame with ``FEED_SCHEMA``.

        By default, all new records arrive in one micro-batch so they can be sorted by arrival time.
        Jobs that do not depend on ordering can set ``in_portions`` to limit the micro-batch size.
        """


@dataclass(frozen=True)
class Landing:
    """Reads ``<folder>/<name>.parquet``, which may be a single file or a directory."""

    spark: SparkSession
    folder: str
    portion_bytes: int = 64 << 30

    def read(self, name: str) -> DataFrame:
        """Read a landed dataset, using the declared schema for feeds and inferring it otherwise."""
        reader = (
            self.spark.read.schema(FEED_SCHEMA)
            if name in _FEED_NAMES
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, feed: Feed, in_portions: bool = False) -> DataFrame:
        """Read the feed's files as a streaming DataFrame."""
        path = f"{self.folder}/{feed.name}.parquet"
        if not FileSystemClient(self.spark).is_folder(path):
            # The file source rejects a single-file path, so use braces to turn it into a glob.
            path = f"{self.folder}/{{{feed.name}.parquet}}"
        reader = _create_stream_reader(self.spark, FEED_SCHEMA)
        return (
            reader.option("maxBytesPerTrigger", self.portion_bytes)
            if in_portions
            else reader
        ).parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files recursively, without partition discovery. The directory may change between runs."""
    return (
        _create_stream_reader(spark, schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a stream reader that also picks up new files with old modification times."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")
