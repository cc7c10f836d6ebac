"""Stream feeds from a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from supplyweave.sources.feeds import Feed

_MAX_OFFSETS_OPTION = "maxoffsetspertrigger"


@dataclass(frozen=True)
class KafkaFeeds:
    """A Kafka feed source that can replace the landing zone in any streaming job.

    ``topics`` maps feed names to topics. ``options``, such as security settings and the consumer group,
    are passed to the connector unchanged. ``maxOffsetsPerTrigger`` can advance partitions unevenly,
    so it is applied only to bronze ingestion, where ordering does not matter.
    """

    spark: SparkSession
    bootstrap_servers: str
    topics: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, feed: Feed, in_portions: bool = False) -> dict[str, str]:
        """Build the reader options. By default, start at the earliest retained offset and skip expired offsets."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topics[feed.name],
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **{
                name: value
                for name, value in self.options.items()
                if in_portions or name.lower() != _MAX_OFFSETS_OPTION
            },
        }

    def stream(self, feed: Feed, in_portions: bool = False) -> DataFrame:
        """Read the feed's topic as a streaming DataFrame."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(feed, in_portions)
        )
        return to_feed_records(reader.load())


def to_feed_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the landing zone's feed schema."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "topic AS msg_topic",
        "timestamp AS msg_timestamp",
        "timestampType AS msg_timestamp_type",
        "CAST(key AS STRING) AS msg_key",
        "value AS msg_value",
    )
