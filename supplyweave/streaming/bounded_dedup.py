"""Streaming deduplication with bounded state."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from supplyweave.operators.messages import (
    ARRIVAL_ORDER,
    ARRIVAL_TIME_COLUMN,
    BRONZE_SCHEMA,
    ALLOWED_LATENESS_MINUTES,
    parse_events,
)
from supplyweave.operators.relational import (
    first_per_key,
    create_literal_df,
    aggregate_by,
)
from supplyweave.sources.feeds import Feed
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.streaming.inbox import Batch, BatchSplitter, CheckpointedStream
from supplyweave.streaming.triggered import (
    append_batch,
    get_batch_path,
    list_previous_batch_ids,
    read_appended,
)

_OUTPUT_SCHEMA = f"{BRONZE_SCHEMA}, event_id STRING"
_STATE_SCHEMA = "passed_id STRING, passed_at TIMESTAMP, passed_from INT"


class BoundedDeduplicator:
    """Emits the first occurrence of each event and drops duplicates that arrive within ``minutes`` of it.

    An ID is evicted from state once the slowest source partition is ``minutes`` past it, so a later duplicate may be
    emitted. Partitions lagging the fastest by more than ``idle_minutes`` do not delay eviction. Unlike
    ``dropDuplicatesWithinWatermark``, this always emits the earliest occurrence in a batch, partially
    deduplicates before the shuffle, and loses no messages from lagging partitions.
    """

    def __init__(
        self,
        lake: Lakehouse,
        feed: Feed,
        minutes: int = ALLOWED_LATENESS_MINUTES,
        idle_minutes: int = 24 * 60,
    ):
        self.lake = lake
        self.feed = feed
        self.window = f"INTERVAL {minutes} MINUTES"
        self.idle = f"INTERVAL {idle_minutes} MINUTES"
        self.target = f"silver/deduplicated_{feed.name}"
        self.state = f"_state/{self.target}"

    def run(self, bronze_df: DataFrame, splitter: BatchSplitter) -> None:
        """Deduplicate the bronze rows added since the last checkpoint."""
        CheckpointedStream(
            self.lake,
            self.target,
            bronze_df,
            lambda df: extract_event_ids(df, self.feed),
            splitter,
        ).drain(self.process)

    def read(self) -> DataFrame:
        """Read the deduplicated messages."""
        return read_appended(self.lake, self.target, _OUTPUT_SCHEMA)

    def memory(self, before_batch_id: float = math.inf) -> DataFrame:
        """Return the current deduplication state, or the state at the start of the given batch."""
        if previous_batch_ids := list_previous_batch_ids(
            self.lake, self.state, before_batch_id
        ):
            return self.lake.read(
                get_batch_path(self.state, previous_batch_ids[-1]), _STATE_SCHEMA
            )
        return create_literal_df(self.lake.spark, _STATE_SCHEMA)

    def process(self, batch: Batch) -> None:
        """Deduplicate one batch of ``extract_event_ids`` output, append the result and update the state."""
        state_df = self.memory(batch.number)
        is_duplicate = expr(
            f"event_id = passed_id AND {ARRIVAL_TIME_COLUMN} <= passed_at + {self.window}"
        )
        deduplicated_df = first_per_key(batch.rows, ["event_id"], ARRIVAL_ORDER).join(
            state_df, is_duplicate, "left_anti"
        )
        append_batch(self.lake, self.target, deduplicated_df, batch.number)

        emitted_df = self.lake.read(
            get_batch_path(self.target, batch.number), _OUTPUT_SCHEMA
        )
        seen_df = state_df.union(
            emitted_df.selectExpr("event_id", ARRIVAL_TIME_COLUMN, "eventhub_partition")
        )
        progress_df = aggregate_by(
            seen_df, ["passed_from"], "max(passed_at) AS at"
        ).selectExpr("collect_list(at) AS clocks")
        min_active_time_expr = f"array_min(filter(clocks, clock -> clock >= array_max(clocks) - {self.idle}))"
        watermark = progress_df.selectExpr(
            f"{min_active_time_expr} - {self.window}"
        ).scalar()
        append_batch(
            self.lake,
            self.state,
            seen_df.filter(col("passed_at") >= watermark),
            batch.number,
        )


def extract_event_ids(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``event_id`` from each message and drop messages without one."""
    return (
        parse_events(bronze_df, feed, only=["event_id"])
        .filter("event_id IS NOT NULL")
        .drop("well_formed")
    )


def count_event_copies(received_df: DataFrame, emitted_df: DataFrame) -> DataFrame:
    """Return the received count, first arrival time and emitted count for each event ID."""
    combined_df = received_df.selectExpr(
        "event_id", f"{ARRIVAL_TIME_COLUMN} AS received_at"
    ).union(emitted_df.selectExpr("event_id", "NULL"))
    return aggregate_by(
        combined_df,
        ["event_id"],
        "count(received_at) AS received_count",
        "min(received_at) AS first_received_at",
        "count_if(received_at IS NULL) AS emitted_count",
    )
