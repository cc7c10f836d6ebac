"""Detect missing, duplicate and late messages in an event log.

Offsets are dense, so they are packed into 64-bit bitmaps before any shuffle. This avoids sorting a log
partition in a single task and prevents skew when one partition holds most of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.functions.instants import utc_date
from supplyweave.functions.sql import literal
from supplyweave.operators.messages import (
    ARRIVAL_TIME_COLUMN,
    ALLOWED_LATENESS_MINUTES,
    parse_events,
)
from supplyweave.operators.relational import aggregate_by
from supplyweave.sources.feeds import Feed

_BITMAP_WORD_INDEX = "shiftright(eventhub_offset, 6)"
_BITMAP_BIT_MASK = "shiftleft(1L, int(eventhub_offset & 63))"


def distinct_message_count(bronze: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct (partition, offset) pairs."""
    bitmaps = aggregate_by(
        bronze,
        ["eventhub_partition", f"{_BITMAP_WORD_INDEX} AS block"],
        f"bit_or({_BITMAP_BIT_MASK}) AS present",
    )
    return bitmaps.selectExpr("coalesce(sum(bit_count(present)), 0) AS message_count")


def partition_health(
    bronze: DataFrame, feed: Feed, lateness_minutes: int = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Report message counts, duplicates, missing offsets, gaps and arrival lag for each log partition."""
    # A contiguous run starts wherever the previous offset is missing. For a block's first offset, that
    # predecessor is in the previous block, so each block's last offset also emits a carry bit for the next block.
    offsets = parse_events(bronze, feed, only=["event_timestamp"]).selectExpr(
        "eventhub_partition",
        "eventhub_offset",
        f"unix_micros({ARRIVAL_TIME_COLUMN}) - unix_micros(event_timestamp) AS lag_micros",
        "explode(IF((eventhub_offset & 63) = 63, array(0, 1), array(0))) AS carry",
    )
    bitmaps = aggregate_by(
        offsets,
        [
            "eventhub_partition AS msg_partition",
            f"{_BITMAP_WORD_INDEX} + carry AS block",
        ],
        f"bit_or(IF(carry = 0, {_BITMAP_BIT_MASK}, 0)) AS present",
        f"bit_or(IF(carry = 0 AND lag_micros > {lateness_minutes * 60_000_000}, {_BITMAP_BIT_MASK}, 0)) AS late",
        "max(carry) AS carried",
        "count_if(carry = 0) AS row_count",
        "min(eventhub_offset) AS first_offset",
        "max(eventhub_offset) AS last_offset",
        "max(lag_micros) AS lag_micros",
    )
    partition_stats = aggregate_by(
        bitmaps,
        ["msg_partition"],
        "sum(bit_count(present)) AS message_count",
        "sum(row_count - bit_count(present)) AS repeated_count",
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        "max(last_offset) - min(first_offset) + 1 - sum(bit_count(present)) AS missing_count",
        "sum(bit_count(present & ~(shiftleft(present, 1) | carried))) - 1 AS gap_count",
        "sum(bit_count(late)) AS late_count",
        "max(lag_micros) / 1e6 AS max_lag_seconds",
    )
    return partition_stats.selectExpr(f"{literal(feed.name)} AS feed", "*")


def daily_line_counts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count a replayed feed's lines, malformed lines and distinct events per UTC event date."""
    parsed = parse_events(lines, feed, only=["event_id", "event_timestamp"])
    daily_counts = aggregate_by(
        parsed,
        [f"{utc_date('event_timestamp')} AS event_date"],
        "count(*) AS line_count",
        "count_if(NOT well_formed) AS malformed_count",
        "count(DISTINCT event_id) AS event_count",
    )
    return daily_counts.selectExpr(f"{literal(feed.name)} AS feed", "*")
