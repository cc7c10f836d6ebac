"""Quarantine messages rejected from a silver table, along with the rejection reason and raw payload.

Raw payloads make up most of a feed, so the work is split into two steps to keep them out of deduplication:
find the log positions of the rejected messages, then fetch only those messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.functions.sql import literal
from supplyweave.operators import events
from supplyweave.operators.events import EventTable
from supplyweave.operators.messages import (
    LOG_POSITION_COLUMNS,
    FEED_POSITION_ALIASES,
    parse_events,
)
from supplyweave.operators.relational import first_per_key, join_dimension, aggregate_by


def rejected_positions(bronze: DataFrame, table: EventTable) -> DataFrame:
    """Return the log position of each message with no silver row, and whether it is its event's first occurrence."""
    deduplicated = events.deduplicate_events(
        events.parse_events_for_tables(bronze, table), table
    )
    validation_results = deduplicated.selectExpr(
        *LOG_POSITION_COLUMNS, f"{events.is_valid(table)} AS accepted"
    ).union(bronze.selectExpr(*LOG_POSITION_COLUMNS, "NULL"))
    positions = aggregate_by(
        validation_results, LOG_POSITION_COLUMNS, "max(accepted) AS accepted"
    ).filter("accepted IS NOT TRUE")
    return positions.selectExpr(
        *FEED_POSITION_ALIASES, "accepted IS NOT NULL AS is_first_copy"
    )


def quarantined_messages(
    bronze: DataFrame, positions: DataFrame, table: EventTable
) -> DataFrame:
    """Fetch rejected messages and classify each as ``malformed``, ``duplicate`` or ``invalid`` (with failed rules)."""
    join_keys = ["msg_partition", "msg_offset"]
    rejected = join_dimension(
        bronze.selectExpr(*FEED_POSITION_ALIASES, "raw_payload"),
        positions,
        join_keys,
        "inner",
    )
    classified = parse_events(
        first_per_key(rejected, join_keys, ["is_first_copy"]), table.feed
    ).selectExpr(
        "*",
        "CASE WHEN NOT well_formed THEN 'malformed' WHEN event_id IS NOT NULL AND NOT is_first_copy THEN 'duplicate' "
        "ELSE 'invalid' END AS reason",
    )
    return classified.selectExpr(
        f"{literal(table.feed.name)} AS feed",
        *join_keys,
        "event_id",
        "reason",
        f"IF(reason = 'invalid', {events.failed_rules(table)}, NULL) AS failed_rules",
        "raw_payload",
    )
