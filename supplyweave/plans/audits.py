"""Jobs that audit the message feeds and persist the results."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from supplyweave.operators.audits import continuity, quarantine
from supplyweave.operators.events import EVENT_TABLES, EventTable
from supplyweave.operators.relational import create_literal_df, union_all
from supplyweave.session import map_concurrently, run_concurrently
from supplyweave.sources import json_lines
from supplyweave.sources.feeds import Feed
from supplyweave.sources.lakehouse import Lakehouse, materialise

log = logging.getLogger(__name__)

AUDIT_RUNS_TABLE = "monitoring/message_audits"

_AUDIT_SCHEMA = "audit STRING, messages_checked BIGINT, all_passed BOOLEAN"


@dataclass(frozen=True)
class Audit:
    """The result of a message audit."""

    violations: DataFrame
    messages_checked: int
    all_passed: bool


def record_audit(
    lake: Lakehouse,
    name: str,
    audited_dfs: Iterable[DataFrame],
    violations_df: DataFrame,
) -> Audit:
    """Persist an audit's violations and report how many distinct bronze messages it checked and whether all passed."""
    counts_df = union_all(map(continuity.distinct_message_count, audited_dfs))
    stored_violations_df, message_count = run_concurrently(
        lake.spark,
        lambda: lake.replace(f"monitoring/violations/{name}", violations_df),
        lambda: counts_df.selectExpr("sum(message_count)").first()[0],
    )
    audit = Audit(stored_violations_df, message_count, stored_violations_df.isEmpty())
    summary_df = create_literal_df(
        lake.spark, _AUDIT_SCHEMA, [(name, audit.messages_checked, audit.all_passed)]
    )
    lake.append(
        AUDIT_RUNS_TABLE,
        summary_df.selectExpr("*", "current_timestamp() AS checked_at"),
    )
    log.info(
        "%s: %d messages checked, %s",
        name,
        message_count,
        "all passed" if audit.all_passed else "some failed",
    )
    return audit


def quarantine_messages(
    lake: Lakehouse, bronze_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Idempotently append rejected messages to each feed's quarantine table and return all quarantined messages."""

    def quarantine_feed(table: EventTable) -> DataFrame:
        folder = f"quarantine/{table.feed.name}"
        positions_df = quarantine.rejected_positions(bronze_dfs[table.feed], table)
        if lake.exists(folder):
            existing_df = lake.read(folder, "msg_partition INT, msg_offset BIGINT")
            positions_df = positions_df.join(
                existing_df, existing_df.columns, "left_anti"
            )
        return lake.append(
            folder,
            quarantine.quarantined_messages(
                bronze_dfs[table.feed], materialise(positions_df), table
            ),
        )

    tables = [
        table
        for table in EVENT_TABLES
        if table.feed in bronze_dfs and not table.per_element_of
    ]
    return union_all(map_concurrently(lake.spark, quarantine_feed, tables))


def snapshot_and_replay(
    lake: Lakehouse, bronze_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Write each feed to a JSON Lines snapshot, then compute daily line counts from the snapshot files alone."""

    def snapshot_and_replay_feed(feed: Feed) -> DataFrame:
        folder = f"snapshots/{feed.name}"
        lake.replace_with(
            folder, lambda path: json_lines.write_lines(bronze_dfs[feed], path)
        )
        return continuity.daily_line_counts(
            json_lines.read_lines(lake.spark, lake.path(folder)), feed
        )

    return union_all(map_concurrently(lake.spark, snapshot_and_replay_feed, bronze_dfs))
