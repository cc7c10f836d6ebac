"""Data quality audits of the event feeds, for the teams that produce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyweave.operators import events
from supplyweave.operators.audits.continuity import partition_health
from supplyweave.operators.audits.identifiers import identifier_violations
from supplyweave.operators.audits.schema import schema_violations
from supplyweave.operators.masters import MASTERS_BY_ENTITY
from supplyweave.operators.relational import union_all
from supplyweave.plans import audits
from supplyweave.plans.definitions import ORDER_MESSAGES
from supplyweave.plans.tables import TableResolver
from supplyweave.session import map_concurrently
from supplyweave.sources.feeds import (
    FEEDS,
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
    Feed,
)
from supplyweave.sources.lakehouse import Lakehouse


def expectation_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the deduplicated rows that pass and fail each expectation, per silver event table."""
    bronze_by_feed = _fetch_bronze_tables(TableResolver.landed(spark, landing_dir))

    def compute_metrics(table: events.EventTable) -> DataFrame:
        return events.expectation_counts(
            events.deduplicate_events(
                events.parse_events_for_tables(bronze_by_feed[table.feed], table), table
            ),
            table,
        )

    return union_all(map_concurrently(spark, compute_metrics, events.EVENT_TABLES))


def event_quarantine(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that produce no silver row, with the reason and raw payload, for repair and replay."""
    return audits.quarantine_messages(
        Lakehouse(spark, lake_dir),
        _fetch_bronze_tables(TableResolver.landed(spark, landing_dir)),
    )


def schema_check_orders(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate order messages against the strict producer schema and return all violations."""
    return _check_schema(spark, landing_dir, lake_dir, ORDER_FEED)


def schema_check_inventory(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate inventory messages against the strict producer schema and return all violations."""
    return _check_schema(spark, landing_dir, lake_dir, INVENTORY_FEED)


def schema_check_shipments(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate shipment messages against the strict producer schema and return all violations."""
    return _check_schema(spark, landing_dir, lake_dir, SHIPMENT_FEED)


def schema_check_performance(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate scorecard messages against the strict producer schema and return all violations."""
    return _check_schema(spark, landing_dir, lake_dir, PERFORMANCE_FEED)


def event_reference_check(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find messages that reference an unknown master record, an invalid route or the wrong supplier."""
    resolver = TableResolver.landed(spark, landing_dir)
    bronze_by_feed = _fetch_bronze_tables(resolver)
    master_dfs = dict(
        zip(
            MASTERS_BY_ENTITY,
            resolver.fetch(
                *(master.silver_table for master in MASTERS_BY_ENTITY.values())
            ),
        )
    )
    violations_df = identifier_violations(bronze_by_feed, master_dfs)
    return audits.record_audit(
        Lakehouse(spark, lake_dir),
        "identifiers",
        bronze_by_feed.values(),
        violations_df,
    ).violations


def order_totals_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return orders whose line totals or order total do not reconcile."""
    return TableResolver.landed(spark, landing_dir).sharing(ORDER_MESSAGES)[
        "order_totals_check"
    ]


def source_risk_score_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each scorecard's reported risk score with the score recomputed from its metrics."""
    return TableResolver.landed(spark, landing_dir)["source_risk_score_check"]


def event_file_replay(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Snapshot the feeds as JSON Lines files, read them back, and count their lines and events per day."""
    return audits.snapshot_and_replay(
        Lakehouse(spark, lake_dir),
        _fetch_bronze_tables(TableResolver.landed(spark, landing_dir)),
    )


def feed_health_monitor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count missing, duplicate and late (by more than ten minutes) messages per log partition."""
    bronze_by_feed = _fetch_bronze_tables(TableResolver.landed(spark, landing_dir))
    return union_all(
        map_concurrently(
            spark, lambda feed: partition_health(bronze_by_feed[feed], feed), FEEDS
        )
    )


def _fetch_bronze_tables(resolver: TableResolver) -> dict[Feed, DataFrame]:
    return dict(zip(FEEDS, resolver.fetch(*(feed.bronze_table for feed in FEEDS))))


def _check_schema(
    spark: SparkSession, landing_dir: str, lake_dir: str | None, feed: Feed
) -> DataFrame:
    bronze_df = TableResolver.landed(spark, landing_dir)[feed.bronze_table]
    violations_df = schema_violations(bronze_df, feed)
    return audits.record_audit(
        Lakehouse(spark, lake_dir), f"{feed.name}_schema", [bronze_df], violations_df
    ).violations
