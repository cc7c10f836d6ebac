"""Run the data quality suites against freshly rebuilt tables.

These entry points log quality gate failures and still return their results. To abort the run on a
gate failure, call the jobs in ``supplyweave.plans.quality`` or use the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyweave.operators.quality import suites
from supplyweave.operators.quality.rules import RulesByTable, get_required_tables
from supplyweave.operators.quality.suites import RuleSuite
from supplyweave.plans import quality
from supplyweave.plans.update import rebuild_tables
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import Landing

RESULT_COLUMNS = (
    "table_name",
    "rule_type",
    "column_name",
    "severity",
    "status",
    "failed_count",
    "total_count",
)


def dq_rule_checks(
    spark: SparkSession, landing_dir: str, rules: RulesByTable = suites.LANDED_MASTERS
) -> DataFrame:
    """Count rule violations in the landing files. Defaults to warning-level rules for suppliers and products."""
    return quality.run_checks(
        spark, rules, Landing(spark, landing_dir).read
    ).selectExpr(*RESULT_COLUMNS)


def dq_bronze_events(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that the bronze tables are non-empty and their log positions are non-null and unique."""
    return _run_suite(spark, landing_dir, lake_dir, suites.BRONZE_EVENTS)


def dq_silver_masters(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check the keys, value ranges and referential integrity of the silver master tables."""
    return _run_suite(spark, landing_dir, lake_dir, suites.SILVER_MASTERS)


def dq_silver_events(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check the keys and values of the silver event tables, and their referential integrity against master data."""
    return _run_suite(spark, landing_dir, lake_dir, suites.SILVER_EVENTS)


def dq_gold_supply(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check the keys, bands and measures of the inventory, supplier and shipment views."""
    return _run_suite(
        spark,
        landing_dir,
        lake_dir,
        suites.GOLD_SUPPLY,
        "silver_inventory_movements",
        "product_sales",
    )


def dq_gold_demand(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check the keys, bands and measures of the demand, replenishment and health views."""
    shared = ("silver_orders", "silver_order_items", "silver_inventory_movements")
    return _run_suite(spark, landing_dir, lake_dir, suites.GOLD_DEMAND, *shared)


def dq_results_history(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the master, bronze and silver suites, record the results in the monitoring table, and summarise all runs."""
    lake = Lakehouse(spark, lake_dir)
    rule_suites = (suites.SILVER_MASTERS, suites.BRONZE_EVENTS, suites.SILVER_EVENTS)
    rebuild_tables(
        lake,
        Landing(spark, landing_dir),
        [table for suite in rule_suites for table in suite.rules],
    )
    for suite in rule_suites:
        quality.run_ignoring_gate_failure(quality.validate, lake, suite)
    return quality.get_run_history(lake)


def event_validation_job(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Update the lakehouse and run its three quality gates, stopping at the first failure. Return each task's status."""
    lake = Lakehouse(spark, lake_dir)
    landing = Landing(spark, landing_dir)
    return quality.run_ignoring_gate_failure(
        quality.run_validated_update, lake, landing, environment, landing
    )


def _run_suite(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None,
    suite: RuleSuite,
    *shared: str,
) -> DataFrame:
    lake = Lakehouse(spark, lake_dir)
    rebuild_tables(
        lake, Landing(spark, landing_dir), get_required_tables(suite.rules), shared
    )
    return quality.run_ignoring_gate_failure(quality.validate, lake, suite).selectExpr(
        *RESULT_COLUMNS
    )
