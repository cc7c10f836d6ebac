"""Quality gates: run a suite on stored tables, record its results, and stop on critical failures."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from supplyweave.functions.sql import literal
from supplyweave.operators.quality import suites
from supplyweave.operators.quality.evaluation import evaluate_rules, summarise_runs
from supplyweave.operators.quality.rules import RulesByTable, get_required_tables
from supplyweave.operators.quality.suites import RuleSuite
from supplyweave.operators.relational import create_literal_df
from supplyweave.plans.update import run_update
from supplyweave.session import map_concurrently
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import FeedSource, Landing

log = logging.getLogger(__name__)

RESULTS_TABLE = "monitoring/data_quality_results"

# Sort failures first, with critical failures before warnings.
REPORT_ORDER = ("status", "severity", "table_name", "rule_name")

# Quality gates to run after an update, in order.
UPDATE_GATES = (suites.BRONZE_EVENTS, suites.SILVER_EVENTS, suites.GOLD)


class QualityGateError(RuntimeError):
    """Raised when critical checks fail. The message lists them; ``results`` is what the job would have returned."""

    def __init__(self, message: str, results: DataFrame):
        super().__init__(message)
        self.results = results


def run_checks(
    spark: SparkSession, rules: RulesByTable, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Evaluate rules on tables loaded by name with ``read_table``. Unreadable tables are treated as missing."""

    def try_read(table_name: str) -> DataFrame | None:
        try:
            return read_table(table_name)
        except (AnalysisException, Py4JJavaError) as error:
            log.warning("Cannot read %s: %s", table_name, error)
            return None

    table_names = get_required_tables(rules)
    named_dfs = zip(table_names, map_concurrently(spark, try_read, table_names))
    return evaluate_rules(
        spark, {name: df for name, df in named_dfs if df is not None}, rules
    )


def validate(lake: Lakehouse, suite: RuleSuite, environment: str = "dev") -> DataFrame:
    """Run a rule suite on the stored tables and apply the quality gate to its results."""
    results = run_checks(
        lake.spark,
        suite.rules,
        lambda table_name: lake.read(f"{suite.folder}/{table_name}"),
    )
    return gate(lake, suite.name, results, environment, suite.layer)


def gate(
    lake: Lakehouse, name: str, results: DataFrame, environment: str, layer: str | None
) -> DataFrame:
    """Append results to the monitoring table as a new run, then return them or raise if a critical rule failed."""
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}_{name}_{uuid.uuid4().hex[:8]}"
    run_metadata = {"environment": environment, "layer": layer}
    metadata_exprs = [
        f"{literal(value)} AS {column}"
        for column, value in run_metadata.items()
        if value is not None
    ]
    run_df = results.selectExpr(
        "*", *metadata_exprs, "current_timestamp() AS validated_at"
    )
    partition_path = f"{RESULTS_TABLE}/run_id={run_id}"
    lake.add_part(partition_path, run_df)

    # There is only one row per rule, so a single partition is enough.
    stored_df = (
        lake.read(partition_path, run_df.schema)
        .coalesce(1)
        .sortWithinPartitions(*REPORT_ORDER)
    )
    failures = stored_df.filter("status = 'FAIL'").collect()
    critical_messages = sorted(
        f"- {row.rule_name}: {row.failed_count} of {row.total_count} failed. {row.description}"
        for row in failures
        if row.severity == "critical"
    )
    log.info(
        "%s: %d critical rules and %d warnings failed",
        run_id,
        len(critical_messages),
        len(failures) - len(critical_messages),
    )
    if critical_messages:
        raise QualityGateError(
            "\n".join([f"The {name} gate failed:", *critical_messages]), stored_df
        )
    return stored_df


def run_ignoring_gate_failure(
    job: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Run a job and return its results, logging any quality gate failure instead of raising it."""
    try:
        return job(*args)
    except QualityGateError as error:
        log.warning("%s", error)
        return error.results


def run_validated_update(
    lake: Lakehouse,
    source: FeedSource,
    environment: str = "dev",
    masters: Landing | None = None,
) -> DataFrame:
    """Update the lakehouse, run the bronze, silver and gold quality gates, and return one status row per task.

    If a gate fails, the remaining gates are skipped and the job raises that gate's error. Tables written
    by the update are not rolled back.
    """
    run_update(lake, source, masters)
    task_results = [("run_update", "SUCCEEDED", None, None)]
    gate_error = None
    for suite in UPDATE_GATES:
        task_key = f"validate_{suite.name}"
        if gate_error:
            task_results.append((task_key, "SKIPPED", None, None))
            continue
        try:
            results = validate(lake, suite, environment)
        except QualityGateError as error:
            gate_error, results = error, error.results
        rule_counts = results.selectExpr(
            "count(*)", "count_if(status = 'FAIL')"
        ).first()
        task_results.append(
            (task_key, "FAILED" if gate_error else "SUCCEEDED", *rule_counts)
        )
    report_df = create_literal_df(
        lake.spark,
        "task_key STRING, task_order INT, task_status STRING, rule_count BIGINT, failed_rule_count BIGINT",
        [
            (task_key, task_order, *outcome)
            for task_order, (task_key, *outcome) in enumerate(task_results, start=1)
        ],
    )
    if gate_error:
        raise QualityGateError(str(gate_error), report_df) from gate_error
    return report_df


def get_run_history(lake: Lakehouse) -> DataFrame:
    """Return a summary of every recorded run, oldest first. Columns added by later runs are null for earlier runs."""
    if not lake.exists(RESULTS_TABLE):
        raise FileNotFoundError(f"No quality run has been recorded in {lake.root}.")
    return summarise_runs(
        lake.spark.read.option("mergeSchema", True).parquet(lake.path(RESULTS_TABLE))
    )
