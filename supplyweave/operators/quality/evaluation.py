"""Evaluate a set of data quality rules in a single Spark query.

All row-level rules on a table share one scan, each unique key needs one aggregation, and all foreign key checks
share one join. Each step produces partial ``failed`` and ``total`` counts, which are summed by ``rule_no``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from supplyweave.functions.sql import literal
from supplyweave.operators.quality.rules import (
    Rule,
    RulesByTable,
    as_warnings,
    table_exists,
)
from supplyweave.operators.relational import create_literal_df, aggregate_by, union_all

_RULE_COUNTS_SCHEMA = "rule_no INT, failed BIGINT, total BIGINT"


class _Check(NamedTuple):
    number: int
    table: str
    rule: Rule


def evaluate_rules(
    spark: SparkSession, tables: Mapping[str, DataFrame], rules: RulesByTable
) -> DataFrame:
    """Return one row per rule. A table missing from ``tables`` fails ``table_exists`` and skips its other rules."""
    applicable_rules = (
        (name, rule)
        for name in rules
        for rule in (
            rules[name] if name in tables else _get_missing_table_rules(rules[name])
        )
    )
    checks = [
        _Check(rule_no, table, rule)
        for rule_no, (table, rule) in enumerate(applicable_rules)
    ]

    missing_table_counts = [
        (check.number, 1, 1) for check in checks if check.table not in tables
    ]
    count_dfs = [create_literal_df(spark, _RULE_COUNTS_SCHEMA, missing_table_counts)]
    count_dfs += [
        _aggregate_rule_counts(tables[name], table_checks)
        for name, table_checks in _group_by_table(checks).items()
        if name in tables
    ]
    count_dfs += [
        _count_duplicate_keys(tables[check.table], check)
        for check in checks
        if check.rule.unique
    ]
    if foreign_key_checks := [check for check in checks if check.rule.link]:
        count_dfs.append(_count_orphan_rows(tables, foreign_key_checks))

    totals_df = aggregate_by(
        union_all(count_dfs),
        ["rule_no"],
        "sum(failed) AS failed_count",
        "sum(total) AS total_count",
    )
    results_df = totals_df.selectExpr(
        "*", f"array({', '.join(map(_rule_metadata_expr, checks))})[rule_no] AS rule"
    )
    status_expr = "IF(failed_count = 0, 'PASS', 'FAIL') AS status"
    return results_df.selectExpr("rule.*", status_expr, "failed_count", "total_count")


def summarise_runs(results_df: DataFrame) -> DataFrame:
    """Count evaluated and failed rules per run and table, and flag whether each run passed the quality gate.

    Runs are numbered from 1 in ``run_id`` order. The unpartitioned window only processes one row per run and table.
    """
    layer_expr = (
        "layer" if "layer" in results_df.columns else "CAST(NULL AS STRING) AS layer"
    )
    table_summary_df = aggregate_by(
        results_df,
        ["run_id", "table_name", layer_expr],
        "count(*) AS rule_count",
        "count_if(status = 'FAIL') AS failed_rule_count",
        "sum(failed_count) AS failed_count",
        "count_if(status = 'FAIL' AND severity = 'critical') AS blocking",
    )
    return table_summary_df.selectExpr(
        "dense_rank() OVER (ORDER BY run_id) AS run_number",
        "* EXCEPT (run_id, blocking)",
        "sum(blocking) OVER (PARTITION BY run_id) = 0 AS gate_passed",
    )


def _get_missing_table_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Return the ``table_exists`` rule for a missing table, as a warning only if none of its rules are critical."""
    return (
        [table_exists()]
        if any(rule.severity == "critical" for rule in rules)
        else as_warnings(table_exists())
    )


def _group_by_table(checks: Sequence[_Check]) -> dict[str, list[_Check]]:
    checks_by_table: dict[str, list[_Check]] = {}
    for check in checks:
        checks_by_table.setdefault(check.table, []).append(check)
    return checks_by_table


def _aggregate_rule_counts(df: DataFrame, checks: Sequence[_Check]) -> DataFrame:
    count_exprs = (
        f"struct({rule_no} AS rule_no, bigint({rule.failures}) AS failed, bigint({rule.total}) AS total)"
        for rule_no, _, rule in checks
    )
    return aggregate_by(
        df, [], f"array({', '.join(count_exprs)}) AS tallies"
    ).selectExpr("inline(tallies)")


def _count_duplicate_keys(df: DataFrame, check: _Check) -> DataFrame:
    duplicates_df = aggregate_by(
        df, check.rule.unique, "count(*) AS occurrences"
    ).filter("occurrences > 1")
    return duplicates_df.selectExpr(
        f"{check.number} AS rule_no", "1L AS failed", "0L AS total"
    )


def _count_orphan_rows(
    tables: Mapping[str, DataFrame], checks: Sequence[_Check]
) -> DataFrame:
    """Count rows with unmatched foreign keys, aggregating before the join so hot keys do not cause skew."""
    targets = list(
        dict.fromkeys(
            (rule.link.parent, rule.link.parent_column) for _, _, rule in checks
        )
    )

    def build_foreign_key_expr(check: _Check) -> str:
        foreign_key = check.rule.link
        target_no = targets.index((foreign_key.parent, foreign_key.parent_column))
        return f"struct({check.number} AS rule_no, {target_no} AS target_no, string({foreign_key.value}) AS id)"

    foreign_keys_df = union_all(
        tables[name].selectExpr(
            f"inline(array({', '.join(map(build_foreign_key_expr, table_checks))}))"
        )
        for name, table_checks in _group_by_table(checks).items()
    )
    key_counts_df = aggregate_by(
        foreign_keys_df.filter("id IS NOT NULL"),
        ["target_no", "id", "rule_no"],
        "count(*) AS failed",
    )
    parent_key_dfs = [
        tables[parent].selectExpr(
            f"{target_no} AS target_no", f"string({column}) AS id", "true AS found"
        )
        for target_no, (parent, column) in enumerate(targets)
        if parent in tables
    ]
    if parent_key_dfs:
        # Use a left join and null filter, because Catalyst could push an anti join below the aggregation.
        key_counts_df = key_counts_df.join(
            union_all(parent_key_dfs).distinct(), ["target_no", "id"], "left"
        ).filter("found IS NULL")
    return key_counts_df.selectExpr("rule_no", "failed", "0L AS total")


def _rule_metadata_expr(check: _Check) -> str:
    _, table, rule = check
    metadata = {
        "rule_name": ".".join(filter(None, (table, rule.column_name, rule.rule_type))),
        "description": rule.description,
        "table_name": table,
        "rule_type": rule.rule_type,
        "column_name": rule.column_name,
        "severity": rule.severity,
    }
    return (
        "struct("
        + ", ".join(f"{literal(value)} AS {name}" for name, value in metadata.items())
        + ")"
    )
