"""Data quality rule definitions. Rules are plain data; ``evaluation`` compiles a set of them into one Spark query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from supplyweave.functions.sql import literal, is_in


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null result of the ``value`` expression exists in a ``parent`` table column."""

    value: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single table.

    ``failures`` and ``total`` are SQL aggregate expressions over the table. Checks that require a shuffle are
    declared instead through ``unique`` (unique key columns) or ``link`` (a foreign key to another table).
    """

    rule_type: str
    column_name: str
    description: str
    failures: str = "0"
    total: str = "count(*)"
    unique: tuple[str, ...] = ()
    link: ForeignKey | None = None
    severity: str = "critical"


RulesByTable = Mapping[str, Sequence[Rule]]


def table_exists() -> Rule:
    """Build a rule that reports one failure if the table cannot be read."""
    return Rule("table_exists", "", "The table can be read.", total="1")


def row_count(minimum: int = 1) -> Rule:
    """Build a rule that reports one failure if the table has fewer than ``minimum`` rows."""
    return Rule(
        "row_count",
        "",
        f"The table has {minimum} or more rows.",
        f"IF(count(*) < {minimum}, 1, 0)",
    )


def not_null(column: str) -> Rule:
    """Build a rule that counts rows where ``column`` is null."""
    return _build_row_rule("not_null", column, "is never null", f"{column} IS NOT NULL")


def expected_value(column: str, value: str) -> Rule:
    """Build a rule that counts rows where ``column`` is null or differs from ``value``."""
    return _build_row_rule(
        "expected_value", column, f"is always {value}", f"{column} = {literal(value)}"
    )


def allowed_values(column: str, values: Sequence[str]) -> Rule:
    """Build a rule that counts rows where ``column`` is null or not in ``values``."""
    return _build_row_rule(
        "allowed_values",
        column,
        f"is one of {', '.join(values)}",
        is_in(column, values),
    )


def numeric_range(column: str, low: float = 0, high: float = 1) -> Rule:
    """Build a rule that counts rows where ``column`` is null or outside the inclusive bounds."""
    return _build_row_rule(
        "numeric_range",
        column,
        f"lies from {low} to {high}",
        f"{column} >= {low} AND {column} <= {high}",
    )


def non_negative(column: str, null_passes: bool = False) -> Rule:
    """Build a rule that counts rows where ``column`` is negative. Nulls also fail unless ``null_passes`` is set."""
    if null_passes:
        return _build_row_rule(
            "non_negative",
            column,
            "is null or 0 or more",
            f"{column} IS NULL OR {column} >= 0",
        )
    return _build_row_rule("non_negative", column, "is 0 or more", f"{column} >= 0")


def unique_key(*columns: str) -> Rule:
    """Build a rule that counts keys occurring more than once, treating nulls as equal."""
    return Rule(
        "unique_key",
        "_".join(columns),
        f"No two rows share {', '.join(columns)}.",
        unique=columns,
    )


def referential_integrity(
    column: str, parent: str, parent_column: str | None = None
) -> Rule:
    """Build a rule that counts rows whose non-null foreign key is missing from the parent table."""
    foreign_key = ForeignKey(column, parent, parent_column or column)
    return Rule(
        "referential_integrity",
        column,
        f"Every {column} exists in {parent}.",
        link=foreign_key,
    )


def conditional_referential_integrity(
    column: str, type_column: str, type_value: str, parent: str, parent_column: str
) -> Rule:
    """Build a referential integrity rule limited to rows where ``type_column`` equals ``type_value``."""
    condition = f"{type_column} = {literal(type_value)}"
    return Rule(
        "conditional_referential_integrity",
        f"{column}_{type_value}",
        f"Every {column} whose {type_column} is {type_value} exists in {parent}.",
        total=f"count_if({condition})",
        link=ForeignKey(f"IF({condition}, {column}, NULL)", parent, parent_column),
    )


def as_warnings(*rules: Rule) -> list[Rule]:
    """Return copies of the rules with warning severity, so failures are counted but never fail a quality gate."""
    return [replace(rule, severity="warning") for rule in rules]


def get_required_tables(rules: RulesByTable) -> list[str]:
    """Return the names of the checked tables and the parent tables they reference."""
    parent_tables = (
        rule.link.parent
        for table_rules in rules.values()
        for rule in table_rules
        if rule.link
    )
    return list(dict.fromkeys([*rules, *parent_tables]))


def _build_row_rule(
    rule_type: str, column: str, expectation: str, condition: str
) -> Rule:
    return Rule(
        rule_type,
        column,
        f"{column} {expectation}.",
        f"count_if(({condition}) IS NOT TRUE)",
    )
