"""Spark SQL expression builders for literals, membership tests and decision tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

Value = str | int | float | bool | None

LEVELS = ("high", "medium", "low")

# Spark expands ${name} even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Value) -> str:
    """Format ``value`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build a predicate that is true where ``column`` exactly matches one of ``values``."""
    return f"{column} IN ({', '.join(map(literal, values))})"


def not_null(*columns: str) -> dict[str, str]:
    """Return one not-null condition per column, keyed by column name."""
    return {column: f"{column} IS NOT NULL" for column in columns}


def all_true(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with AND, treating a null result as false."""
    return (
        "((" + " AND ".join(f"({condition})" for condition in conditions) + ") IS TRUE)"
    )


def failed_conditions(conditions: Mapping[str, str]) -> str:
    """Build a sorted, comma-separated list of the names of false or null conditions; empty if all pass."""
    names = (
        f"IF({conditions[name]}, NULL, {literal(name)})" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(names)})"


def case_when(alias: str, *cases: tuple[str, Value], otherwise: Value) -> str:
    """Build a CASE expression named ``alias``. The first true condition applies; null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END AS {alias}"


def decision_table(
    aliases: Sequence[str], *cases: tuple, otherwise: Sequence[Value]
) -> list[str]:
    """Build one CASE expression per output column. Each case is a condition followed by one value per column."""
    return [
        case_when(
            alias,
            *((condition, values[index]) for condition, *values in cases),
            otherwise=otherwise[index],
        )
        for index, alias in enumerate(aliases)
    ]


def round_for_comparison(measure: str, decimals: int) -> str:
    """Round a sum or mean of doubles before comparing it with a threshold.

    Floating-point results depend on summation order, so without rounding, a total exactly at the threshold
    could fall on either side of it from one run to the next.
    """
    return f"round({measure}, {decimals})"


def band(
    alias: str,
    measure: str,
    upper: float,
    middle: float,
    labels: Sequence[str] = LEVELS,
) -> str:
    """Build a column named ``alias`` that buckets ``measure`` into three bands.

    Values >= ``upper`` get the first label, other values >= ``middle`` the second, and the rest (nulls too) the third.
    """
    high, medium, low = labels
    return case_when(
        alias,
        (f"{measure} >= {literal(upper)}", high),
        (f"{measure} >= {literal(middle)}", medium),
        otherwise=low,
    )
