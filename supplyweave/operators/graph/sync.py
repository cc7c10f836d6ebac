"""Change detection for incremental updates to stored nodes and edges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

EDGE_STATE_COLUMNS = ("change_type", "is_deleted")

# Floating-point sums vary slightly between runs, and these differences should not count as updates.
_RELATIVE_TOLERANCE = 1e-12


def detect_node_changes(
    existing: DataFrame | None, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming nodes that are new or differ from the existing ones."""
    if existing is None:
        return incoming
    return (
        _diff_snapshots(existing, incoming, key, {})
        .filter("change_type != 'deleted'")
        .select(incoming.columns)
    )


def detect_edge_changes(
    existing: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Return the edges ``inserted``, ``updated`` or ``deleted`` between the existing table and the incoming snapshot.

    Deletes are soft: the edge keeps its properties, is flagged ``is_deleted`` and is reinserted if it reappears.
    A property in ``tolerances`` only counts as changed if the difference exceeds its tolerance. Equality is null-safe.
    """
    if existing is None:
        return incoming.selectExpr(
            "*", "'inserted' AS change_type", "false AS is_deleted"
        )
    changes = _diff_snapshots(
        existing.filter("NOT is_deleted"), incoming, key, tolerances
    )
    return changes.selectExpr(
        *incoming.columns, "change_type", "change_type = 'deleted' AS is_deleted"
    )


def _diff_snapshots(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Return changed rows with their ``change_type``. Properties missing from ``existing`` are treated as null."""
    property_types = {
        column: dtype for column, dtype in incoming.dtypes if column not in key
    }
    struct_expr = f"struct({', '.join(property_types)})"
    existing = existing.unionByName(incoming.limit(0), allowMissingColumns=True)
    joined = existing.selectExpr(*key, f"{struct_expr} AS was").join(
        incoming.selectExpr(*key, f"{struct_expr} AS now"), [*key], "full"
    )
    unchanged_expr = " AND ".join(
        _is_unchanged_expr(column, dtype, tolerances.get(column))
        for column, dtype in property_types.items()
    )
    changes = joined.selectExpr(
        *key,
        "coalesce(now, was) AS properties",
        f"CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' WHEN NOT ({unchanged_expr}) THEN 'updated' END"
        " AS change_type",
    )
    return changes.filter("change_type IS NOT NULL").selectExpr(
        *key, "properties.*", "change_type"
    )


def _is_unchanged_expr(column: str, dtype: str, tolerance: float | None) -> str:
    equal_expr = f"was.{column} <=> now.{column}"
    if dtype != "double":
        return equal_expr
    tolerance_expr = (
        f"{_RELATIVE_TOLERANCE}D * abs(was.{column})"
        if tolerance is None
        else f"{tolerance}D"
    )
    return f"({equal_expr} OR (abs(was.{column} - now.{column}) <= {tolerance_expr}) IS TRUE)"
