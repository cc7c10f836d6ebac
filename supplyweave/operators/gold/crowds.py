"""Exact distinct counts of customers and products when the ``order_id`` join key is skewed.

If a producer sends a placeholder ``order_id``, the join pairs every customer of those orders with every product.
Such skewed keys are excluded from that join. Instead, values that share the same set of skewed keys are counted
as one group, and anything linked to one of those keys matches the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplyweave.operators.relational import join_dimension, aggregate_by, union_all
from supplyweave.sources.lakehouse import materialise

# Equivalent expression for each aggregate function over a single-row group.
_SINGLE_ROW_AGGREGATES = {"count": "bigint({} IS NOT NULL)", "sum": "{}", "max": "{}"}


class SkewedKeys:
    """Order ids whose header-to-line join would produce more than ``pairs_per_row`` output rows per input row.

    This bounds the join fan-out for all other ids. Usually no id has more than ``pairs_per_row`` headers,
    so there are no skewed keys and skew handling is skipped.
    """

    def __init__(self, orders: DataFrame, order_items: DataFrame, pairs_per_row: int):
        self._ids = None
        candidate_keys = aggregate_by(
            orders, ["order_id"], "count(*) AS headers"
        ).filter(f"headers > {pairs_per_row}")
        if not candidate_keys.isEmpty():
            key_counts = candidate_keys.join(
                aggregate_by(order_items, ["order_id"], "count(*) AS lines"), "order_id"
            )
            skewed_keys = key_counts.filter(
                f"double(headers) * lines > {pairs_per_row} * (headers + lines)"
            )
            self._ids = materialise(
                skewed_keys.selectExpr("order_id", "true AS in_crowd")
            )

    def blank(self, df: DataFrame, *columns: str) -> DataFrame:
        """Set ``columns`` to null for skewed keys, so that grouping by them yields one row per skewed key."""
        if self._ids is None:
            return df
        masked_exprs = (
            f"IF(in_crowd, NULL, {name}) AS {name}" if name in columns else name
            for name in df.columns
        )
        return join_dimension(df, self._ids, "order_id").selectExpr(*masked_exprs)

    def collapse(
        self, df: DataFrame, keys: Sequence[str], **measures: tuple[str, str]
    ) -> DataFrame:
        """Pre-aggregate ``measures``, each a (function, argument) pair, by ``keys``; finalise them after the join.

        If no id has many headers the join is already small, so each row is treated as its own group to avoid a shuffle.
        """
        if self._ids is None:
            row_exprs = (
                f"{_SINGLE_ROW_AGGREGATES[function].format(value)} AS {name}"
                for name, (function, value) in measures.items()
            )
            return df.selectExpr(*keys, *row_exprs)
        agg_exprs = (
            f"{function}({value}) AS {name}"
            for name, (function, value) in measures.items()
        )
        return aggregate_by(df, keys, *agg_exprs)

    def recount(
        self,
        summary: DataFrame,
        keys: Sequence[str],
        origins: DataFrame,
        targets: DataFrame,
        **count_columns: str,
    ) -> DataFrame:
        """Recompute the distinct counts that were taken over columns nulled by ``blank``.

        ``summary`` has one row per ``keys`` of ``origins``. ``count_columns`` maps each count column in ``summary``
        to the ``targets`` column whose distinct values it counts across matching order ids.
        """
        if self._ids is None:
            return summary
        origin_expr = f"struct({', '.join(keys)}) AS origin"
        corrected = summary.drop(*count_columns).selectExpr("*", origin_expr)
        origins = origins.selectExpr("order_id", origin_expr)
        for name, target in count_columns.items():
            target_counts = self._reach(
                origins, targets.selectExpr("order_id", f"{target} AS target")
            )
            corrected = corrected.join(
                target_counts.withColumnRenamed("reached", name), "origin", "left"
            )
        return corrected.fillna(0, list(count_columns)).select(summary.columns)

    def _reach(self, origins: DataFrame, targets: DataFrame) -> DataFrame:
        """Count distinct targets per origin: by group for skewed keys, and individually for all other keys."""
        origin_key_sets = self._memberships(origins, "origin")
        target_key_sets = self._memberships(targets, "target")

        origin_groups = origin_key_sets.select("origin_crowds").distinct()
        target_groups = aggregate_by(
            target_key_sets, ["target_crowds"], "count(*) AS members"
        )
        group_pairs = origin_groups.selectExpr(
            "*", "explode(origin_crowds) AS order_id"
        ).join(
            target_groups.selectExpr("*", "explode(target_crowds) AS order_id"),
            "order_id",
        )
        group_counts = aggregate_by(
            group_pairs.drop("order_id").distinct(),
            ["origin_crowds"],
            "sum(members) AS reached",
        )
        skewed_counts = join_dimension(
            origin_key_sets, group_counts, "origin_crowds", "inner"
        ).select("origin", "reached")

        non_skewed = join_dimension(
            join_dimension(origins, self._ids, "order_id", "left_anti"),
            targets,
            "order_id",
            "inner",
        )
        pairs = join_dimension(
            join_dimension(
                non_skewed.drop("order_id").distinct(), origin_key_sets, "origin"
            ),
            target_key_sets,
            "target",
        )
        uncounted_pairs = pairs.filter(
            "arrays_overlap(origin_crowds, target_crowds) IS NOT TRUE"
        )
        partial_counts = union_all(
            [skewed_counts, uncounted_pairs.selectExpr("origin", "1L AS reached")]
        )
        return aggregate_by(partial_counts, ["origin"], "sum(reached) AS reached")

    def _memberships(self, df: DataFrame, column: str) -> DataFrame:
        skewed_rows = join_dimension(df, self._ids, "order_id", "left_semi")
        return aggregate_by(
            skewed_rows,
            [column],
            f"sort_array(collect_set(order_id)) AS {column}_crowds",
        )
