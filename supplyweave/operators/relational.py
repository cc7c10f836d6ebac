"""Skew-tolerant relational helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from supplyweave.functions.sql import Value, literal

_MAX_COALESCE_PARTITIONS = 1_000_000


def aggregate_by(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a dimension so that adaptive query execution (AQE) can always handle skewed keys.

    Spark broadcasts the dimension if it is small enough. Otherwise AQE splits skewed fact partitions, but only if
    both sides read directly from a shuffle (a dimension just grouped by the join key does not) and the next
    operator does not rely on partitioning by that key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _clear_partitioning(
        fact_df.join(_clear_partitioning(dimension_df), join_keys, how)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], keep_ties: bool = False
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input partition.
    """
    rank_function = "rank()" if keep_ties else "row_number()"
    rank_expr = f"{rank_function} OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS _place"
    return rows.selectExpr("*", rank_expr).filter("_place = 1").drop("_place")


def top_n(rows: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, numbered from 1 in ``rank_no``.

    Spark plans this as a per-partition top-k, so at most ``limit`` rows from each partition are shuffled.
    """
    return rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order)}) AS rank_no", "*"
    ).filter(f"rank_no <= {limit}")


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=allow_missing_columns), dfs
    )


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence[Value]] = ()
) -> DataFrame:
    """Create a small literal DataFrame, empty by default. Unlike ``createDataFrame``, this starts no Python worker."""
    struct_type = (
        f"STRUCT<{schema}>" if isinstance(schema, str) else schema.simpleString()
    )
    values_sql = ", ".join(
        f"CAST(struct({', '.join(map(literal, row))}) AS {struct_type})" for row in rows
    )
    return spark.sql(
        f"SELECT inline(CAST(array({values_sql}) AS ARRAY<{struct_type}>))"
    )


def _clear_partitioning(rows: DataFrame) -> DataFrame:
    """Clear the plan's output partitioning without moving data, by coalescing to more partitions than exist."""
    return rows.coalesce(_MAX_COALESCE_PARTITIONS)
