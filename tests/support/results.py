"""Helpers for collecting and comparing query results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from supplyweave.queries import plain_sql


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_timestamp(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values()) for row in collect_records(df.selectExpr(*columns or ["*"]))
    )


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. The key must be unique."""
    collected_rows = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected_rows
    }
    assert len(values_by_key) == len(collected_rows), f"{key} is not unique"
    return values_by_key


def run_plain_sql(
    name: str, landing_dir: str, filters: Mapping[str, str] | None = None
) -> list[dict]:
    """Run a SQL file in DuckDB and return its rows. ``filters`` maps landing tables to WHERE predicates."""
    with duckdb.connect() as connection:
        for path in Path(landing_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            condition = (filters or {}).get(path.stem, "true")
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}' WHERE {condition}"
            )
        return collect_records(
            connection.sql(plain_sql.build_statement(name)).to_arrow_table()
        )


def assert_rows_equal(actual: list[dict], expected: list[dict]) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding errors."""
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    sorted_results = (
        _sort_rows(tuple(row.values()) for row in records)
        for records in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_timestamp(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, because their final digits may differ."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [round(value, 6) for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)
