"""Reference implementations of each query in DuckDB SQL over the landing tables.

The files in ``sql/`` favour readability over performance and share no code with the Spark jobs; the tests compare
their results. One file can depend on another by referencing its name in a ``FROM`` or ``JOIN`` clause.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> frozenset[str]:
    """Return the names of all queries that have a SQL file."""
    return frozenset(_texts())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with the query's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _texts() -> dict[str, str]:
    entries = (files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }


@cache
def _resolve_dependencies(name: str) -> tuple[str, ...]:
    input_tables = (
        table
        for table in _TABLE_NAME_PATTERN.findall(_texts()[name])
        if table in _texts()
    )
    return tuple(
        dict.fromkeys(
            [
                *(
                    dependency
                    for table in input_tables
                    for dependency in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )
