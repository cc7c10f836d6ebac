"""Registry of all query entry points, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from supplyweave.queries import (
    audits,
    events,
    gold,
    graph,
    masters,
    planning,
    quality,
    risk,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (masters, events, gold, quality, audits, graph, risk, planning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
