"""Reports built from stored lakehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from supplyweave.plans.graph import read_graph
from supplyweave.plans.tables import TableResolver, build_dataframe_readers
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import Landing


def publish_report(lake: Lakehouse, landing: Landing, name: str) -> DataFrame:
    """Overwrite ``reports/<name>``, using stored silver, gold and graph tables to avoid reparsing messages.

    Graph elements that have not been loaded are derived on demand. Product returns are read from the landing zone.
    """
    readers = build_dataframe_readers(read_graph(lake)) | {
        "product_returns": partial(landing.read, "product_returns")
    }
    return lake.replace(
        f"reports/{name}", TableResolver.in_lakehouse(lake, readers)[name]
    )
