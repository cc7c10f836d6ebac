"""Resolve table names to DataFrames, using a registered reader if there is one and the table definition otherwise."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from supplyweave.functions.instants import utc_midnight
from supplyweave.operators import events, masters
from supplyweave.plans.definitions import (
    DEFINITIONS,
    SLIM_TO_FULL_TABLE,
    GOLD,
    SILVER_EVENTS,
    SILVER_MASTERS,
)
from supplyweave.session import map_concurrently
from supplyweave.sources.feeds import FEEDS
from supplyweave.sources.lakehouse import Lakehouse, materialise
from supplyweave.sources.landing import Landing

Readers = dict[str, Callable[[], DataFrame]]
Writers = dict[str, Callable[[DataFrame], DataFrame]]

# Point-in-time filter for each landed table, selecting the rows known before a given date.
_AS_OF_FILTERS = {
    **dict.fromkeys(
        (feed.name for feed in FEEDS),
        lambda as_of: f"msg_timestamp < {utc_midnight(as_of)}",
    ),
    **dict.fromkeys(
        (master.landed_table for master in masters.MASTERS), masters.updated_before
    ),
    "product_returns": lambda as_of: f"return_date < DATE '{as_of.isoformat()}'",
}

# Columns that trace an event to its source message. No table downstream of silver reads them.
_TRACING_COLUMNS = (
    "event_type",
    "event_version",
    "source_system",
    "correlation_id",
    "order_item_id",
    "inventory_event_id",
    *events.LOG_COLUMNS,
    *(table.hash_column for table in events.EVENT_TABLES),
)

# Inputs shared by the health assessments of the four entity types, so worth materialising once.
RISK_ASSESSMENT_INPUTS = ("stock_levels", "shipment_ratings", "store_needs")


def build_layer_readers(
    lake: Lakehouse, layer: str, table_names: Iterable[str]
) -> Readers:
    """Build readers for the named tables in one lakehouse layer."""
    return {name: partial(lake.read, f"{layer}/{name}") for name in table_names}


def build_dataframe_readers(dataframes: Mapping[str, DataFrame]) -> Readers:
    """Build readers that return existing DataFrames."""
    return {name: partial(dataframes.get, name) for name in dataframes}


class TableResolver:
    """Resolve and memoise tables by name. Tables with a reader are read; the rest are derived from their inputs."""

    def __init__(self, spark: SparkSession, readers: Readers):
        self.spark = spark
        self._readers = readers
        self._writers: Writers = {}
        self._frames: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in (*readers, *DEFINITIONS)}

    @classmethod
    def landed(
        cls, spark: SparkSession, landing_dir: str, as_of: date | None = None
    ) -> TableResolver:
        """Create a resolver over a landing directory, optionally limited to rows known before the ``as_of`` date."""
        landing = Landing(spark, landing_dir)

        def read(name: str) -> DataFrame:
            df = landing.read(name)
            return df if as_of is None else df.filter(_AS_OF_FILTERS[name](as_of))

        return cls(spark, {name: partial(read, name) for name in _AS_OF_FILTERS})

    @classmethod
    def in_lakehouse(
        cls, lake: Lakehouse, readers: Readers | None = None
    ) -> TableResolver:
        """Create a resolver over the stored silver and gold layers, plus any additional ``readers``."""
        layer_readers = build_layer_readers(
            lake, "silver", SILVER_MASTERS | SILVER_EVENTS
        ) | build_layer_readers(lake, "gold", GOLD)
        return cls(lake.spark, layer_readers | (readers or {}))

    @classmethod
    def of(cls, spark: SparkSession, **dataframes: DataFrame) -> TableResolver:
        """Create a resolver over the given DataFrames."""
        return cls(spark, build_dataframe_readers(dataframes))

    def storing(self, writers: Writers) -> TableResolver:
        """Register writers. Each runs when its table is first resolved, and its return value is used downstream."""
        self._writers.update(writers)
        return self

    def sharing(self, *table_names: str) -> TableResolver:
        """Materialise the named tables to scratch storage on first use, so repeated reads do not recompute them."""
        return self.storing(
            {
                name: (
                    _materialise_without_tracing_columns
                    if name in SILVER_EVENTS
                    else materialise
                )
                for name in table_names
            }
        )

    def __getitem__(self, name: str) -> DataFrame:
        full_table = SLIM_TO_FULL_TABLE.get(name)
        if full_table in self._readers or full_table in self._writers:
            return self[full_table]
        with self._locks[name]:
            if name not in self._frames:
                df = (
                    self._readers[name]()
                    if name in self._readers
                    else self._derive(*DEFINITIONS[name])
                )
                self._frames[name] = (
                    self._writers[name](df) if name in self._writers else df
                )
        return self._frames[name]

    def fetch(self, *table_names: str) -> list[DataFrame]:
        """Return the named tables, resolving independent tables concurrently."""
        map_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in table_names if name not in self._frames],
        )
        return [self[name] for name in table_names]

    def _derive(
        self, operator: Callable[..., DataFrame], *input_names: str
    ) -> DataFrame:
        return operator(*self.fetch(*input_names))


def _materialise_without_tracing_columns(silver: DataFrame) -> DataFrame:
    return materialise(silver.drop(*_TRACING_COLUMNS))
