"""Transformations for the streaming tables. They also work on full tables in batch mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplyweave.functions.instants import utc_date
from supplyweave.operators.gold.inventory import (
    STOCK_KEY,
    STOCK_LEVELS,
    with_stock_status,
)
from supplyweave.operators.messages import ARRIVAL_ORDER, ARRIVAL_TIME_COLUMN
from supplyweave.operators.relational import first_per_key, aggregate_by

MOVEMENT_ORDER = ("event_timestamp", *ARRIVAL_ORDER)
DAILY_SALES_KEY = ("store_id", "order_channel", "sales_date")

_IS_CRITICAL = "inventory_status = 'critical'"
_OFFSETS_PER_BUCKET = 10_000


def stock_readings(movements: DataFrame) -> DataFrame:
    """Return the stock levels and status reported by each movement, dropping those with a null timestamp."""
    return with_stock_status(
        movements.filter("event_timestamp IS NOT NULL")
    ).selectExpr(
        *STOCK_KEY, "event_id", "event_timestamp", *STOCK_LEVELS, *ARRIVAL_ORDER
    )


def latest_stock(readings: DataFrame) -> DataFrame:
    """Deduplicate to the latest reading per product and location, breaking event time ties by latest arrival."""
    return first_per_key(
        readings, STOCK_KEY, [f"{column} DESC" for column in MOVEMENT_ORDER]
    )


def stockout_alerts(
    readings: DataFrame, previous_stock: DataFrame | None = None
) -> DataFrame:
    """Return the readings where a product and location transitions to critical, evaluated in arrival order.

    Out-of-order readings, whose event time precedes one already processed, are skipped. ``previous_stock`` is
    the ``latest_stock`` of everything that arrived before these readings.

    The current state is the greatest reading so far by event time and arrival order, so it can be computed as
    a running maximum. This is done across arrival minutes, then across the buckets of each minute, and then
    within the buckets that contain a critical reading. A bucket (the ``burst`` column) is an offset range with
    one arrival timestamp, so no window partition holds more than one bucket of readings, even for a hot key.
    """
    minute_key = [*STOCK_KEY, "arrival_minute"]
    state_expr = f"struct({', '.join(MOVEMENT_ORDER)}, inventory_status) AS step"
    bucketed = readings.selectExpr(
        "*",
        f"unix_seconds({ARRIVAL_TIME_COLUMN}) DIV 60 AS arrival_minute",
        f"struct({ARRIVAL_TIME_COLUMN}, eventhub_partition, eventhub_offset DIV {_OFFSETS_PER_BUCKET}) AS burst",
        state_expr,
    )
    buckets = aggregate_by(
        bucketed,
        [*minute_key, "burst"],
        "max(step) AS step",
        f"bool_or({_IS_CRITICAL}) AS may_alert",
    )
    minutes = aggregate_by(
        buckets, minute_key, "max(step) AS step", "bool_or(may_alert) AS may_alert"
    )
    if previous_stock is not None:
        critical_keys = readings.filter(_IS_CRITICAL).selectExpr(*STOCK_KEY).distinct()
        initial_state = previous_stock.join(critical_keys, list(STOCK_KEY), "left_semi")
        minutes = minutes.union(
            initial_state.selectExpr(
                *STOCK_KEY, "NULL AS arrival_minute", state_expr, "false AS may_alert"
            )
        )
    minute_start_expr = _max_preceding_step(STOCK_KEY, ["arrival_minute NULLS FIRST"])
    start_states = minutes.selectExpr(
        "* EXCEPT (step)", f"{minute_start_expr} AS opening"
    ).filter("may_alert")
    bucket_start_expr = (
        f"greatest(opening, {_max_preceding_step(minute_key, ['burst'])}) AS opening"
    )
    start_states = buckets.join(start_states.drop("may_alert"), minute_key).selectExpr(
        *minute_key, "burst", "may_alert", bucket_start_expr
    )
    previous_state_expr = f"greatest(opening, {_max_preceding_step([*minute_key, 'burst'], ARRIVAL_ORDER)}) AS previous"
    with_previous_state = bucketed.join(
        start_states.filter("may_alert"), [*minute_key, "burst"]
    ).selectExpr("*", previous_state_expr)
    return with_previous_state.filter(
        f"{_IS_CRITICAL} AND (previous IS NULL"
        " OR (previous.event_timestamp <= event_timestamp AND previous.inventory_status != 'critical'))"
    ).selectExpr(
        "event_id",
        *STOCK_KEY,
        "event_timestamp",
        "stock_on_hand_after",
        "safety_stock",
        "previous.inventory_status AS previous_status",
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order event count and value per store, channel and UTC date, excluding null timestamps."""
    return aggregate_by(
        orders.filter("event_timestamp IS NOT NULL"),
        ["store_id", "order_channel", f"{utc_date('event_timestamp')} AS sales_date"],
        "count(*) AS order_event_count",
        "sum(order_total) AS order_value",
        "max(event_timestamp) AS latest_order_timestamp",
    )


def _max_preceding_step(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"max(step) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {window_frame})"
