"""A silver loader that drops late events using an event-time watermark."""

from __future__ import annotations

from dataclasses import replace

from supplyweave.functions.instants import utc_month
from supplyweave.operators.events import EventTable
from supplyweave.operators.messages import ARRIVAL_TIME_COLUMN, ALLOWED_LATENESS_MINUTES
from supplyweave.session import run_concurrently
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.streaming.inbox import Batch
from supplyweave.streaming.silver import SilverLoader
from supplyweave.streaming.triggered import (
    append_batch,
    get_batch_path,
    list_previous_batch_ids,
)


class WatermarkedSilverLoader(SilverLoader):
    """Applies an event-time watermark before deduplication.

    The watermark is the maximum event time of all previous batches, truncated to milliseconds, minus the allowed
    lateness. Events at or before it are dropped and do not affect deduplication; null event times are never late.
    This matches ``withWatermark``, which only takes effect in stateful operators, but uses a plain
    filter that needs no shuffle or state store. The ``report`` table records each batch's watermark
    and late message count, and supplies the maximum event time for the next batch.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table: EventTable,
        lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    ):
        super().__init__(lake, table)
        self.lateness_minutes = lateness_minutes
        self.report = f"monitoring/late_events/{table.name}"

    def insert(self, batch: Batch) -> None:
        """Insert a batch's on-time events and record late-event metrics."""
        max_event_time_expr = self._newest_before(batch.number)
        watermark_expr = (
            f"{max_event_time_expr} - INTERVAL {self.lateness_minutes} MINUTES"
        )
        is_late = f"((event_timestamp <= {watermark_expr}) IS TRUE)"
        metrics_df = batch.rows.selectExpr(
            f"{utc_month(f'max({ARRIVAL_TIME_COLUMN})')} AS run_month",
            f"{watermark_expr} AS cutoff",
            "count(*) AS message_count",
            f"count_if({is_late}) AS late_count",
            f"greatest({max_event_time_expr}, max(event_timestamp)) AS newest_event",
        )
        insert_batch = super().insert
        run_concurrently(
            self.lake.spark,
            lambda: insert_batch(
                replace(batch, rows=batch.rows.filter(f"NOT {is_late}"))
            ),
            lambda: append_batch(self.lake, self.report, metrics_df, batch.number),
        )

    def _newest_before(self, batch_id: int) -> str:
        """Return the maximum event time of previous batches, truncated to milliseconds, as a SQL expression."""
        max_event_millis = None
        if previous_batch_ids := list_previous_batch_ids(
            self.lake, self.report, batch_id
        ):
            metrics_df = self.lake.read(
                get_batch_path(self.report, previous_batch_ids[-1]),
                "newest_event TIMESTAMP",
            )
            max_event_millis = metrics_df.selectExpr(
                "unix_millis(newest_event)"
            ).first()[0]
        return (
            "CAST(NULL AS TIMESTAMP)"
            if max_event_millis is None
            else f"timestamp_millis({max_event_millis})"
        )
