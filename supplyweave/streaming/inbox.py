"""Process a stream's backlog in bounded batches, in arrival order.

Landed files may contain messages in any order, so batching by file could process a duplicate before its original.
Instead, the backlog is split into arrival-time ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from supplyweave.functions.instants import utc_month
from supplyweave.operators.messages import ARRIVAL_TIME_COLUMN
from supplyweave.operators.relational import aggregate_by
from supplyweave.sources.lakehouse import Lakehouse, materialise, new_staging_path
from supplyweave.streaming.triggered import run_available_now, write_partitioned

# Maps a backlog to batch boundaries: the arrival time, in microseconds, at which each batch after the first starts.
BatchSplitter = Callable[[DataFrame], Sequence[int]]

_ARRIVAL_MICROS_EXPR = f"unix_micros({ARRIVAL_TIME_COLUMN})"


def split_by_volume(
    messages_per_batch: int = 50_000_000, fewest_batches: int = 1
) -> BatchSplitter:
    """Return a splitter for batches of roughly equal size. Messages with the same arrival time share a batch."""

    def compute_boundaries(backlog: DataFrame) -> list[int]:
        num_batches = max(
            fewest_batches, math.ceil(backlog.count() / messages_per_batch)
        )
        if num_batches == 1:
            return []
        percentiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
        (end_times,) = backlog.selectExpr(
            f"approx_percentile({_ARRIVAL_MICROS_EXPR}, array({percentiles}), {100 * num_batches})"
        ).first()
        return [end_time + 1 for end_time in end_times or ()]

    return compute_boundaries


def by_month(backlog: DataFrame) -> list[int]:
    """Return boundaries that split the backlog into one batch per UTC calendar month."""
    months = aggregate_by(
        backlog,
        [utc_month(ARRIVAL_TIME_COLUMN)],
        f"min({_ARRIVAL_MICROS_EXPR}) AS first",
    ).collect()
    return sorted(month.first for month in months)[1:]


@dataclass
class Batch:
    """A batch of parsed messages. Its ID, ``number``, increases in arrival order and is stable across replays."""

    rows: DataFrame
    number: int
    is_stored: bool = False

    def store(self) -> None:
        """Materialise ``rows`` to avoid recomputing them on each read."""
        if not self.is_stored:
            self.rows, self.is_stored = materialise(self.rows), True


class CheckpointedStream:
    """A stream of bronze rows, checkpointed under ``name`` and parsed once by ``prepare``."""

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        messages: DataFrame,
        prepare: Callable[[DataFrame], DataFrame],
        cuts: BatchSplitter,
    ):
        self.lake = lake
        self.name = name
        self.messages = messages
        self.prepare = prepare
        self.cuts = cuts
        self.ledger = Lakehouse(lake.spark, f"{lake.progress(name)}/batches")

    def drain(self, handler: Callable[[Batch], None]) -> None:
        """Call ``handler`` on each pending batch, oldest first. After a failure, only incomplete batches are replayed."""
        writer = self.messages.writeStream.foreachBatch(
            lambda df, backlog_id: self._work_off(df, backlog_id, handler)
        )
        run_available_now(writer, self.lake, self.name)

    def _work_off(
        self, backlog: DataFrame, backlog_id: int, handler: Callable[[Batch], None]
    ) -> None:
        log_entry = f"backlog={backlog_id}"
        boundaries = self._fixed_cuts(log_entry, backlog)
        if not boundaries:
            return handler(Batch(self.prepare(backlog), backlog_id << 32))
        last_completed = max(self.ledger.numbered_parts(log_entry, "done"), default=-1)
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="arrival",
            outputCol="bucket",
        )
        bucketed_df = bucketizer.transform(
            self.prepare(backlog).selectExpr("*", f"{_ARRIVAL_MICROS_EXPR} AS arrival")
        )
        pending_df = bucketed_df.filter(f"bucket > {last_completed}").selectExpr(
            "* EXCEPT (arrival, bucket)", "int(bucket) AS batch"
        )
        temp_lake = Lakehouse(backlog.sparkSession)
        write_partitioned(temp_lake, "waiting", pending_df, "batch")
        for batch_index in temp_lake.numbered_parts("waiting", "batch"):
            batch_df = temp_lake.read(
                f"waiting/batch={batch_index}", pending_df.drop("batch").schema
            )
            handler(Batch(batch_df, backlog_id << 32 | batch_index, is_stored=True))
            self.lake.files.touch(self.ledger.path(f"{log_entry}/done={batch_index}"))

    def _fixed_cuts(self, log_entry: str, backlog: DataFrame) -> list[int]:
        """Return the batch boundaries, persisting them on first use so a restart produces the same batches."""
        if not self.ledger.exists(log_entry):
            staging_path = new_staging_path()
            for name in (
                "planned",
                *(f"cut={boundary}" for boundary in self.cuts(backlog)),
            ):
                self.lake.files.touch(self.ledger.path(f"{staging_path}/{name}"))
            self.ledger.publish(staging_path, log_entry)
        return self.ledger.numbered_parts(log_entry, "cut")
