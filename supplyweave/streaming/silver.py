"""Load event streams into append-only silver tables.

``dropDuplicates`` keeps an arbitrary row within a micro-batch and sends all duplicates of an event to one task,
but these tables must keep the earliest arrival, however many duplicates there are. Each batch is therefore
deduplicated on its own, and only keys that no earlier batch has written are inserted. The stored keys serve as
the deduplication state, so it lives in shared storage and never expires, and replaying a batch is idempotent.
This also lets different streams write to one table, one at a time, each with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from supplyweave.operators import events
from supplyweave.operators.events import EventTable
from supplyweave.operators.messages import to_bronze
from supplyweave.operators.relational import (
    first_per_key,
    create_literal_df,
    aggregate_by,
    union_all,
)
from supplyweave.session import map_concurrently
from supplyweave.sources.lakehouse import Lakehouse, materialise, new_staging_path
from supplyweave.sources.landing import FeedSource
from supplyweave.streaming import bronze
from supplyweave.streaming.inbox import (
    Batch,
    BatchSplitter,
    CheckpointedStream,
    split_by_volume,
)
from supplyweave.streaming.triggered import (
    append_batch,
    get_batch_path,
    read_appended,
    write_partitioned,
)

AUDIT_COLUMNS = ("bronze_ingestion_timestamp", "_silver_processed_at")

# Maximum number of ids or keys per batch to broadcast, as 8-byte hashes, to avoid shuffling other rows.
MAX_BROADCAST_IDS = 5_000_000


class SilverLoader:
    """Loads one silver table, along with its deduplicated rejected events and per-rule expectation metrics."""

    def __init__(self, lake: Lakehouse, table: EventTable):
        self.lake = lake
        self.table = table
        self.target = f"silver/{table.name}"
        self.rejections = f"monitoring/rejected_events/{table.name}"
        self.metrics = f"monitoring/expectation_metrics/{table.name}"
        self.schema = table.schema(*AUDIT_COLUMNS)

    def read(self) -> DataFrame:
        """Read the silver table."""
        return read_appended(self.lake, self.target, self.schema)

    def finish(self) -> DataFrame:
        """Return the silver table, creating an empty one if it does not exist yet."""
        if not self.lake.exists(self.target):
            append_batch(
                self.lake,
                self.target,
                create_literal_df(self.lake.spark, self.schema),
                batch_id=-1,
            )
        return self.read()

    def insert(self, batch: Batch) -> None:
        """Write the first event for each new key in the batch as the table's next partition.

        Accepted and rejected rows are staged in a single pass. Accepted rows are published last, so every
        partition in the table is complete, and any partial output from an interrupted insert is overwritten.
        """
        batch_id = (
            max(self.lake.numbered_parts(self.target, "batch_id"), default=-1) + 1
        )
        seen_keys = self._seen_keys(batch, batch_id) if batch_id else None
        dedup_fn = (
            _deduplicate_with_hash_prefilter if batch.is_stored else first_per_key
        )
        validated_df = events.deduplicate_events(
            batch.rows, self.table, seen_keys, dedup_fn
        ).selectExpr(
            *self.table.columns,
            events.record_hash(self.table),
            "_ingestion_timestamp AS bronze_ingestion_timestamp",
            "current_timestamp() AS _silver_processed_at",
            f"{events.is_valid(self.table)} AS valid",
        )
        staging_path = new_staging_path()
        write_partitioned(self.lake, staging_path, validated_df, "valid")
        accepted_path = f"{staging_path}/valid=true"
        rejected_path = f"{staging_path}/valid=false"
        metrics_df = events.expectation_counts(
            self._draft(rejected_path),
            self.table,
            known_valid=self._draft(accepted_path),
        )
        self.lake.replace(get_batch_path(self.metrics, batch_id), metrics_df)
        self.lake.swap_in(rejected_path, get_batch_path(self.rejections, batch_id))
        self.lake.publish(accepted_path, get_batch_path(self.target, batch_id))

    def _draft(self, folder: str) -> DataFrame:
        """Read a staged partition, creating it if missing because Spark does not write empty partitions."""
        if self.lake.exists(folder):
            return self.lake.read(folder, self.schema)
        return self.lake.create(folder, create_literal_df(self.lake.spark, self.schema))

    def _seen_keys(self, batch: Batch, batch_id: int) -> DataFrame:
        """Return previously accepted or rejected keys, prefiltered by the batch's ids if those can be broadcast."""
        existing_df = union_all(
            self.lake.read(table, self.schema)
            for table in (self.target, self.rejections)
        )
        seen_keys = existing_df.filter(f"batch_id < {batch_id}").selectExpr(
            *self.table.key
        )
        batch.store()
        id_hashes = batch.rows.selectExpr("xxhash64(event_id) AS id_hash")
        if id_hashes.count() > MAX_BROADCAST_IDS:
            return seen_keys
        return seen_keys.join(
            broadcast(id_hashes), expr("xxhash64(event_id) = id_hash"), "left_semi"
        )


def create_feed_stream(
    lake: Lakehouse,
    source: FeedSource,
    *tables: EventTable,
    cuts: BatchSplitter,
    route: str = "from_feed",
) -> CheckpointedStream:
    """Create a stream of a feed's new messages, parsed for the given tables. Each ``route`` has its own checkpoint."""
    return _create_parsed_stream(
        lake,
        route,
        to_bronze(source.stream(tables[0].feed), tables[0].feed),
        tables,
        cuts,
    )


def load_from_feed(
    lake: Lakehouse,
    source: FeedSource,
    *tables: EventTable,
    cuts: BatchSplitter = split_by_volume(),
) -> DataFrame:
    """Stream a feed's new messages directly into the given silver tables and return the first table."""
    return _load_tables(create_feed_stream(lake, source, *tables, cuts=cuts), tables)


def load_from_bronze(
    lake: Lakehouse, *tables: EventTable, cuts: BatchSplitter = split_by_volume()
) -> DataFrame:
    """Like ``load_from_feed``, but read new rows from the feed's bronze table."""
    return _load_tables(
        _create_parsed_stream(
            lake, "from_bronze", bronze.stream(lake, tables[0].feed), tables, cuts
        ),
        tables,
    )


def _deduplicate_with_hash_prefilter(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key``, shuffling only rows with a duplicate key hash. The input should be cheap to rescan."""
    key_hash = f"xxhash64({', '.join(keys)})"
    hash_counts = aggregate_by(rows, [f"{key_hash} AS key_hash"], "count(*) AS copies")
    duplicate_hashes = materialise(hash_counts.filter("copies > 1").select("key_hash"))
    if duplicate_hashes.count() > MAX_BROADCAST_IDS:
        return first_per_key(rows, keys, order)
    join_condition = expr(f"{key_hash} = key_hash")
    unique_df, duplicates_df = (
        rows.join(broadcast(duplicate_hashes), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return union_all([unique_df, first_per_key(duplicates_df, keys, order)])


def _create_parsed_stream(
    lake: Lakehouse,
    route: str,
    messages: DataFrame,
    tables: Sequence[EventTable],
    cuts: BatchSplitter,
) -> CheckpointedStream:
    name = f"{route}/{'-'.join(table.name for table in tables)}"
    return CheckpointedStream(
        lake,
        name,
        messages,
        lambda rows: events.parse_events_for_tables(rows, *tables),
        cuts,
    )


def _load_tables(stream: CheckpointedStream, tables: Sequence[EventTable]) -> DataFrame:
    """Load the stream into all tables, parsing each message only once, and return the first table."""
    loaders = [SilverLoader(stream.lake, table) for table in tables]

    def insert_all(batch: Batch) -> None:
        if len(loaders) > 1:
            batch.store()
        map_concurrently(
            stream.lake.spark, lambda loader: loader.insert(batch), loaders
        )

    stream.drain(insert_all)
    return [loader.finish() for loader in loaders][0]
