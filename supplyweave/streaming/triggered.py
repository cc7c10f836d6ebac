"""Helpers for triggered streams, which process the available data, checkpoint and stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from supplyweave.operators.relational import create_literal_df
from supplyweave.sources.lakehouse import Lakehouse, create_table_writer

_OPEN_FILES_PER_TASK = 8


def run_available_now(writer: DataStreamWriter, lake: Lakehouse, target: str) -> None:
    """Run the stream for table ``target`` from its checkpoint until all available input is processed."""
    if lake.exists(target) and not lake.files.exists(lake.progress(target)):
        # Batch ids would restart at 0, and new batches would be mistaken for replays of committed ones.
        raise RuntimeError(
            f"{target} exists but {lake.progress(target)} does not. Restore it, or start a new table."
        )
    query = (
        writer.option("checkpointLocation", lake.progress(target))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_batch_path(table: str, batch_id: int) -> str:
    """Return the path of a micro-batch's partition in a table."""
    return f"{table}/batch_id={batch_id}"


def list_previous_batch_ids(lake: Lakehouse, table: str, batch_id: int) -> list[int]:
    """Return the ids of earlier batches that wrote a partition to the table, in ascending order."""
    return [
        existing_id
        for existing_id in lake.numbered_parts(table, "batch_id")
        if existing_id < batch_id
    ]


def append_batch(
    lake: Lakehouse, table: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to a table exactly once, even if the batch is replayed."""
    lake.add_part(get_batch_path(table, batch_id), batch_df)


def write_partitioned(
    lake: Lakehouse, path: str, batch_df: DataFrame, partition_column: str
) -> None:
    """Write a micro-batch in a single pass, partitioned by a low-cardinality column."""
    # Set this on the micro-batch's own session. Concurrent output writers avoid a sort before the write.
    batch_df.sparkSession.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
    )
    create_table_writer(batch_df).partitionBy(partition_column).parquet(lake.path(path))


def read_appended(lake: Lakehouse, table: str, schema: StructType | str) -> DataFrame:
    """Read a table that micro-batches append to, or return an empty DataFrame if it does not exist yet."""
    return (
        lake.read(table, schema).drop("batch_id")
        if lake.exists(table)
        else create_literal_df(lake.spark, schema)
    )
