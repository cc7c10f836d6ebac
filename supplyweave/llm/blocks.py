"""Batched corpus-wide lookups for jobs that need a lookup for every word or every few bytes.

One row per request would shuffle many times the size of the corpus. Instead, texts are partitioned into blocks of
bounded size, and the key space into the same number of shards. All requests from one block to one shard are shuffled
as a single row of array columns. Responses are returned in request order, so neither needs to carry a position.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from supplyweave.llm.arrays import binary_column, flatten_bytes, lengths_to_offsets

BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Block:
    """A block's documents sorted by id, with concatenated UTF-8 bytes in ``data`` and other columns in ``rest``."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    rest: pa.Table

    @staticmethod
    def of(rows: pa.Table) -> Block:
        """Build a block, sorting by ``doc_id`` so a retried task emits the same requests regardless of row order."""
        rows = rows.sort_by("doc_id")
        extra_cols = rows.drop_columns(["block", "doc_id", "text"])
        return Block(
            rows["block"][0].as_py(),
            rows["doc_id"].to_numpy(),
            *flatten_bytes(rows["text"]),
            extra_cols,
        )


class BlockedCorpus:
    """A corpus hash-partitioned by ``doc_id`` into ``count`` blocks. All passes in one query reuse its shuffle.

    Pass the required partition count as ``parts`` to skip the scan that measures the total text size.
    """

    def __init__(
        self,
        texts_df: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        parts: int | None = None,
    ):
        self.count = max(
            parts or parts_needed(texts_df, block_bytes),
            texts_df.sparkSession.sparkContext.defaultParallelism,
        )
        self._texts = texts_df

    def ask(
        self, build_requests: Callable[[Block], pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply ``build_requests`` to each block and return the outgoing messages."""
        return self._grouped().applyInArrow(
            lambda rows: build_requests(Block.of(rows)), schema
        )

    def receive(
        self,
        messages_df: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each block with its incoming messages and apply ``handler``."""
        cogrouped = self._grouped().cogroup(messages_df.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda rows, messages: handler(Block.of(rows), messages), schema
        )

    def _grouped(self) -> GroupedData:
        block = f"pmod(xxhash64(doc_id), {self.count}) AS block"
        return self._texts.selectExpr(
            block, *(f"{name} AS {name}" for name in self._texts.columns)
        ).groupBy("block")


def parts_needed(texts_df: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions needed for each to hold about ``partition_bytes`` of text."""
    total_bytes = texts_df.selectExpr("sum(octet_length(text) + 1L)").first()[0] or 1
    return math.ceil(total_bytes / partition_bytes)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit keys into shards. Sorted keys produce sorted shard ids."""
    return (keys >> np.uint64(33)).astype(np.int64) * num_shards >> 31


def shard_offsets(sorted_keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each shard's start offset in ``sorted_keys``, followed by the end offset of the last shard."""
    lower_bounds = (
        (np.arange(num_shards, dtype=np.uint64) << 31) + (num_shards - 1)
    ) // num_shards << 33
    return np.append(np.searchsorted(sorted_keys, lower_bounds), len(sorted_keys))


def shard_sql(key: str, num_shards: int) -> str:
    """Build the SQL equivalent of ``assign_shards``."""
    return f"shiftright(shiftrightunsigned({key}, 33) * {num_shards}, 31)"


def message_schema(dtype: np.dtype) -> StructType:
    """Return the Spark schema of the ``pack_messages`` output for records of ``dtype``."""
    return from_arrow_schema(
        pack_messages(0, np.empty(0, np.int64), np.empty(0, dtype)).schema
    )


def pack_messages(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack records into one row per receiver, with one column per record field, preserving record order."""
    order = np.argsort(receivers, kind="stable")
    receiver_ids, counts = np.unique(receivers[order], return_counts=True)
    columns = {
        "receiver": receiver_ids,
        "sender": np.full(len(receiver_ids), sender),
        "n_records": counts,
    }
    for name in records.dtype.names:
        values = records[name].take(order, axis=0)
        if values.ndim > 1:
            columns[name] = binary_column(
                values.ravel(), lengths_to_offsets(counts) * values.shape[1]
            )
        else:
            # Spark has no unsigned types, so reinterpret the bits as signed integers.
            columns[name] = pa.ListArray.from_arrays(
                lengths_to_offsets(counts), values.view(f"i{values.itemsize}")
            )
    return pa.table(columns)


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one receiver's messages, returning the records sorted by sender and each record's sender."""
    messages = messages.sort_by("sender")
    senders = np.repeat(messages["sender"].to_numpy(), messages["n_records"].to_numpy())
    records = np.empty(len(senders), dtype)
    for name in dtype.names:
        field = records[name]
        column = messages[name].combine_chunks()
        values = (
            flatten_bytes(column)[0] if field.ndim > 1 else column.flatten().to_numpy()
        )
        field[:] = values.view(field.dtype).reshape(field.shape)
    return records, senders
