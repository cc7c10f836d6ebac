"""Hierarchical packing of documents into training sequences of several lengths.

Each document is assigned to the shortest context window that fits it. Tiers are packed from longest to shortest:
a sequence takes the longest pieces that fit from its own tier, then from shorter tiers, and splits a final piece to
fill any remaining space. Each tier's sequences are then grouped into optimizer steps with balanced attention cost.

Documents are hash-partitioned by ID into pools of bounded size, and each pool is packed independently. This mixes
the sources, is unaffected by source skew, and produces the same sequences regardless of input partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplyweave.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from supplyweave.llm.blocks import parts_needed
from supplyweave.llm.corpus import select_texts
from supplyweave.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary

_SEQUENCE_SCHEMA = """sequence_id BIGINT, step_id BIGINT, window BIGINT, token_ids BINARY,
    pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"""


@dataclass(frozen=True)
class WindowTiers:
    """The context ``windows`` in ascending order, and the maximum number of tokens per optimizer step."""

    windows: tuple[int, ...] = (256, 512, 1024)
    step_tokens: int = 16_384

    def __post_init__(self) -> None:
        if (
            not self.windows
            or list(self.windows) != sorted(set(self.windows))
            or self.windows[0] < 1
        ):
            raise ValueError("The windows must be positive and ascending.")
        if self.step_tokens < self.windows[-1]:
            raise ValueError(
                "A step must hold at least one sequence of the longest window."
            )

    def window_for(self, n_tokens: int) -> int:
        """Return the shortest window that fits ``n_tokens``, or the longest window if none does."""
        return self.windows[
            min(bisect_left(self.windows, n_tokens), len(self.windows) - 1)
        ]


class _Piece(NamedTuple):
    length: int
    doc: int
    start: int


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: WindowTiers = WindowTiers(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    Columns: ``sequence_id``, ``step_id``, ``window``, unpadded ``token_ids`` and their ``pieces``.

    Every token of every document belongs to exactly one piece. All sequences fill their window, except at most one
    per ``pool_bytes`` of text. Sequences in a step share the same window. Null or empty text encodes to just the end
    token, long text is split across sequences, and empty input returns no rows. Length ties are broken by
    ``doc_id``. For ID edge cases, see ``corpus.deduplicate_documents``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_text_batches(batches):
            encoder = encoder or Encoder(vocabulary)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": binary_column(*encoder.encode(batch["text"])),
                }
            )

    texts = select_texts(docs)
    id_dtype = vocabulary.narrowest_type
    pool_expr = f"pmod(xxhash64(doc_id), {parts_needed(texts, pool_bytes)}) AS pool"
    pooled = texts.mapInArrow(encode_batches, "doc_id BIGINT, ids BINARY").selectExpr(
        "*", pool_expr
    )
    return pooled.groupBy("pool").applyInArrow(
        lambda table: _pack_pool(table, tiers, id_dtype), _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, each with its own ``token_ids``."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    exploded = sequences.selectExpr(
        "inline(pieces)", "sequence_id", "step_id", "window", "token_ids"
    )
    return exploded.selectExpr(
        "* EXCEPT (token_ids)",
        f"substring(token_ids, CAST({token_bytes} * offset + 1 AS INT), CAST({token_bytes} * length AS INT)) AS token_ids",
    )


def _pack_pool(table: pa.Table, tiers: WindowTiers, id_dtype: np.dtype) -> pa.Table:
    table = table.sort_by("doc_id")
    data, byte_offsets = flatten_bytes(table["ids"])
    ids = data.view(id_dtype)
    doc_offsets = byte_offsets // id_dtype.itemsize
    doc_lengths = np.diff(doc_offsets)

    steps = [
        (window, step)
        for window, packed in _fill_windows(doc_lengths.tolist(), tiers).items()
        for step in _balance_steps(packed, tiers.step_tokens // window)
    ]
    sequences = [sequence for _, step in steps for sequence in step]
    step_sizes = [len(step) for _, step in steps]
    lengths, doc_indices, starts = np.array(
        [piece for sequence in sequences for piece in sequence], np.int64
    ).T
    piece_offsets = lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )
    token_offsets = lengths_to_offsets(lengths)
    pieces = {
        "doc_id": table["doc_id"].to_numpy()[doc_indices],
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], np.diff(piece_offsets)),
    }
    packed_ids = ids[concat_ranges(doc_offsets[doc_indices] + starts, lengths)].astype(
        TOKEN_ID_DTYPE
    )
    base_id = table["pool"][0].as_py() << 32
    return pa.table(
        {
            "sequence_id": base_id + np.arange(len(sequences)),
            "step_id": base_id + np.repeat(np.arange(len(steps)), step_sizes),
            "window": np.repeat([window for window, _ in steps], step_sizes),
            "token_ids": binary_column(packed_ids, token_offsets[piece_offsets]),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )


def _fill_windows(
    doc_lengths: Sequence[int], tiers: WindowTiers
) -> dict[int, list[list[_Piece]]]:
    """Bin-pack documents and return the sequences for each window as lists of pieces."""
    sequences = {window: [] for window in tiers.windows}
    pending = {window: [] for window in tiers.windows}
    for doc, length in enumerate(doc_lengths):
        window = tiers.window_for(length)
        remainder = length % window
        sequences[window] += [
            [_Piece(window, doc, start)]
            for start in range(0, length - remainder, window)
        ]
        if remainder:
            insort(pending[window], _Piece(remainder, doc, length - remainder))
    for window in reversed(tiers.windows):
        tier_queues = [
            pending[size] for size in reversed(tiers.windows) if size <= window
        ]
        while pending[window]:
            sequence, capacity = [], window
            while capacity and any(tier_queues):
                sequence.append(_take_best_fit(tier_queues, capacity))
                capacity -= sequence[-1].length
            sequences[tiers.window_for(window - capacity)].append(sequence)
    return sequences


def _take_best_fit(tier_queues: Sequence[list[_Piece]], capacity: int) -> _Piece:
    """Pop the longest piece that fits from the first tier that has one.

    If none fits, split the shortest piece in the last non-empty tier and return its first ``capacity`` tokens.
    """
    for pieces in tier_queues:
        if n_fitting := bisect_right(pieces, capacity, key=lambda piece: piece.length):
            return pieces.pop(n_fitting - 1)
    pieces = next(pieces for pieces in reversed(tier_queues) if pieces)
    length, doc, start = pieces.pop(0)
    pieces.insert(0, _Piece(length - capacity, doc, start + capacity))
    return _Piece(capacity, doc, start)


def _balance_steps(
    sequences: list[list[_Piece]], step_size: int
) -> list[list[list[_Piece]]]:
    """Assign sequences in descending order of attention cost, one per step per round, least-loaded step first."""

    def attention_cost(sequence: list[_Piece]) -> int:
        return sum(piece.length**2 for piece in sequence)

    steps = [[] for _ in range(math.ceil(len(sequences) / step_size))]
    loads = [0] * len(steps)
    pending = sorted(sequences, key=attention_cost)
    while pending:
        for step in sorted(range(len(steps)), key=loads.__getitem__)[: len(pending)]:
            steps[step].append(pending.pop())
            loads[step] += attention_cost(steps[step][-1])
    return steps
