"""Exact substring deduplication across documents, using sharded suffix arrays over a prefix-free parse.

A *window* is any ``min_length`` consecutive bytes of a text, and its *anchor* (minimizer) is the smallest rolling hash
within it. A *segment* is a run of consecutive windows with the same anchor. Equal windows have equal anchors, so
partitioning segments by anchor splits the corpus's suffix array into shards that can be sorted independently.

1. Each block of documents looks up the corpus-wide frequency of its anchors. A segment whose anchor occurs once
   cannot contain a duplicate, so its bytes are never shuffled.
2. The remaining segments are shuffled by anchor. Each shard parses its distinct segments into phrases and sorts their
   suffixes using the suffix arrays of the dictionary and the parse (see ``prefix_free``). Equal windows are adjacent
   in that order, and all except those with the smallest ``doc_id`` are reported back as duplicates.
3. Each block removes the reported spans from its texts.

Hashes are used only for partitioning; the bytes themselves are compared, so the result is exact. To avoid skew,
segments are first deduplicated within each block, and the windows of a hot anchor are partitioned individually.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplyweave.llm.arrays import (
    binary_column,
    mix64,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    find_segment_indices,
)
from supplyweave.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    message_schema,
    pack_messages,
    assign_shards,
    unpack_messages,
)
from supplyweave.llm.corpus import select_texts, select_texts_with_rows
from supplyweave.llm.prefix_free import sort_corpus_suffixes, rolling_hashes

_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
_ANCHOR_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u2")])
_ANCHOR_CLASS_DTYPE = np.dtype([("frequency", "u1")])
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("size", "<u2")])
_SINGLE, _REPEATED, _CROWDED = range(3)
_HASH_BATCH_SIZE = 1 << 15
_SEGMENT_BATCH_SIZE = 1 << 12


def remove_repeated_passages(
    docs_df: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    crowded_from: int = 2_000,
    with_rows: bool = False,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte UTF-8 window that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` inclusive, ``end``
    exclusive) and the ``kept`` bytes. With ``whole_characters``, partially covered characters are preserved so that
    ``kept`` is valid UTF-8. ``block_bytes`` and ``crowded_from`` (the hot-anchor threshold) only affect partitioning,
    never the result. ``with_rows`` adds the ``row`` column from ``corpus.select_texts_with_rows``, which avoids a join
    back to the documents.

    Matches are computed on the original input and do not cross document boundaries; repeats within a single document
    are kept. Nothing is removed from null, empty or short texts, and empty input returns no rows. See
    ``corpus.deduplicate_documents`` for ``doc_id`` edge cases.
    """
    if not 1 <= min_length <= 10_000:
        raise ValueError("min_length must lie between 1 and 10,000.")
    texts_df = select_texts_with_rows(docs_df) if with_rows else select_texts(docs_df)
    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *texts_df.drop("doc_id", "text").schema]
    )
    arrow_schema = to_arrow_schema(schema)

    def deduplicate_block(block: Block, messages: pa.Table) -> pa.Table:
        return _remove_spans(block, messages, whole_characters).cast(arrow_schema)

    blocks = BlockedCorpus(texts_df, block_bytes)
    job = _SubstringDedupJob(min_length, blocks.count, crowded_from)
    anchor_counts = blocks.ask(
        job.count_anchors, message_schema(_ANCHOR_COUNT_DTYPE)
    ).groupBy("receiver")
    classes_df = anchor_counts.applyInArrow(
        lambda table: job.class_anchors(table), message_schema(_ANCHOR_CLASS_DTYPE)
    )
    segments = blocks.receive(
        classes_df, job.send_stretches, message_schema(job.stretch_type)
    ).groupBy("receiver")
    spans_df = segments.applyInArrow(
        lambda table: job.find_repeats(table), message_schema(_SPAN_DTYPE)
    )
    return blocks.receive(spans_df, deduplicate_block, schema)


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The alternating per-block and per-shard stages of substring deduplication."""

    length: int
    shards: int
    crowded_from: int

    @property
    def reach(self) -> int:
        """The number of rolling hashes per window, which is also the maximum number of windows per segment."""
        return self.length // 2 + 2 if self.length > 4 else 1

    @property
    def width(self) -> int:
        """The maximum segment size in bytes."""
        return self.length + self.reach - 1

    @property
    def stretch_type(self) -> np.dtype:
        """The dtype of a shuffled segment. ``settled`` marks a duplicate found within its block; its text is zeroed."""
        return np.dtype(
            [
                ("doc_id", "<i8"),
                *_SPAN_DTYPE.descr,
                ("settled", "?"),
                ("text", "u1", (self.width,)),
            ]
        )

    def count_anchors(self, block: Block) -> pa.Table:
        """Send the block's anchor counts to their shards. Tag collisions only overestimate an anchor's frequency."""
        anchors, counts = np.unique(self._stretches(block)[2], return_counts=True)
        records = np.empty(len(anchors), _ANCHOR_COUNT_DTYPE)
        records["tag"], records["count"] = anchors.astype(np.uint32), np.minimum(
            counts, (1 << 16) - 1
        )
        return pack_messages(block.number, assign_shards(anchors, self.shards), records)

    def class_anchors(self, messages: pa.Table) -> pa.Table:
        """Classify each anchor as unique, repeated or hot by its corpus-wide frequency."""
        records, senders = unpack_messages(messages, _ANCHOR_COUNT_DTYPE)
        anchor_codes, _ = dictionary_encode(
            pa.array(np.ascontiguousarray(records["tag"]))
        )
        totals = np.bincount(anchor_codes, records["count"])[anchor_codes]
        classes = np.select(
            [totals == 1, totals < self.crowded_from], [_SINGLE, _REPEATED], _CROWDED
        )
        return pack_messages(
            messages["receiver"][0].as_py(),
            senders,
            classes.astype(np.uint8).view(_ANCHOR_CLASS_DTYPE),
        )

    def send_stretches(self, block: Block, messages: pa.Table) -> pa.Table:
        """Route segments that may contain duplicates to shards so that equal windows are co-located."""
        starts, sizes, anchors = self._stretches(block)
        classes = unpack_messages(messages, _ANCHOR_CLASS_DTYPE)[0]["frequency"][
            np.unique(anchors, return_inverse=True)[1]
        ]
        starts, sizes, anchors, classes = (
            values[classes != _SINGLE] for values in (starts, sizes, anchors, classes)
        )
        segments = self._records(block, starts, sizes)

        needs_split = (classes == _CROWDED) & ~segments["settled"]
        window_starts = concat_ranges(
            starts[needs_split], sizes[needs_split] - self.length + 1
        )
        windows = self._records(
            block, window_starts, np.full(len(window_starts), self.length)
        )
        window_hashes = np.zeros(len(windows), np.uint64)
        for column in windows["text"].T[: self.length]:
            window_hashes = mix64(window_hashes + column)

        segments = segments[~needs_split]
        records = np.concatenate([segments, windows])
        del segments, windows
        shards = assign_shards(
            np.concatenate([anchors[~needs_split], window_hashes]), self.shards
        )
        return pack_messages(
            block.number, np.where(records["settled"], block.number, shards), records
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Report the span of each segment that is covered by windows from earlier documents."""
        records, senders = unpack_messages(messages, self.stretch_type)
        codes, distinct_idx, min_doc_ids = self._distinct(records)
        is_repeat = self._repeated_windows(records, distinct_idx, min_doc_ids)[codes]
        is_repeat |= ((min_doc_ids[codes] < records["doc_id"]) | records["settled"])[
            :, None
        ]
        is_repeat &= np.arange(self.reach) + self.length <= records["size"][:, None]

        # All windows in a segment overlap, so the repeated ones form one contiguous span.
        has_repeat = is_repeat.any(axis=1)
        first = is_repeat[has_repeat].argmax(axis=1)
        last = self.reach - 1 - is_repeat[has_repeat, ::-1].argmax(axis=1)
        spans = np.empty(len(first), _SPAN_DTYPE)
        spans["start"], spans["size"] = (
            records["start"][has_repeat] + first,
            last - first + self.length,
        )
        return pack_messages(
            messages["receiver"][0].as_py(), senders[has_repeat], spans
        )

    def _repeated_windows(
        self, records: np.ndarray, distinct_idx: np.ndarray, min_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Flag the windows of each distinct segment that occur in a document earlier than the segment's first.

        Only segments with the same anchor can share a window, so they are sorted a few anchors at a time to bound
        memory usage. A segment with a unique anchor needs no sorting.
        """
        anchors = np.empty(len(distinct_idx), np.uint64)
        for batch in _batch_slices(len(distinct_idx)):
            first_windows = records["text"][distinct_idx[batch], : self.length].ravel()
            changes, min_hashes = self._anchor_changes(first_windows)
            anchors[batch] = min_hashes[
                find_segment_indices(
                    changes, np.arange(0, len(first_windows), self.length)
                )
            ]
        unresolved = np.flatnonzero(~records["settled"][distinct_idx])
        by_anchor = unresolved[np.argsort(anchors[unresolved])]
        _, counts = np.unique(anchors[by_anchor], return_counts=True)
        candidates = by_anchor[np.repeat(counts > 1, counts)]
        group_starts = lengths_to_offsets(counts[counts > 1])[:-1]
        batch_starts = group_starts[
            np.unique(group_starts // _SEGMENT_BATCH_SIZE, return_index=True)[1]
        ]

        is_repeat = np.zeros((len(distinct_idx), self.reach), bool)
        for batch_idx in np.split(candidates, batch_starts)[1:]:
            earliest_ids = self._earliest_documents(
                records.take(distinct_idx[batch_idx]), min_doc_ids[batch_idx]
            )
            is_repeat[batch_idx] = earliest_ids < min_doc_ids[batch_idx, None]
        return is_repeat

    def _earliest_documents(
        self, segments: np.ndarray, min_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the smallest ``doc_id`` containing each window, across the given distinct segments."""
        sizes = segments["size"]
        data = segments["text"][np.arange(self.width) < sizes[:, None]]
        offsets = lengths_to_offsets(sizes)
        suffixes = sort_corpus_suffixes(data, offsets, shortest=self.length)
        windows = sliding_window_view(data, self.length)[suffixes]
        is_new = np.concatenate([[True], (windows[1:] != windows[:-1]).any(axis=1)])
        rows = np.repeat(np.arange(len(segments)), sizes)[suffixes]
        earliest_ids = np.repeat(min_doc_ids[:, None], self.reach, axis=1)
        cols = suffixes - offsets[rows]
        earliest_ids[rows, cols] = np.minimum.reduceat(
            min_doc_ids[rows], np.flatnonzero(is_new)
        )[np.cumsum(is_new) - 1]
        return earliest_ids

    def _stretches(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, byte size and anchor of each segment. Every window belongs to exactly one segment."""
        changes, min_hashes = self._anchor_changes(block.data)
        past_last_window = np.maximum(
            block.offsets[1:] - self.length + 1, block.offsets[:-1]
        )
        bounds = np.sort(np.concatenate([changes, block.offsets, past_last_window]))
        starts = bounds[:-1][np.diff(bounds) > 0]
        counts = np.diff(bounds)[np.diff(bounds) > 0]
        in_bounds = (
            starts < past_last_window[find_segment_indices(block.offsets, starts)]
        )
        starts = starts[in_bounds]
        counts = counts[in_bounds]

        # Periodic text can keep the same anchor indefinitely, so cap each segment at ``reach`` windows.
        n_splits = -(-counts // self.reach)
        offsets = concat_ranges(0, n_splits) * self.reach
        starts = np.repeat(starts, n_splits) + offsets
        counts = np.minimum(np.repeat(counts, n_splits) - offsets, self.reach)
        return (
            starts,
            counts + self.length - 1,
            mix64(min_hashes[find_segment_indices(changes, starts)]),
        )

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and anchors of windows whose anchor differs from the previous window's."""
        positions = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        prev_anchor = None
        for start in range(0, len(data) - self.length + 1, _HASH_BATCH_SIZE):
            batch = data[start : start + _HASH_BATCH_SIZE + self.length - 1]
            min_hashes = rolling_hashes(batch, self.length - self.reach + 1)
            n_covered = 1
            while step := min(n_covered, self.reach - n_covered):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                n_covered = n_covered + step
            changes = np.flatnonzero(
                np.concatenate(
                    [[min_hashes[0] != prev_anchor], min_hashes[1:] != min_hashes[:-1]]
                )
            )
            positions.append(start + changes)
            anchors.append(min_hashes[changes])
            prev_anchor = min_hashes[-1]
        return np.concatenate(positions), np.concatenate(anchors)

    def _records(
        self, block: Block, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Build segment records, marking duplicates of an earlier document's segment in the block as ``settled``."""
        records = np.zeros(len(starts), self.stretch_type)
        records["doc_id"] = block.doc_ids[find_segment_indices(block.offsets, starts)]
        records["start"], records["size"] = starts, sizes
        texts = sliding_window_view(np.pad(block.data, (0, self.width)), self.width)
        for batch in _batch_slices(len(starts)):
            records["text"][batch] = texts[starts[batch]] * (
                np.arange(self.width) < sizes[batch, None]
            )
        codes, _, min_doc_ids = self._distinct(records)
        records["settled"] = min_doc_ids[codes] < records["doc_id"]
        records["text"][records["settled"]] = 0
        return records

    def _distinct(
        self, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Dictionary-encode segments by content.

        Returns each segment's code and, for each code, a representative record index and the smallest ``doc_id``.
        """
        record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
        content = np.ascontiguousarray(
            record_bytes[:, records.dtype.fields["size"][1] :]
        )
        codes, dictionary = dictionary_encode(
            binary_column(
                content.ravel(), np.arange(len(records) + 1) * content.shape[1]
            )
        )
        distinct_idx = np.empty(len(dictionary), np.int64)
        min_doc_ids = np.full(len(dictionary), np.iinfo(np.int64).max)
        distinct_idx[codes] = np.arange(len(records))
        np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(records["doc_id"]))
        # Arrow's pool would otherwise retain the dictionary's memory, which NumPy cannot reuse.
        del dictionary
        pa.default_memory_pool().release_unused()
        return codes, distinct_idx, min_doc_ids


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _SEGMENT_BATCH_SIZE)
        for start in range(0, count, _SEGMENT_BATCH_SIZE)
    ]


def _remove_spans(block: Block, messages: pa.Table, whole_characters: bool) -> pa.Table:
    """Merge overlapping or adjacent duplicate spans within each document and remove them from its text."""
    spans = unpack_messages(messages, _SPAN_DTYPE)[0]
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.int64)
    ends, doc_idx = np.maximum.accumulate(starts + spans["size"]), find_segment_indices(
        block.offsets, starts
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts, ends, doc_idx = (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        doc_idx[is_new_span],
    )
    if whole_characters:
        is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )
        starts, ends, doc_idx = (
            values[starts < ends] for values in (starts, ends, doc_idx)
        )

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
    relative_spans = pa.record_batch(
        {"start": starts - block.offsets[doc_idx], "end": ends - block.offsets[doc_idx]}
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(
                span_offsets, relative_spans.to_struct_array()
            ),
            "kept": binary_column(
                block.data[keep_mask],
                block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
            **dict(zip(block.rest.column_names, block.rest.columns)),
        }
    )
