"""Executor-side helpers for converting between Arrow columns and flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_numbers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a numeric array column without nulls."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def array_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an array column from flat ``values`` and row ``offsets``, reinterpreting uint64 as int64."""
    return pa.ListArray.from_arrays(
        offsets, values.view(np.int64) if values.dtype == np.uint64 else values
    )


def dictionary_encode(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode a column, returning the per-row indices and the distinct values."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, with segments delimited by ``offsets``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def binary_search(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the first index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with an invertible bit-mixing function."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def unmix64(values: np.ndarray) -> np.ndarray:
    """Invert ``mix64`` to recover the original values."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(
        pow(0xD6E8FEB86659FD93, -1, 1 << 64)
    )
    return (values ^ values >> np.uint64(32)) * np.uint64(
        pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    )


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the start row and row count of each slice of about ``SLICE_BYTES`` of text. Texts are never split."""
    _, offsets = flatten_bytes(texts)
    _, starts, counts = np.unique(
        offsets[:-1] // SLICE_BYTES, return_index=True, return_counts=True
    )
    return zip(starts.tolist(), counts.tolist())


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size so that several working arrays with one element per byte fit in memory."""
    for batch in batches:
        for start, count in slice_bounds(batch["text"]):
            yield batch.slice(start, count)
