"""Task-local ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list of non-negative 32-bit integers."""
    sorted_keys = np.sort(parent_indices(offsets) << 32 | values)
    is_first = np.diff(sorted_keys, prepend=-1) > 0
    return sorted_keys[is_first].astype(np.int32), lengths_to_offsets(is_first)[offsets]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of similar weight, each exceeding ``limit`` by at most one item."""
    cum_weights = lengths_to_offsets(weights)
    targets = np.linspace(0, cum_weights[-1], -(-cum_weights[-1] // limit) + 1)[1:-1]
    boundaries = np.unique([0, *np.searchsorted(cum_weights, targets), len(weights)])
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column that contains no nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column of raw bytes, so Spark transfers each list as one value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column built by ``to_binary_array`` into its values and offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 (7 bits per byte), returning the bytes and offsets."""
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    offsets = lengths_to_offsets(widths)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return encoded, offsets


def from_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode the integers encoded by ``to_varints``."""
    ends = np.flatnonzero(encoded < 128)
    widths = np.diff(ends, prepend=-1)
    values = encoded[ends].astype(np.int64)
    for bytes_read in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > bytes_read)
        values[pending] = (
            values[pending] << 7 | encoded[ends[pending] - bytes_read] & 127
        )
    return values
