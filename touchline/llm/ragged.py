"""Ragged arrays: variable-length lists stored as a flat array of values plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Token ids are stored in binary columns as little-endian uint32.
TOKEN_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    flat = np.repeat(starts - offsets[:-1], lengths)
    flat += np.arange(offsets[-1])
    return flat


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that differ from the previous row in any column, including row 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    lists = combine_chunks(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column from the bytes of each list, without copying them."""
    if values.nbytes >= 2**31:
        raise OverflowError("a batch cannot hold 2 GB")
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32) * np.int32(values.itemsize))
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, which must not contain nulls."""
    column = combine_chunks(column)
    _, offsets_buffer, data_buffer = column.buffers()
    offset_dtype = (
        np.int64 if column.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer or bytes(8), offset_dtype)[column.offset :][
        : len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, ((offsets - offsets[0]) // values.itemsize).astype(np.int64)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a possibly chunked column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
