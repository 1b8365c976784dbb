"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with one SplitMix64 step. The mapping is bijective."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position in that list, given the list sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, giving 0 if it is empty. Hashes wrap on overflow; booleans count as 0 or 1."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric list into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column with no nulls into flat values and row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
