"""Task-local ragged array utilities: a flat values array plus offsets, with one segment per row."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so process batches in small slices.
SLICE_BYTES = 1 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def distinct_in_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, and the new offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return sorted_values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign zero-based codes to matrix rows. Rows share a code if and only if they are equal."""
    contiguous = np.ascontiguousarray(matrix)
    row_type = pa.binary(contiguous.shape[1] * contiguous.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(contiguous), [None, pa.py_buffer(contiguous.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into one or more slices of about ``n_bytes`` each, without splitting any text.

    Workers are reused across tasks, so memory freed by earlier batches is released to the OS first.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // n_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_in_slices(
    func: Callable[[pa.Array], dict], texts: pa.Array
) -> pa.StructArray:
    """Apply ``func`` to each slice of a batch and combine its output columns in a struct array."""
    batches = (
        pa.record_batch(func(texts[row_slice])) for row_slice in iter_slices(texts)
    )
    return pa.concat_arrays([batch.to_struct_array() for batch in batches])
