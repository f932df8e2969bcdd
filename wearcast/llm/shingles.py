"""Task-local word shingle sets: hashed for filtering, or integer-encoded for exact comparison.

A text's set contains its distinct ``width``-word n-grams after ASCII lowercasing. A text with fewer
than ``width`` words forms a single shingle, and a text with no words has an empty set.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearcast.llm.arrays import (
    distinct_in_runs,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    factorize_rows,
)
from wearcast.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Intersections are counted with matrix products of this size, for which float32 is exact.
_CELLS_PER_PRODUCT = 1 << 22


def build_hashed_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes, with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    padded, window_starts, offsets = _build_windows(words, words.hashes(), width)
    hashes = padded.copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes[:-shift] += padded[shift:]
    return distinct_in_runs(mix64(hashes[window_starts]), offsets)


def build_exact_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingles as collision-free integer codes, with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    padded, window_starts, offsets = _build_windows(words, words.coded()[0] + 1, width)
    return distinct_in_runs(
        factorize_rows(padded[window_starts[:, None] + np.arange(width)]), offsets
    )


def compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, n_left: int
) -> np.ndarray:
    """Return pairwise intersection sizes between the first ``n_left`` exact sets and the rest."""
    split_offset = offsets[n_left]
    n_sets = len(offsets) - 1
    on_side = np.zeros((2, len(shingles)), bool)
    on_side[0, shingles[:split_offset]] = on_side[1, shingles[split_offset:]] = True
    on_both = on_side[0] & on_side[1]
    is_shared = on_both[shingles]
    row = parent_indices(np.diff(offsets))[is_shared]
    column = np.cumsum(on_both)[shingles[is_shared]] - 1

    sizes = np.zeros((n_left, n_sets - n_left), np.int64)
    n_columns = np.count_nonzero(on_both)
    chunk_size = max(1, _CELLS_PER_PRODUCT // n_sets)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (column >= start) & (column < start + chunk_size)
        membership = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        membership[row[in_chunk], column[in_chunk] - start] = 1
        sizes += (membership[:n_left] @ membership[n_left:].T).astype(np.int64)
    return sizes


def _build_windows(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return word values (zero-padded for short texts), window starts and per-text offsets."""
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(values, np.repeat(words.offsets[1:], pad_lengths), 0)
    counts = words.counts + pad_lengths
    n_windows = np.maximum(counts - width + 1, 0)
    return (
        padded,
        concat_ranges(counts_to_offsets(counts)[:-1], n_windows),
        counts_to_offsets(n_windows),
    )
