"""Task-local partition filter for set similarity joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band partitions the hash space into its own number of
segments. Two similar sets are compared in the smaller set's band, so each set has a *slot* in its
own band and, if it is small enough, another in the band below.

If two sets differ in at most H elements, and the segments are assigned allowances of 0, 1 or 2 that
sum to H + 1, then by the pigeonhole principle some segment has fewer differences than its
allowance. In that segment, either the subsets are equal, or the allowance is 2 and deleting one
element from one subset gives the other.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from wearcast.llm.arrays import (
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_sums,
)

# Wider bands mean fewer sets need a second slot, but subsets are smaller and so less selective.
_BAND_RATIO = Fraction(7, 5)
# Use slightly more than H + 1 segments so that a set can skip its empty and boilerplate segments.
_SEGMENTS_PER_ALLOWANCE = Fraction(11, 10)
_MAX_SET_SIZE = 1 << 31


class BandSlots(NamedTuple):
    """Per-slot arrays: set index, lower-band flag, band index and total allowance (H + 1)."""

    owner: np.ndarray
    below: np.ndarray
    band: np.ndarray
    allowance: np.ndarray


class Signatures(NamedTuple):
    """Subset hashes, each with its slot index (``seat``) and segment index."""

    seat: np.ndarray
    segment: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class Bands:
    """The minimum set size and segment count of each band, for a given Jaccard threshold."""

    threshold: Fraction
    starts: np.ndarray
    n_segments: np.ndarray

    @classmethod
    def for_threshold(cls, threshold: Fraction) -> "Bands":
        starts, n_segments = [1], []
        while starts[-1] < _MAX_SET_SIZE:
            max_size = math.floor(starts[-1] * max(_BAND_RATIO, 1 / threshold))
            allowance = math.floor(max_size * (1 - threshold) / threshold) + 1
            n_segments.append(math.ceil(allowance * _SEGMENTS_PER_ALLOWANCE) + 1)
            starts.append(max_size + 1)
        return cls(threshold, np.array(starts), np.array(n_segments))

    def seats(self, sizes: np.ndarray) -> BandSlots:
        """Return the slots for sets of the given sizes, ordered by set. Empty sets have none."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band = np.searchsorted(self.starts, sizes, side="right") - 1
        max_match_size = np.column_stack(
            [sizes * denominator // numerator, self.starts[band] - 1]
        )
        has_slot = (sizes[:, None] > 0) & (
            max_match_size * denominator >= sizes[:, None] * numerator
        )
        set_idx, in_lower_band = np.nonzero(has_slot)
        combined_size = sizes[set_idx] + max_match_size[set_idx, in_lower_band]
        max_differences = (
            combined_size * (denominator - numerator) // (denominator + numerator)
        )
        return BandSlots(
            set_idx, in_lower_band, band[set_idx] - in_lower_band, max_differences + 1
        )

    def subsets(
        self, hashes: np.ndarray, offsets: np.ndarray, slots: BandSlots
    ) -> Signatures:
        """Return the subset signature for every segment of every slot, including empty subsets."""
        return self._partition(hashes, offsets, slots)[0]

    def with_deletions(
        self, hashes: np.ndarray, offsets: np.ndarray, slots: BandSlots
    ) -> tuple[Signatures, Signatures]:
        """Return the signatures of the subsets and of all their single-element deletions."""
        subsets, elements, subset_idx = self._partition(hashes, offsets, slots)
        slot, segment, signature = (column[subset_idx] for column in subsets)
        return subsets, Signatures(slot, segment, signature - elements)

    def _partition(
        self, hashes: np.ndarray, offsets: np.ndarray, slots: BandSlots
    ) -> tuple:
        sizes = np.diff(offsets)[slots.owner]
        n_segments = self.n_segments[slots.band]
        elements = hashes[concat_ranges(offsets[slots.owner], sizes)]
        # Segments are hash ranges, so a set's sorted elements are already grouped by segment.
        leading_bits = (elements >> np.uint64(40)).view(np.int64)
        slot_offsets = counts_to_offsets(n_segments)
        subset_idx = np.repeat(slot_offsets[:-1], sizes)
        subset_idx += leading_bits * np.repeat(n_segments, sizes) >> 24
        subset_offsets = counts_to_offsets(
            np.bincount(subset_idx, minlength=slot_offsets[-1])
        )
        slot = parent_indices(n_segments)
        segment = concat_ranges(0, n_segments)
        signature = mix64(slots.band[slot] << 40 | segment)
        signature += run_sums(elements, subset_offsets, np.uint64)
        return Signatures(slot, segment, signature), elements, subset_idx
