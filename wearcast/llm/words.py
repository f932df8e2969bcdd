"""Split a batch of texts on ASCII whitespace and represent the words as flat arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wearcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(predicate: Callable[[bytes], bool]) -> np.ndarray:
    """Build a boolean lookup table by evaluating ``predicate`` on all 256 byte values."""
    return np.array([predicate(bytes([value])) for value in range(256)])


class Words:
    """Byte-level word boundaries for a batch of texts.

    Attributes:
        data, text_offsets: concatenated UTF-8 bytes of all texts, and each text's byte offset.
        in_word: boolean mask of the bytes that belong to a word.
        starts, ends: start and exclusive end byte offset of each word.
        offsets, counts: each text's offset into the flat word arrays, and its word count.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.data, self.text_offsets = get_bytes_and_offsets(texts)
        self.in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return parent_indices(self.counts)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return run_sums(mask, self.text_offsets)

    def flags(self, lookup_table: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of the table entries for each word's bytes; whitespace must map to 0."""
        return np.bitwise_or.reduceat(lookup_table[self.data], self.starts)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        words = to_binary_array(
            self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        lengths = self.ends - self.starts
        hashes = self.stem_hashes(8) + np.maximum(lengths - 8, 0).astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        chunk_idx = concat_ranges(1, n_tail_chunks)
        chunk_hashes = self._chunks(
            self.starts[word_idx] + 8 * chunk_idx, lengths[word_idx] - 8 * chunk_idx
        )
        tail_hashes = mix64(chunk_hashes + chunk_idx.astype(np.uint64))
        hashes[long_word_idx] += run_sums(
            tail_hashes, counts_to_offsets(n_tail_chunks), np.uint64
        )
        return hashes

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash each word as if truncated to ``n_bytes`` bytes; ``n_bytes`` must be at most 8."""
        lengths = np.minimum(self.ends - self.starts, n_bytes)
        return self._chunks(self.starts, lengths) + lengths.astype(np.uint64)

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash up to the first eight bytes of each span."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return mix64(uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
