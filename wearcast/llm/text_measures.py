"""Text statistics used by the quality rules. Each measure returns one count per text."""

from collections.abc import Callable

import numpy as np
import pyarrow.compute as pc

from wearcast.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    factorize_rows,
    run_sums,
)
from wearcast.llm.words import Words, byte_class

REPEAT_WINDOW = 3

_SYMBOL = byte_class(lambda byte: byte in b"#*$%&|<>")
_LETTER = byte_class(lambda byte: byte.isalpha() or not byte.isascii())
_UPPER, _LOWER = 1, 2
_CASE = (
    _UPPER * byte_class(bytes.isupper) + _LOWER * byte_class(bytes.islower)
).astype(np.uint8)


def n_words(words: Words) -> np.ndarray:
    return words.counts


def word_chars(words: Words) -> np.ndarray:
    """Count the Unicode code points in words."""
    return words.count_bytes(words.in_word & (words.data & 0xC0 != 0x80))


def n_symbols(words: Words) -> np.ndarray:
    """Count occurrences of the characters ``#*$%&|<>``."""
    return words.count_bytes(_SYMBOL[words.data])


def n_letterless_words(words: Words) -> np.ndarray:
    """Count words that contain only ASCII digits, punctuation and symbols."""
    return run_sums(~words.flags(_LETTER), words.offsets)


def n_capital_words(words: Words) -> np.ndarray:
    """Count all-caps words: those with at least one letter in A-Z and none in a-z."""
    return run_sums(words.flags(_CASE) == _UPPER, words.offsets)


def n_top_word(words: Words) -> np.ndarray:
    """Count occurrences of the most frequent word."""
    text_indices = words.text_of_word()
    codes = factorize_rows(
        np.column_stack([text_indices.astype(np.int32), words.coded()[0]])
    )
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_indices, np.bincount(codes)[codes])
    return max_counts


def n_repeat_words(words: Words) -> np.ndarray:
    """Count words covered by a repeated word trigram, including its first occurrence."""
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    codes = words.coded()[0]
    columns = [codes[window_starts + offset] for offset in range(REPEAT_WINDOW)]
    ngram_codes = factorize_rows(
        np.column_stack([parent_indices(n_windows).astype(np.int32), *columns])
    )
    repeated_starts = window_starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return run_sums(covered, words.offsets)


def n_lines(words: Words) -> np.ndarray:
    """Count non-blank lines."""
    _, has_word, counts = _split_lines(words)
    return run_sums(has_word, counts_to_offsets(counts))


def n_dup_lines(words: Words) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines, has_word, counts = _split_lines(words)
    codes = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort((parent_indices(counts) * len(lines) + codes)[has_word])
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(duplicate_keys // max(len(lines), 1), minlength=len(counts))


def _split_lines(words: Words) -> tuple:
    lines_by_text = pc.split_pattern(words.texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return lines, has_word, pc.list_value_length(lines_by_text).to_numpy()


Measure = Callable[[Words], np.ndarray]
