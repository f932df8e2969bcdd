"""Cross-parsing: greedily split texts into the longest phrases found in a reference sample."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearcast.llm.arrays import get_bytes_and_offsets, counts_to_offsets, run_sums
from wearcast.llm.words import byte_class

# Texts are split into lanes of this many bytes for vectorized parsing. Each lane starts a new phrase.
LANE_BYTES = 128

SPACE = ord(" ")
_PADDING = 0
_IS_LETTER = byte_class(lambda byte: byte.isalpha() or not byte.isascii())
_LETTER_OR_SPACE = np.where(_IS_LETTER, np.arange(256), SPACE).astype(np.uint8)


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, prepend a space and collapse runs of ASCII non-letters to one space.

    Returns the UTF-8 bytes and offsets of the normalized texts.
    """
    data, offsets = get_bytes_and_offsets(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    data = _LETTER_OR_SPACE[data]
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], counts_to_offsets(run_sums(keep_mask, offsets))


def to_lanes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded columns of ``LANE_BYTES`` bytes, and each text's column offsets."""
    lengths = np.diff(offsets)
    lane_offsets = counts_to_offsets(-(-lengths // LANE_BYTES))
    lane_lengths = np.full(lane_offsets[-1], LANE_BYTES)
    lane_lengths[lane_offsets[1:][lengths > 0] - 1] = (
        lengths[lengths > 0] - 1
    ) % LANE_BYTES + 1
    lanes = np.full((len(lane_lengths), LANE_BYTES), _PADDING, np.uint8)
    lanes[np.arange(LANE_BYTES) < lane_lengths[:, None]] = data
    return np.ascontiguousarray(lanes.T), lane_offsets


class SuffixAutomaton:
    """Automaton that accepts exactly the substrings of a sample, stored as a dense transition table.

    A missing transition falls back to the start state's transition, with the lowest bit set to flag
    the restart. A byte absent from the sample leads to the dead state and counts as its own phrase.
    Each greedy parsing step is therefore one lookup, which NumPy vectorizes over thousands of lanes.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample) - {_PADDING})
        self._symbols = np.full(256, len(alphabet) + 1, np.int32)
        self._symbols[[_PADDING, *alphabet]] = np.arange(len(alphabet) + 1)

        transitions = _build_transitions(sample)
        dead_state = len(transitions)
        width = len(alphabet) + 2
        table = np.full((dead_state + 1, width), -1, np.int32)
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        state, byte, target = np.array(edges, np.int32).reshape(-1, 3).T
        table[state, self._symbols[byte]] = 2 * width * target
        self._dead_end = width * dead_state
        restart = np.where(table[0] < 0, 2 * self._dead_end, table[0]) + 1
        table = np.where(table < 0, restart, table)
        table[:, self._symbols[_PADDING]] = 2 * self._dead_end
        self._table = table.ravel()

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each lane."""
        states = np.full(lanes.shape[1], self._dead_end, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for current_bytes in lanes:
            transitions = self._table.take(states + self._symbols.take(current_bytes))
            phrase_counts += transitions & 1
            states = transitions >> 1
        return phrase_counts


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[last] = clone
    return transitions
