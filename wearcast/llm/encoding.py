"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import os
import re
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from operator import attrgetter
from pathlib import Path
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wearcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    concat_ranges,
)
from wearcast.llm.frames import WorkerSingleton
from wearcast.llm.words import Words

# Larger slices contain more duplicate words, which reduces cache lookups.
ENCODE_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 48 << 20

_STRINGS_PER_CALL = 2048

# Tokenizer steps that encode a word independently of adjacent words and whitespace.
_CHARACTER_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_REGEX_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _REGEX_PRE_TOKENIZER,
)

# Most words are "plain": letters plus optional trailing punctuation, which the regex pre-tokenizer
# simply splits in two. These Latin, Greek, Cyrillic and Han letters never combine, and each
# lowercases to a single letter in the same set.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ一-龥]"
_PUNCTUATION = r"[!-/:-@\[-`{-~]"
_PLAIN_WORD = f"^{_LETTER}*{_PUNCTUATION}*$"
_PLAIN_NORMALIZERS = ({"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE)

# Byte-level models map bytes that are unprintable in Latin-1 to code points starting at 256.
_UNPRINTABLE = (*range(33), *range(127, 161), 173)
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[list(_UNPRINTABLE)] = 256 + np.arange(len(_UNPRINTABLE))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Read the tokenizer file on the driver; executors receive its content by broadcast."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def bits(self) -> int:
        """Return the minimum bit width that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return max(1, max_id.bit_length())

    def encoder(self, spark: SparkSession) -> WorkerSingleton:
        return WorkerSingleton(spark, Encoder, self.definition, self.end_id)


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    If the tokenizer is guaranteed to encode words independently, each word is tokenized once and
    stored in a size-bounded cache. Otherwise, the full texts are passed to the tokenizer.
    """

    def __init__(
        self, definition: str, end_id: int, max_memo_bytes: int = MAX_CACHE_BYTES
    ):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        config = json.loads(definition)
        self._memo = (
            _WordCache(max_memo_bytes) if _encodes_words_independently(config) else None
        )
        self._knows_plain_words = _encodes_words_independently(
            config
        ) and _only_lowercases_and_splits(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending the end id to each text."""
        if self._memo is None:
            ids, counts = self._tokenize(texts)
            offsets = counts_to_offsets(counts)
        else:
            words = Words(texts)
            codes, distinct_words = words.coded()
            ids, counts = _gather(*self._word_ids(distinct_words), codes)
            offsets = counts_to_offsets(counts)[words.offsets]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _word_ids(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets for distinct words.

        Plain words are split into lowercased letters and punctuation before lookup, so case and
        punctuation variants of a word share one cache entry.
        """
        words = distinct_words.cast(pa.large_string())
        if not self._knows_plain_words:
            ids, counts = self._memo.ids(np.arange(len(words)), words, self._tokenize)
            return ids, counts_to_offsets(counts)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        letters = pc.if_else(is_plain, pc.ascii_rtrim(words, punctuation), words)
        data, offsets = get_bytes_and_offsets(words)
        n_punct = np.diff(offsets) - pc.binary_length(letters).to_numpy()
        suffixes = to_binary_array(
            data[concat_ranges(offsets[1:] - n_punct, n_punct)],
            counts_to_offsets(n_punct),
        )
        lowercased = pc.if_else(is_plain, pc.utf8_lower(letters), words)
        pieces = pa.concat_arrays(
            [lowercased, suffixes.cast(pa.large_string())]
        ).dictionary_encode()
        interleaved_codes = pieces.indices.to_numpy().reshape(2, len(words)).T.ravel()
        ids, counts = self._memo.ids(
            interleaved_codes, pieces.dictionary, self._tokenize_pieces
        )
        return ids, counts_to_offsets(counts)[::2].copy()

    def _tokenize_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pieces, bypassing the much slower normalizer and pre-tokenizer for plain ones."""
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        data, offsets = get_bytes_and_offsets(pieces.filter(is_plain))
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        strings = (
            byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
        )
        fallback_ids, fallback_counts = self._tokenize(pieces.filter(~is_plain))
        ids = [fallback_ids]
        counts = fallback_counts.tolist()
        for token_lists in batched(
            map(self._model.tokenize, strings), _STRINGS_PER_CALL
        ):
            ids.append(
                np.fromiter(
                    map(attrgetter("id"), chain.from_iterable(token_lists)), np.uint32
                )
            )
            counts += map(len, token_lists)
        positions = (
            np.where(
                is_plain,
                len(fallback_counts) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return _gather(
            np.concatenate(ids),
            counts_to_offsets(np.array(counts, np.int32)),
            positions,
        )

    def _tokenize(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings.slice(start, _STRINGS_PER_CALL)
                .cast(pa.large_string())
                .to_pylist()
            )
            id_lists = list(map(self._ids_of, batch))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.array(counts, np.int32)

    def _ids_of(self, string: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[
            0
        ].ids


class _WordCache:
    """Caches token ids by word, evicting the least frequently used half when full.

    Lookups use binary search on the word's hash, followed by a full string comparison.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int32)
        self._uses = np.zeros(0, np.int32)
        self._hashes = np.zeros(0, np.uint64)
        self._hashed_entries = np.zeros(0, np.int32)

    def ids(
        self, codes: np.ndarray, distinct_words: pa.Array, tokenize
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word token counts for ``distinct_words[codes]``."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_rare_words()
        entries = self._entries(distinct_words, tokenize)
        return _gather(self._ids, self._offsets, entries[codes])

    def _entries(self, distinct_words: pa.Array, tokenize) -> np.ndarray:
        hashes = _hashes(distinct_words)
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[sort_order])
        entries = np.full(len(distinct_words), -1)
        if len(self._hashes):
            entries[sort_order] = self._hashed_entries.take(positions, mode="clip")
            is_hit = pc.equal(self._words.take(entries), distinct_words).to_numpy(
                zero_copy_only=False
            )
            self._uses[entries[is_hit]] += 1
            entries[~is_hit] = -1

        is_miss = entries[sort_order] < 0
        miss_indices = sort_order[is_miss]
        positions = positions[is_miss]
        entries[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = distinct_words.take(miss_indices)
        ids, counts = tokenize(new_words)
        end_offsets = len(self._ids) + np.cumsum(counts, dtype=np.int32)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = np.concatenate([self._ids, ids])
        self._offsets = np.concatenate([self._offsets, end_offsets])
        self._uses = np.concatenate([self._uses, np.ones_like(end_offsets)])
        self._hashes = np.insert(self._hashes, positions, hashes[miss_indices])
        self._hashed_entries = np.insert(
            self._hashed_entries, positions, entries[miss_indices]
        )
        return entries

    def _forget_rare_words(self) -> None:
        keep_mask = np.zeros(len(self._uses), bool)
        keep_mask[np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]] = True
        keep_indices = np.flatnonzero(keep_mask)
        hash_keep_mask = keep_mask[self._hashed_entries]
        self._ids, counts = _gather(self._ids, self._offsets, keep_indices)
        self._offsets = counts_to_offsets(counts).astype(np.int32)
        self._words, self._uses = (
            self._words.take(keep_indices),
            self._uses[keep_indices],
        )
        self._hashes = self._hashes[hash_keep_mask]
        self._hashed_entries = (
            np.cumsum(keep_mask, dtype=np.int32)[self._hashed_entries[hash_keep_mask]]
            - 1
        )


def _gather(
    ids: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated id segments at the ``chosen`` indices, and their lengths."""
    starts = offsets[chosen]
    counts = offsets[1:][chosen] - starts
    return ids[concat_ranges(starts, counts)], counts


def _hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string, which must be a single word or empty."""
    words = Words(strings)
    hashes = np.zeros(len(strings), np.uint64)
    hashes[words.counts > 0] = words.hashes()
    return hashes


def _encodes_words_independently(config: dict) -> bool:
    normalizers = _unwrap_sequence(config.get("normalizer"), "normalizers")
    pre_tokenizers = _unwrap_sequence(config.get("pre_tokenizer"), "pretokenizers")
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        all(
            step["type"] in _CHARACTER_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and bool(pre_tokenizers)
        and pre_tokenizers[0] in _SPACE_DROPPING_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(content.split() == [content] for content in added_tokens)
        and not config["model"].get("dropout")
    )


def _only_lowercases_and_splits(config: dict) -> bool:
    """Check that a word-independent tokenizer only lowercases and splits plain words before BPE."""
    first_step, *byte_level_steps = _unwrap_sequence(
        config["pre_tokenizer"], "pretokenizers"
    )
    normalizers = _unwrap_sequence(config.get("normalizer"), "normalizers")
    added_tokens = (
        normalize("NFC", token["content"]) for token in config["added_tokens"]
    )
    return (
        {"type": "Lowercase"} in normalizers
        and all(step in _PLAIN_NORMALIZERS for step in normalizers)
        and first_step == _REGEX_PRE_TOKENIZER
        and [step["add_prefix_space"] for step in byte_level_steps] == [False]
        and not any(re.match(_PLAIN_WORD, content.lower()) for content in added_tokens)
        and config["model"]["type"] == "BPE"
    )


def _unwrap_sequence(component: dict | None, steps_key: str) -> list[dict]:
    if component is None:
        return []
    return component[steps_key] if component["type"] == "Sequence" else [component]
