"""Tests for encoding, packing and token files, using the unmodified tokenizer as the reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_reference_encoder,
    generate_text,
)
from wearcast.llm import encoding, jobs
from wearcast.llm.encoding import Encoder, Vocabulary
from wearcast.llm.packing import pack, assemble_sequences
from wearcast.llm.token_files import read_token_files, write_token_files
from wearcast.llm.token_format import TokenReader, TokenWriter, pack_bits, unpack_bits
from wearcast.sources.tables import read_table

VOCABULARY = jobs.load_vocabulary(end_id=1)
ENCODE = make_reference_encoder(VOCABULARY)
SMALL_CACHE_ENCODER = Encoder(VOCABULARY.definition, 1, max_memo_bytes=300)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, generate_text(random.Random(1), 30_000)),
    (3, "one"),
    (None, "no id"),
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("ab' \n.1Σ́ ") | st.characters(codec="utf-8"))))
def test_word_cache_does_not_change_token_ids(texts):
    assert encode_texts(SMALL_CACHE_ENCODER, texts) == list(map(ENCODE, texts))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.from_regex(r"[A-Za-z]{0,12}[!-/:-@]{0,4}[a-z]?", fullmatch=True)))
def test_ascii_words_match_reference_tokenizer(words):
    assert encode_texts(SMALL_CACHE_ENCODER, words) == list(map(ENCODE, words))


def test_case_and_punctuation_variants_share_cache_entry():
    encoder = Encoder(VOCABULARY.definition, 1)
    words = [
        word + suffix for word in ("été", "Été", "ÉTÉ") for suffix in ("", ",", "!!")
    ]

    assert (
        encode_texts(encoder, words)
        == encode_texts(encoder, words)
        == list(map(ENCODE, words))
    )
    assert sorted(encoder._memo._words.to_pylist()) == ["", "!!", ",", "été"]


def test_unicode_scripts_match_reference_tokenizer():
    letters = map(chr, (*range(0x530), *range(0x4E00, 0xA000)))
    words = [f"{letter} A{letter}{letter}' {letter}s." for letter in letters]

    assert encode_texts(SMALL_CACHE_ENCODER, words) == list(map(ENCODE, words))


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        encoding, "_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    encoder = Encoder(VOCABULARY.definition, 1)

    for text in ("one two", "two three", "three, one"):
        assert encode_texts(encoder, [text]) == [ENCODE(text)]


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Vocabulary.from_file(path, 7)
    texts = EDGE_CASE_TEXTS[1:]

    actual = encode_texts(Encoder(vocabulary.definition, 7), texts)
    assert actual == list(map(make_reference_encoder(vocabulary), texts))


def test_packing_includes_every_token_exactly_once(spark):
    segments_df = pack(documents(spark, ROWS), VOCABULARY, length=16)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for segment in sorted(
        segments_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        document = by_document[segment.doc_position, segment.doc_id, segment.doc_tokens]
        sequence = by_sequence[segment.sequence_id]
        assert (segment.start, segment.offset) == (len(document), len(sequence))
        assert segment.length == len(unpack_ids(segment.ids)) > 0
        document += unpack_ids(segment.ids)
        sequence += unpack_ids(segment.ids)

    actual = Counter(
        (doc_id, size, *ids) for (_, doc_id, size), ids in by_document.items()
    )
    assert actual == Counter(
        (doc_id, len(ENCODE(text)), *ENCODE(text)) for doc_id, text in ROWS
    )
    assert list(by_sequence) == list(range(len(by_sequence)))
    assert {len(ids) for ids in list(by_sequence.values())[:-1]} == {16}
    for row in assemble_sequences(segments_df, length=16, pad_id=9).collect():
        assert (
            unpack_ids(row.input_ids) == (by_sequence[row.sequence_id] + [9] * 16)[:16]
        )
        ends = list(accumulate(boundary.length for boundary in row.boundaries))
        assert [boundary.offset for boundary in row.boundaries] + [row.n_tokens] == [
            0,
            *ends,
        ]


def test_packed_sequences_job_returns_segment_checksums(spark, small_dir):
    ids = {
        row.doc_id: ENCODE(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    segments = jobs.packed_sequences(spark, small_dir).collect()

    assert sum(segment.length for segment in segments) == sum(map(len, ids.values()))
    assert max(segment.offset + segment.length for segment in segments) == 2048
    for segment in segments:
        assert segment.ids_crc32 == crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_bit_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 42), 2**bits - 1)
    packed = pack_bits(ids, bits)

    expected_int = sum(
        value << bits * index for index, value in enumerate(ids.tolist())
    )
    assert packed == expected_int.to_bytes(-(-43 * bits // 8), "little")
    assert unpack_bits(packed, bits, 5, 38).tolist() == ids[5:].tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(ids + 1, bits)


def test_token_reader_supports_random_access():
    ids = np.random.default_rng(0).integers(0, 2**13, 75)
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, bits=13, block_ids=16)
    writer.add(pa.array([4, None]), ids[:21], np.array([0, 1, 21]))
    writer.add(pa.array([9]), ids[21:], np.array([0, 54]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenReader(pa.BufferReader(content))

    assert reader.doc_ids.to_pylist() == [4, None, 9]
    assert reader.document(1).tolist() == ids[1:21].tolist()
    for start in range(76):
        for end in range(start, 76):
            assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(70, 76)
    with pytest.raises(ValueError, match="Not a complete"):
        TokenReader(pa.BufferReader(content[:-1]))


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    path = tmp_path / "a corpus 100%"
    rows = ROWS + [(doc_id, f"text {doc_id} " * 9) for doc_id in range(90, 20, -1)]
    manifest = write_token_files(
        documents(spark, rows), VOCABULARY, str(path), ids_per_file=50
    )
    # Simulate a partial file left by a task whose executor was lost.
    (path / "tokens" / "lost.tokens").write_bytes(b"half a file")
    stored_rows = read_token_files(spark, str(path)).orderBy("start").collect()
    actual = [(*row[:3], unpack_ids(row.ids)) for row in stored_rows]

    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded = [ENCODE(text) for _, text in ordered]
    starts = accumulate(map(len, encoded), initial=0)
    assert actual == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(ordered, starts, encoded)
    ]
    assert manifest.count() > 8 and VOCABULARY.bits() == 16
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), VOCABULARY, str(path))


def test_skewed_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 6000, 1, 6).selectExpr(
        "7L AS doc_id", "'one two' AS text"
    )
    manifest = write_token_files(skewed_df, VOCABULARY, str(tmp_path))
    starts = [row.start for row in read_token_files(spark, str(tmp_path)).collect()]

    assert max(row.n_documents for row in manifest.collect()) <= 2000
    assert sorted(starts) == list(range(0, 18_000, 3))


def test_token_corpus_job_returns_document_checksums(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    encoded = list(
        map(
            make_reference_encoder(jobs.load_vocabulary(end_id=2)),
            (row.text for row in rows),
        )
    )
    starts = accumulate(map(len, encoded), initial=0)

    assert sorted(jobs.token_corpus(spark, small_dir).collect()) == [
        (row.doc_id, start, len(ids), crc32(ids))
        for row, start, ids in zip(rows, starts, encoded)
    ]


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])

    assert assemble_sequences(pack(empty_df, VOCABULARY)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(empty_df, VOCABULARY, str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
