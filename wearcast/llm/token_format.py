"""Token file format: bit-packed token ids in blocks that can be read and decoded independently.

All values are little-endian. The file layout is:

    blocks      ``block_ids`` ids each (the last may have fewer), ``bits`` bits per id, least
                significant bit first, padded to a byte boundary
    int64[]     byte offset of each block, followed by the end offset
    int64[]     token offset of each document, followed by the end offset
    int64[]     document ids
    uint8[]     null mask for the document ids (1 = null)
    trailer     magic, bits, block_ids, number of ids, number of documents
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from wearcast.llm.arrays import counts_to_offsets

BLOCK_IDS = 4096

_MAGIC = b"WCTOKEN1"
_TRAILER = "<8sIIQQ"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_WORD_BITS = 64


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into a bitstream using ``bits`` bits per id."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit into {bits} bits")
    # Rows of eight ids are byte-aligned, so each column has the same bit offset in every row.
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.ravel()[: len(ids)] = ids
    words = np.zeros((len(rows), -(-bits // 8)), "<u8")
    for column in range(8):
        word, shift = divmod(column * bits, _WORD_BITS)
        words[:, word] |= rows[:, column] << np.uint64(shift)
        if shift + bits > _WORD_BITS:
            words[:, word + 1] |= rows[:, column] >> np.uint64(_WORD_BITS - shift)
    return words.view(np.uint8)[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from a bitstream, beginning at id index ``start``."""
    uint64_windows = np.ndarray(len(packed) + 1, "<u8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, (start + count) * bits, bits)
    words = uint64_windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return words.astype(np.uint32) & np.uint32((1 << bits) - 1)


class TokenWriter:
    """Writes documents to a stream, buffering only the index and a partial block of ids."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        if not 1 <= bits <= 32 or block_ids < 8 or block_ids % 8:
            raise ValueError(
                "Ids take 1 to 32 bits, and a block holds a multiple of 8 ids"
            )
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._held = np.zeros(0, np.uint32)
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.zeros(0, np.int64)]
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given as a flat array of token ids and per-document offsets."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_ids += len(ids)
        self.n_documents += len(doc_ids)
        pending_ids = np.concatenate([self._held, ids])
        n_to_flush = len(pending_ids) - len(pending_ids) % self._block_ids
        self._stream.write(pack_bits(pending_ids[:n_to_flush], self._bits))
        self._held = pending_ids[n_to_flush:]

    def finish(self) -> None:
        """Write the last block, the index and the trailer."""
        self._stream.write(pack_bits(self._held, self._bits))
        block_starts = np.append(np.arange(0, self.n_ids, self._block_ids), self.n_ids)
        doc_ids = pa.concat_arrays(self._doc_ids)
        for table in (
            -(-block_starts * self._bits // 8),
            counts_to_offsets(np.concatenate(self._lengths)),
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._stream.write(table.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        sizes = (self._bits, self._block_ids, self.n_ids, self.n_documents)
        self._stream.write(struct.pack(_TRAILER, _MAGIC, *sizes))


class TokenReader:
    """Random-access reader for a token file. Only the trailer and index are read on open.

    Attributes:
        doc_ids: document ids, in write order.
        offsets: token offset of each document within this file, followed by the end offset.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, index_end) if index_end >= 0 else b""
        if not trailer.startswith(_MAGIC):
            raise ValueError("Not a complete token file")
        _, self.bits, self._block_ids, self.n_ids, n_documents = struct.unpack(
            _TRAILER, trailer
        )

        sizes = [-(-self.n_ids // self._block_ids) + 1, n_documents + 1, n_documents]
        n_bytes = 8 * sum(sizes) + n_documents
        index = file.read_at(n_bytes, index_end - n_bytes)
        tables = np.split(
            np.frombuffer(index, "<i8", sum(sizes)), np.cumsum(sizes)[:-1]
        )
        self._block_offsets, self.offsets, doc_ids = tables
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool)[8 * sum(sizes) :]
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, fetching only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"Tokens {start} to {end} are not among the file's {self.n_ids}"
            )
        first_block, n_skip = divmod(int(start), self._block_ids)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-end // self._block_ids)]
        ].tolist()
        return unpack_bits(
            self._file.read_at(byte_end - byte_start, byte_start),
            self.bits,
            n_skip,
            end - start,
        )

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at position ``index`` in the file."""
        return self.read(self.offsets[index], self.offsets[index + 1])
