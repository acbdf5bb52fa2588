"""Bit-packed token id files, using the vocabulary's minimum bit width. Numbers are little-endian.

    blocks       BLOCK_IDS ids each (the last may have fewer), least significant bit first
    block table  byte offset and CRC-32 of each block
    documents    id, id validity flag and token count of each document
    trailer      bits per id, ids per block, block and document counts, offset of the block
                 table, and MAGIC

The tables are stored last so that a file can be written in one pass. Reading a range of ids loads
only the blocks that contain it.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import lengths_to_offsets

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 14

_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<i8")])
_TRAILER = struct.Struct("<IIQQQ8s")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids in rows of eight. A row fills ``bits`` bytes, so its bit offsets are fixed."""
    if not 1 <= bits <= 32 or (len(ids) and int(ids.max()) >> bits):
        raise ValueError(f"the ids do not fit {bits} bits")
    rows = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(rows), bits), np.uint8)
    for slot in range(8):
        byte_offset, shift = divmod(slot * bits, 8)
        values = rows[:, slot].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (values >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of ``pack_ids``."""
    ids = np.empty((-(-count // 8), 8), np.uint32)
    padded = packed + bytes(bits + 8)
    for slot in range(8):
        byte_offset, shift = divmod(slot * bits, 8)
        values = np.ndarray(len(ids), "<u8", padded, byte_offset, strides=(bits,))
        ids[:, slot] = values >> shift & (1 << bits) - 1
    return ids.ravel()[:count]


class PackedWriter:
    """Streaming writer for packed token files. Call ``finish`` to complete the file."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._waiting = np.empty(0, np.uint32)
        self._blocks: list[tuple[int, int]] = []
        self._documents: list[np.ndarray] = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents whose tokens are the slices of ``ids`` delimited by ``bounds``."""
        fields = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(bounds)]
        self._documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        ids = np.concatenate([self._waiting, ids])
        flush_count = len(ids) - len(ids) % BLOCK_IDS
        self._write_blocks(ids[:flush_count])
        self._waiting = ids[flush_count:]

    def finish(self) -> None:
        """Write the last block, the tables and the trailer."""
        self._write_blocks(self._waiting)
        counts = len(self._blocks), sum(map(len, self._documents))
        trailer = _TRAILER.pack(
            self._bits, BLOCK_IDS, *counts, self._stream.tell(), MAGIC
        )
        for table in (np.array(self._blocks, _BLOCK_DTYPE), *self._documents):
            self._stream.write(table.tobytes())
        self._stream.write(trailer)

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self._bits)
        block_bytes = BLOCK_IDS * self._bits // 8
        for offset in range(0, len(packed), block_bytes):
            checksum = crc32(packed[offset : offset + block_bytes])
            self._blocks.append((self._stream.tell() + offset, checksum))
        self._stream.write(packed)


class PackedReader:
    """Random-access file reader. Document ``n`` spans the ids at ``bounds[n]:bounds[n + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER.size, max(file.size() - _TRAILER.size, 0))
        if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete file of packed token ids")
        self.bits, self._block_ids, num_blocks, num_documents, tables_offset, _ = (
            _TRAILER.unpack(trailer)
        )
        tables = file.read_at(file.size() - tables_offset, tables_offset)
        blocks = np.frombuffer(tables, _BLOCK_DTYPE, num_blocks)
        documents = np.frombuffer(tables, _DOCUMENT_DTYPE, num_documents, blocks.nbytes)
        self._offsets = np.append(blocks["offset"], tables_offset)
        self._checksums = blocks["crc32"]
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = lengths_to_offsets(documents["length"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the ids at positions ``[start, end)``. Raises ``ValueError`` on a corrupt block."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        blocks = range(start // self._block_ids, -(-end // self._block_ids))
        base_offset = blocks.start * self._block_ids
        packed = b"".join(map(self._block, blocks))
        return unpack_ids(packed, self.bits, end - base_offset)[start - base_offset :]

    def _block(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        packed = self._file.read_at(end - start, start)
        if crc32(packed) != self._checksums[index]:
            raise ValueError(f"block {index} is damaged")
        return packed
