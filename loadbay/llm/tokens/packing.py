"""A file format for tokenized documents, bit-packed at the minimum width for the vocabulary.

All numbers are little-endian. A file consists of:

blocks
    Up to ``block_ids`` token IDs each, at ``width`` bits per ID, LSB first and padded to a byte.
    Documents can span blocks, so the token at offset i is in block ``i // block_ids``.
block table
    Each block's byte offset (8 bytes), size (4) and CRC-32 (4).
document table
    Each document's ID (8), exclusive end offset in tokens (8) and ID validity flag (1).
footer
    Block count (8), document count (8), ``block_ids`` (4), ``width`` (1) and the magic bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loadbay.llm.arrays import uint64_at_offsets, slice_by_size

MAGIC = b"PACKID1"
IDS_PER_BLOCK = 2**15

_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("size", "<u4"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])
_FOOTER = struct.Struct(f"<qqIB{len(MAGIC)}s")


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every ID in the vocabulary."""
    return max(vocabulary_size - 1, 1).bit_length()


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack token IDs at ``width`` bits each, for widths up to 32."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**width:
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit in {width} bits"
        )
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(
        -1, 32
    )
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Unpack the token IDs at offsets ``[start, end)``."""
    bit_offsets = np.arange(start * width, end * width, width)
    shifted = uint64_at_offsets(packed)[bit_offsets >> 3] >> (bit_offsets & 7).view(
        np.uint64
    )
    return shifted.astype("<u4") & np.uint32(2**width - 1)


class PackedWriter:
    """Appends documents to a stream, buffering one block and both tables until ``finish``."""

    def __init__(
        self, stream: pa.NativeFile, width: int, block_ids: int = IDS_PER_BLOCK
    ):
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._blocks = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self._open_block = np.empty(0, np.uint32)
        self._offset = 0
        self.n_ids = 0

    def append(self, doc_ids: pa.Array, ids: pa.ListArray) -> None:
        """Append documents, each with its list of token IDs."""
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["end"] = self.n_ids + np.cumsum(ids.value_lengths(), dtype=np.int64)
        self._documents.append(documents)
        new_ids = ids.flatten().to_numpy()
        self.n_ids += len(new_ids)
        pending_ids = np.concatenate(
            [self._open_block, new_ids], dtype=np.uint32, casting="unsafe"
        )
        split_points = range(self._block_ids, len(pending_ids) + 1, self._block_ids)
        *full_blocks, self._open_block = np.split(pending_ids, split_points)
        for block in full_blocks:
            self._write_block(block)

    def finish(self) -> np.ndarray:
        """Write the last block, the tables and the footer, and return the document table."""
        if len(self._open_block):
            self._write_block(self._open_block)
        blocks = np.array(self._blocks, _BLOCK_DTYPE)
        documents = np.concatenate(self._documents)
        footer = _FOOTER.pack(
            len(blocks), len(documents), self._block_ids, self._width, MAGIC
        )
        self._stream.write(blocks.tobytes() + documents.tobytes() + footer)
        return documents

    def _write_block(self, ids: np.ndarray) -> None:
        packed = pack(ids, self._width)
        self._blocks.append((self._offset, len(packed), zlib.crc32(packed)))
        self._offset += self._stream.write(packed)


class PackedReader:
    """A random-access reader that loads and verifies only the blocks with the requested tokens.

    Attributes:
        doc_ids: The ID of each document, in file order.
        bounds: Each document's starting token offset, followed by the total token count.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        tables_end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(tables_end, 0))
        if tables_end < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        n_blocks, n_documents, self._block_ids, self.width, _ = _FOOTER.unpack(footer)
        block_table_size = n_blocks * _BLOCK_DTYPE.itemsize
        tables_size = block_table_size + n_documents * _DOCUMENT_DTYPE.itemsize
        tables = file.read_at(tables_size, tables_end - tables_size)
        self._blocks = np.frombuffer(tables[:block_table_size], _BLOCK_DTYPE)
        documents = np.frombuffer(tables[block_table_size:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.append(0, documents["end"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at offsets ``[start, end)``, ignoring document boundaries."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"ids {start} to {end} of a file with {self.bounds[-1]}")
        chunks = [np.empty(0, "<u4")]
        for block_start in range(start - start % self._block_ids, end, self._block_ids):
            offset, size, checksum = self._blocks[
                block_start // self._block_ids
            ].tolist()
            packed = self._file.read_at(size, offset)
            if zlib.crc32(packed) != checksum:
                raise ValueError(f"the block at byte {offset} is damaged")
            local_range = max(start - block_start, 0), min(
                end - block_start, self._block_ids
            )
            chunks.append(unpack(packed, self.width, *local_range))
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Read the token IDs of the document at ``index`` in the file."""
        return self.ids(self.bounds[index], self.bounds[index + 1])

    def scan(self, ids_per_batch: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield all documents in size-bounded batches of (index slice, token IDs per document)."""
        for doc_slice in slice_by_size(np.diff(self.bounds), ids_per_batch):
            bounds = self.bounds[doc_slice.start : doc_slice.stop + 1]
            yield doc_slice, np.split(
                self.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
            )
