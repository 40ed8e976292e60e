"""File format for tokenized documents, using patched frame-of-reference (PFOR) compression.

All numbers are little-endian. File layout:

    data blocks    all token ids, concatenated across document boundaries; see ``pfor``
    block index    each block's start offset, then the last block's end offset (8 bytes each)
    documents      per document: id (8 bytes), id validity flag (1 byte), token count (8 bytes)
    trailer        block count, document count and ``MAGIC`` (8 bytes each)
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from tillhouse.llm import pfor
from tillhouse.llm.batches import sizes_to_offsets

MAGIC = b"PFORIDS1"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_TRAILER = struct.Struct("<qq8s")


class TokenWriter:
    """Appends documents to an open file, buffering only the token ids of an incomplete block."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self.n_docs = self.n_tokens = 0
        self._sink, self._percentile = sink, percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), lengths]
        self._documents.append(
            np.rec.fromarrays(map(np.asarray, columns), _DOCUMENT_DTYPE)
        )
        self.n_docs += len(lengths)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        block_offsets = sizes_to_offsets(np.concatenate(self._block_sizes)).astype(
            "<i8"
        )
        for section in (block_offsets, *self._documents):
            self._sink.write(section.tobytes())
        self._sink.write(_TRAILER.pack(len(block_offsets) - 1, self.n_docs, MAGIC))

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed, sizes = pfor.pack(ids, self._percentile)
        self._sink.write(packed)
        self._block_sizes.append(sizes)


class TokenReader:
    """Provides random access to a file's token ids, decoding only the required blocks."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_end = source.size() - _TRAILER.size
        if footer_end < 0 or not (
            trailer := source.read_at(_TRAILER.size, footer_end)
        ).endswith(MAGIC):
            raise ValueError("This is not a whole token file.")
        n_blocks, n_docs, _ = _TRAILER.unpack(trailer)
        index_size = 8 * (n_blocks + 1)
        footer_size = index_size + n_docs * _DOCUMENT_DTYPE.itemsize
        footer = source.read_at(footer_size, footer_end - footer_size)
        self._block_starts = np.frombuffer(footer, "<i8", n_blocks + 1)
        doc_table = np.frombuffer(footer, _DOCUMENT_DTYPE, n_docs, index_size)
        self.doc_ids: pa.Array = pa.array(
            doc_table["doc_id"].copy(), mask=~doc_table["has_id"]
        )
        self.offsets: np.ndarray = sizes_to_offsets(doc_table["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(
                f"The file has {self.offsets[-1]} ids, not {start} to {end}."
            )
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[
            first_block : (end + pfor.BLOCK_SIZE - 1) // pfor.BLOCK_SIZE + 1
        ]
        packed = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.unpack(packed, offsets[:-1] - offsets[0])[
            n_skipped : n_skipped + end - start
        ]
