"""Arrow batches of text as NumPy arrays, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once. Working arrays are some tens of times this size.
BATCH_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these ``sizes`` start when laid end to end, and last where they end."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive items that hold at most ``limit`` plus their last item's size."""
    portion = sizes_to_offsets(sizes)[:-1] // limit
    firsts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(sizes)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``. No text is divided."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[portion] for portion in slice_by_size(sizes, limit))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, and their offsets. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def deduplicate_segments(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before each byte marked ``is_start``, so that equal segments can share their work.

    Returns the distinct segments, which of them each segment is, and the offsets of all segments.
    """
    is_cut = np.append(is_start, True)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    coded = unflatten_bytes(data, cuts).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), cuts
