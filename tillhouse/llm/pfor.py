"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, vectorised over blocks.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression", 2006. Each block holds 256
values in this layout:

    4 bytes     base: the minimum value, little-endian, subtracted from each value to give its delta
    1 byte      width: the bit width of the delta at the chosen percentile
    1 byte      count: the number of exceptions, which are deltas that exceed this width
    1 byte      the number of bytes used for each exception's high bits
    32 x width  the low bits as bit planes: bit 0 of all 256 deltas, then bit 1, and so on
    1 x count   the positions of the exceptions
    remainder   the exceptions' high bits: the first byte of each, then the second, and so on
"""

from __future__ import annotations

from math import ceil

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets

BLOCK_SIZE = 256

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the packed bytes and the byte size of each block.

    The final block is padded by repeating the last value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype("<u4", copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.empty(len(blocks), _HEADER)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    sorted_deltas = np.sort(blocks, axis=1)
    width = _bit_length(sorted_deltas[:, ceil(BLOCK_SIZE * percentile / 100) - 1])
    max_packable = ((1 << width) - 1).astype(np.uint32)
    block_ids, positions = np.divmod(
        np.flatnonzero(blocks > max_packable[:, None]), BLOCK_SIZE
    )
    headers["width"] = width
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(sorted_deltas[:, -1]) - width + 7) // 8

    layout = _BlockLayout(headers)
    packed = np.empty(layout.starts[-1], np.uint8)
    _sliding_windows(packed, _HEADER.itemsize)[layout.starts[:-1]] = headers[
        :, None
    ].view(np.uint8)
    for bit in range(width.max(initial=0)):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes = np.packbits(byte & 1 << bit % 8, bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        mask, offsets = layout.plane(bit)
        _sliding_windows(packed, _PLANE_BYTES)[offsets] = planes[mask]
    packed[layout.positions] = positions
    high_bits = blocks[block_ids, positions] >> width[block_ids]
    for byte_index in range(headers["high_bytes"].max(initial=0)):
        mask, offsets = layout.high_byte(byte_index)
        packed[offsets] = high_bits[mask] >> 8 * byte_index & 0xFF
    return packed, np.diff(layout.starts)


def unpack(packed: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that make up ``packed`` and start at ``block_offsets``."""
    headers = (
        _sliding_windows(packed, _HEADER.itemsize)[block_offsets].view(_HEADER).ravel()
    )
    layout = _BlockLayout(headers)
    blocks = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    max_width = int(headers["width"].max(initial=0))
    for first_bit in range(0, max_width, 8):
        byte = np.zeros(blocks.size, np.uint8)
        for bit in range(first_bit, min(first_bit + 8, max_width)):
            planes = np.zeros((len(headers), _PLANE_BYTES), np.uint8)
            mask, offsets = layout.plane(bit)
            planes[mask] = _sliding_windows(packed, _PLANE_BYTES)[offsets]
            byte |= np.unpackbits(planes, bitorder="little") * np.uint8(1 << bit % 8)
        blocks |= byte.reshape(blocks.shape).astype("<u4") << first_bit
    high_bits = np.zeros(len(layout.owner), np.int64)
    for byte_index in range(headers["high_bytes"].max(initial=0)):
        mask, offsets = layout.high_byte(byte_index)
        high_bits[mask] |= packed[offsets].astype(np.int64) << 8 * byte_index
    patches = (high_bits << layout.width[layout.owner]).astype("<u4")
    blocks[layout.owner, packed[layout.positions]] |= patches
    blocks += headers["base"][:, None]
    return blocks.ravel()


class _BlockLayout:
    """Byte offsets of the sections of consecutive blocks. ``owner`` maps exceptions to blocks."""

    def __init__(self, headers: np.ndarray):
        self.width = headers["width"].astype(np.int64)
        counts = headers["exceptions"].astype(np.int64)
        high_bytes = headers["high_bytes"]
        low_bytes = self.width * _PLANE_BYTES
        self.starts = sizes_to_offsets(
            _HEADER.itemsize + low_bytes + counts * (1 + high_bytes)
        )
        self.owner = np.repeat(np.arange(len(headers)), counts)
        self._planes = self.starts[:-1] + _HEADER.itemsize
        base_offsets = self._planes + low_bytes - sizes_to_offsets(counts)[:-1]
        self.positions = base_offsets[self.owner] + np.arange(len(self.owner))
        self._counts, self._high_bytes = counts[self.owner], high_bytes[self.owner]

    def plane(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the blocks that store this bit plane, and its byte offsets."""
        mask = self.width > bit
        return mask, self._planes[mask] + bit * _PLANE_BYTES

    def high_byte(self, byte_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the exceptions that store this high byte, and its byte offsets."""
        mask = self._high_bytes > byte_index
        return mask, (self.positions + (1 + byte_index) * self._counts)[mask]


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a strided view whose row i is ``data[i : i + size]``."""
    return np.lib.stride_tricks.as_strided(
        data, (max(len(data) - size + 1, 0), size), (1, 1)
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
