"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for sequences of 32-bit ids.

Each id is split into chunks, least significant bits first. Level k stores the k-th chunk of every id that has one,
a continuation bitmap, and a directory that samples the bitmap's rank every 512 bits. The rank of an id's
continuation bit is its index in the next level, so random access takes only a few small reads.

    u32 levels, then (u32 width, u32 count) per level, then per level: chunks, bitmap, u32 directory

The last level has neither bitmap nor directory. Byte order and bit order are little-endian.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_RANK_STEP = 512
_CONTINUATION_BITS = 1 + 32 / _RANK_STEP


class _Level(NamedTuple):
    """A level's chunk width and the byte offsets of its sections."""

    width: int
    chunks: int
    bitmap: int
    directory: int


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the level widths that minimise the encoded size, using dynamic programming over bit positions."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(ids),
        *(int(np.count_nonzero(ids >= 1 << bit)) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                counts_by_bit[low]
                * (high - low + _CONTINUATION_BITS * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def encode(ids: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit ids."""
    widths = optimal_chunk_widths(ids)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(ids)]
        bits = np.unpackbits(
            ids.astype("<u4").view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        parts.append(np.packbits(bits[:, :width], bitorder="little"))
        if level < len(widths):
            has_next_chunk = ids >= 1 << width
            ranks = np.searchsorted(
                np.flatnonzero(has_next_chunk), np.arange(0, len(ids), _RANK_STEP)
            )
            parts += [
                np.packbits(has_next_chunk, bitorder="little"),
                ranks.astype("<u4"),
            ]
            ids = ids[has_next_chunk] >> width
    return b"".join(part.tobytes() for part in [np.array(header, "<u4"), *parts])


class CodeReader:
    """Random-access reader for encoded ids, backed by a `read_at(size, offset)` function that returns bytes."""

    def __init__(self, read_at: Callable[[int, int], bytes]):
        self._read_at = read_at
        num_levels = int.from_bytes(read_at(4, 0), "little")
        self._levels, offset = [], 4 + 8 * num_levels
        for width, count in (
            np.frombuffer(read_at(8 * num_levels, 4), "<u4").reshape(-1, 2).tolist()
        ):
            bitmap_offset = offset + (width * count + 7) // 8
            directory_offset = bitmap_offset + (count + 7) // 8
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + 4 * ((count + _RANK_STEP - 1) // _RANK_STEP)

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Read `count` ids starting at position `start`, without decoding any other ids."""
        return self._read_from(0, start, count)

    def _read_from(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        bits = np.zeros((count, 32), np.uint8)
        chunks = self._bits(level.chunks, start * level.width, count * level.width)
        bits[:, : level.width] = chunks.reshape(count, level.width)
        ids = np.packbits(bits, bitorder="little").view("<u4")
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._bits(level.bitmap, start, count).view(bool)
            )
            if len(continued):
                ids[continued] |= (
                    self._read_from(depth + 1, self._rank(level, start), len(continued))
                    << level.width
                )
        return ids

    def _rank(self, level: _Level, position: int) -> int:
        block, remainder = divmod(position, _RANK_STEP)
        block_rank = int.from_bytes(
            self._read_at(4, level.directory + 4 * block), "little"
        )
        return block_rank + int(
            np.count_nonzero(self._bits(level.bitmap, position - remainder, remainder))
        )

    def _bits(self, offset: int, start: int, count: int) -> np.ndarray:
        byte_offset, bit_offset = divmod(start, 8)
        data = self._read_at((bit_offset + count + 7) // 8, offset + byte_offset)
        return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[
            bit_offset : bit_offset + count
        ]
