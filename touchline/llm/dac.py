"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into bit chunks, least significant first. Level ``k`` stores the ``k``-th chunk
of every value that has one, plus a continuation bitmap. The rank of a value's continuation bit is
its index in the next level, so random access takes one step per level and decodes no other values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from touchline.llm.bits import RankBitVector

# Overhead in bits per value: one continuation bit plus its share of the rank directory.
_BITMAP_COST = 1.5


class DacLevel(NamedTuple):
    """``count`` chunks of ``width`` bits, packed into 64-bit words without crossing boundaries."""

    width: int
    count: int
    chunks: np.ndarray
    continues: RankBitVector | None

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunks at the given positions."""
        word_indices, slots = np.divmod(positions, 64 // self.width)
        shifted = self.chunks[word_indices] >> (slots * self.width).astype(np.uint64)
        return (shifted & (2**self.width - 1)).astype(np.uint32)

    def unpacked(self) -> np.ndarray:
        """Unpack all chunks."""
        chunks = np.empty((len(self.chunks), 64 // self.width), np.uint32)
        for slot in range(chunks.shape[1]):
            chunks[:, slot] = (self.chunks >> (slot * self.width)) & (2**self.width - 1)
        return chunks.ravel()[: self.count]


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size using dynamic programming."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    level_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << low) for low in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        candidates = []
        for high in range(low + 1, max_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + _BITMAP_COST * (
                high < max_bits
            )
            candidates.append(
                (
                    level_counts[low] * bits_per_value + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> list[DacLevel]:
    """Encode unsigned 32-bit values as levels. The last level needs no continuation bitmap."""
    *inner_widths, last_width = find_optimal_widths(values)
    levels = []
    for width in inner_widths:
        high_bits = values >> width
        has_more = high_bits > 0
        chunks = _pack_chunks(values & (2**width - 1), width)
        levels.append(DacLevel(width, len(values), chunks, RankBitVector.of(has_more)))
        values = high_bits.compress(has_more)
    return [
        *levels,
        DacLevel(last_width, len(values), _pack_chunks(values, last_width), None),
    ]


def decode(levels: list[DacLevel]) -> np.ndarray:
    """Decode all values in their original order."""
    values = levels[-1].unpacked()
    for level in reversed(levels[:-1]):
        high_bits, values = values, level.unpacked()
        values[level.continues.ones()] |= high_bits << level.width
    return values


def access(levels: list[DacLevel], positions: np.ndarray) -> np.ndarray:
    """Decode the values at the given positions, reading only the words needed at each level."""
    values = np.zeros(len(positions), np.uint32)
    active_indices = np.arange(len(positions))
    level_positions = positions
    shift = 0
    for level in levels:
        values[active_indices] |= level.at(level_positions) << shift
        if level.continues is not None:
            has_more = level.continues.get(level_positions)
            active_indices = active_indices[has_more]
            level_positions = level.continues.rank(level_positions[has_more])
            shift += level.width
    return values


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    words = np.zeros(-(-len(chunks) // chunks_per_word), "<u8")
    for slot in range(chunks_per_word):
        slot_chunks = chunks[slot::chunks_per_word].astype(np.uint64)
        words[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return words
