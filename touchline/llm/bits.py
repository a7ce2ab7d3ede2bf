"""Bit vectors with constant-time rank queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector(NamedTuple):
    """Fewer than 2^32 bits packed into 64-bit words, with the rank at the start of each word."""

    words: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> RankBitVector:
        """Pack a boolean array. Padding lets :meth:`rank` accept the position one past the end."""
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        words = packed.view("<u8")
        popcounts = np.bitwise_count(words)
        return cls(words, np.cumsum(popcounts, dtype="<u4") - popcounts)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self.words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return np.add(self.directory.take(word_indices), rank_in_word, dtype=np.int64)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            (self.words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def ones(self) -> np.ndarray:
        """Return the positions of all set bits."""
        bits = np.unpackbits(self.words.view(np.uint8), bitorder="little")
        return np.flatnonzero(bits.view(bool))
