"""Vectorized whitespace tokenization and 64-bit hashing of word n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm import ragged

# The multipliers of the SplitMix64 finaliser, and its odd increment.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each value, deterministic across tasks."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedTexts:
    """The flattened words of a batch of texts; the words of text ``t`` start at ``offsets[t]``.

    ``starts`` and ``ends`` are each word's offsets into ``data``, the texts' UTF-8 bytes.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = ragged.from_binary(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.offsets)

    def _spelled(self) -> pa.BinaryArray:
        word_offsets = ragged.lengths_to_offsets(self.ends - self.starts)
        return ragged.to_binary(self.data[self._in_word], word_offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self._spelled().dictionary_encode()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in the vocabulary."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A hash of each distinct word, deterministic across batches."""
        return hash_strings(self.vocabulary)

    def fingerprints(self) -> np.ndarray:
        """Compute a fast hash of each word from its length and its first and last eight bytes.

        Long words that differ only in the middle collide, so use it for partitioning, not equality.
        """
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        byte_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = (self.ends - self.starts).view(np.uint64)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        head = byte_windows[self.starts] << excess_bits
        tail = byte_windows[np.maximum(self.ends - 8, self.starts)] << excess_bits
        return mix64(mix64(head) + tail + lengths)

    def run_hashes(
        self, ngram_size: int, hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating n-grams at the end of their text.

        Combines the per-word ``hashes``, which default to hashes of the full words.
        """
        if hashes is None:
            hashes = self.vocabulary_hashes[self.codes]
        remaining_words = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(hashes)
        )
        ngram_hashes = hashes.copy()
        for step in range(1, ngram_size):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes[:-step] += hashes[step:] * (remaining_words[:-step] > step)
        return mix64(ngram_hashes)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Join the words of each span with single spaces."""
        words = self._spelled().take(ragged.concat_ranges(start_indices, lengths))
        return pc.binary_join(
            ragged.to_lists(words, ragged.lengths_to_offsets(lengths)), b" "
        )
