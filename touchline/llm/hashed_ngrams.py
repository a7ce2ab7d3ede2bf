"""Feature hashing for word n-grams, with within-line and cross-line n-grams hashed separately."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.llm import ragged
from touchline.llm.words import TokenizedTexts

_NEWLINE = ord("\n")


def _normalize_byte(byte: int) -> int:
    if byte >= 0x80 or byte == _NEWLINE:
        return byte
    return ord(chr(byte).lower() if chr(byte).isalnum() else " ")


_NORMALIZATION_TABLE = np.array(
    [_normalize_byte(byte) for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes every n-gram of 1 to ``longest`` words into one of ``buckets`` buckets using CRC-32.

    ASCII letters are lowercased. Every non-alphanumeric ASCII character is a word separator.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= 2**22:
            raise ValueError("n-grams need a length, and between 1 and 2**22 buckets")

    @property
    def dtype(self) -> np.dtype:
        """The dtype used to encode bucket IDs in binary columns."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def of_lines(self, lines: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return the word count and n-gram bucket IDs for each line."""
        tokens = _tokenize(lines)
        return tokens.counts, self._buckets(tokens, self._fitting(tokens))

    def across_lines(self, texts: pa.Array) -> pa.BinaryArray:
        """Return, for each text, the bucket IDs of the n-grams that span a line break."""
        tokens = _tokenize(texts)
        line_ids = np.searchsorted(
            np.flatnonzero(tokens.data == _NEWLINE), tokens.starts
        )
        end_indices = np.arange(len(line_ids))[:, None] + np.arange(self.longest)
        spans_lines = (
            line_ids[np.minimum(end_indices, len(line_ids) - 1)] != line_ids[:, None]
        )
        return self._buckets(tokens, self._fitting(tokens) & spans_lines)

    def _fitting(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return a mask, by start word and length, of the n-grams that fit within their text."""
        remaining = np.repeat(tokens.offsets[1:], tokens.counts) - np.arange(
            len(tokens.starts)
        )
        return remaining[:, None] > np.arange(self.longest)

    def _buckets(self, tokens: TokenizedTexts, mask: np.ndarray) -> pa.BinaryArray:
        start_indices, end_offsets = np.nonzero(mask)
        if self.longest == 1:
            vocabulary = tokens.vocabulary
            codes = tokens.codes[start_indices]
        else:
            encoded = tokens.phrases(start_indices, end_offsets + 1).dictionary_encode()
            vocabulary = encoded.dictionary
            codes = encoded.indices.to_numpy()
        crcs = map(zlib.crc32, vocabulary.to_numpy(zero_copy_only=False))
        buckets = (np.fromiter(crcs, np.uint32, len(vocabulary)) % self.buckets).astype(
            self.dtype
        )
        return ragged.to_binary(
            buckets[codes], np.searchsorted(start_indices, tokens.offsets)
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = ragged.from_binary(texts)
    return TokenizedTexts(ragged.to_binary(_NORMALIZATION_TABLE[data], offsets))
