"""Dictionary-encoded character n-grams for a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm import ragged
from touchline.llm.words import mix64

# Pads the start of each text. Like the space, it sorts before every letter.
BEGIN_MARKER = 0x02
_SPACE = 0x20

# The 64-bit FNV prime.
_HASH_MULTIPLIER = np.uint64(0x100000001B3)


class CharacterNgrams:
    """The n-grams formed by each character and the ``order - 1`` characters preceding it.

    Letters are lowercased and combining marks are preserved. Runs of other characters collapse to
    one space, and each text ends with one. Null texts and texts without letters have no n-grams.

    ``distinct`` holds one row of code points per distinct n-gram. ``codes`` holds the row index of
    each occurrence, in text order, and ``counts`` holds the number of occurrences per text.
    """

    def __init__(self, texts: Sequence[str | None], order: int):
        symbols, self.counts = _normalize_and_pad(texts, order - 1)
        windows = sliding_window_view(symbols, order)
        positions = np.flatnonzero(windows[:, -1] != BEGIN_MARKER)
        encoded = pa.array(
            _compute_rolling_hashes(windows)[positions]
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        distinct_positions = np.empty(len(encoded.dictionary), np.int64)
        distinct_positions[self.codes] = positions
        self.distinct = windows[distinct_positions]

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per distinct n-gram) over each text; 0 if it has no n-grams."""
        has_ngrams = self.counts > 0
        starts = ragged.lengths_to_offsets(self.counts)[:-1][has_ngrams]
        means = np.zeros(len(self.counts))
        means[has_ngrams] = (
            np.add.reduceat(values[self.codes], starts) / self.counts[has_ngrams]
        )
        return means


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points, ignoring leading zeros."""
    return mix64(_compute_rolling_hashes(ngrams))


def code_points_to_strings(ngrams: np.ndarray) -> pa.Array:
    """Convert rows of code points to an Arrow string array."""
    return pa.array(
        np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}")[:, 0], pa.string()
    )


def strings_to_code_points(ngrams: Sequence[str], width: int) -> np.ndarray:
    """Convert strings to rows of code points, left-padded with zeros to ``width``."""
    return _to_code_points(
        "".join(ngram.rjust(width, "\0") for ngram in ngrams)
    ).reshape(-1, width)


def _normalize_and_pad(
    texts: Sequence[str | None], pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized texts prefixed with ``pad_width`` begin markers, and unpadded lengths."""
    cleaned_texts = [
        text if text and any(map(str.isalpha, text)) else "" for text in texts
    ]
    code_points = _to_code_points(
        "".join(f"{' ' * pad_width}{text} " for text in cleaned_texts)
        + " " * (pad_width + 1)
    )
    starts = ragged.lengths_to_offsets(
        np.fromiter(map(len, cleaned_texts), np.int64) + pad_width + 1
    )
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = list(map(_normalize_code_point, present.tolist()))
    symbols = lookup[code_points]
    symbols[starts[:-1, None] + np.arange(pad_width)] = BEGIN_MARKER
    symbols[starts[-1] :] = BEGIN_MARKER
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] > _SPACE
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), starts)
    return symbols[keep_mask], np.diff(starts - dropped_before) - pad_width


@cache
def _normalize_code_point(point: int) -> int:
    character = chr(point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _compute_rolling_hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes
