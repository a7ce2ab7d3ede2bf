"""An FM-index (Ferragina and Manzini, 2000) over passages, with vectorized batch search."""

from __future__ import annotations

import numpy as np

from touchline.llm.bits import RankBitVector

_NO_DOCUMENT = np.iinfo(np.int32).max


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, with each level's nodes concatenated.

    Each level partitions the previous one by a bit, least significant first, so the leaves are in
    sorted order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_set = (symbols & (1 << bit)) > 0
            self._levels.append(
                (RankBitVector.of(is_set), len(is_set) - np.count_nonzero(is_set))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        for bit, (bitmap, num_zeros) in enumerate(self._levels):
            ranks = bitmap.rank(positions)
            positions = np.where(
                (symbols & (1 << bit)) > 0, num_zeros + ranks, positions - ranks
            )
        return positions


class RangeMinimumTree:
    """A segment tree for vectorized range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._tiers = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._tiers.append(values)

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range, or the int32 maximum if it is empty."""
        minima = np.full(len(starts), _NO_DOCUMENT)
        active_indices = np.arange(len(starts))
        for level in self._tiers:
            nonempty = np.flatnonzero(starts < ends)
            if not len(nonempty):
                break
            active_indices = active_indices[nonempty]
            starts = starts[nonempty]
            ends = ends[nonempty]
            minima[active_indices] = np.minimum(
                minima[active_indices], np.minimum(level[starts], level[ends - 1])
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
        return minima


class FMIndex:
    """An index over passages of non-negative symbols, each with a document rank (lower is earlier).

    Stores only the Burrows-Wheeler transform, as a wavelet tree, and each suffix's document rank.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ranks: np.ndarray):
        # Terminate each passage with a zero sentinel so matches cannot cross passage boundaries.
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._alphabet = int(text.max(initial=0))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._ages = RangeMinimumTree(
            np.repeat(doc_ranks.astype(np.int32), np.diff(offsets) + 1)[suffix_array]
        )

    def earlier_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ranks: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find spans of at least ``min_length`` symbols that also occur in an earlier document.

        Query ``q`` is ``symbols[starts[q]:ends[q]]``. Backward search from a position gives its
        matching statistic, the longest earlier match ending there, then resumes at the last window
        that match leaves unresolved. Returns the query index, start and end of each span, ordered
        by query. The spans cover exactly the windows of ``min_length`` symbols that occur earlier.
        """
        match_batches = [np.zeros((3, 0), np.int64)]
        query_ids = np.flatnonzero(ends - starts >= min_length)
        match_ends = ends[query_ids]
        cursors = ends[query_ids]
        full_range = np.array([[0], [self._size]])
        suffix_ranges = np.repeat(full_range, len(query_ids), axis=1)
        while len(query_ids):
            symbol = symbols[cursors - 1] + 1
            suffix_ranges = self._transform.sorted_places(symbol, suffix_ranges)
            extended = (self._ages.least(*suffix_ranges) < doc_ranks[query_ids]) & (
                symbol <= self._alphabet
            )
            cursors = cursors - extended
            exhausted = cursors == starts[query_ids]
            match_batches.append(
                np.stack([query_ids, cursors, match_ends])[
                    :, (exhausted | ~extended) & (match_ends - cursors >= min_length)
                ]
            )
            match_ends = np.where(
                extended, match_ends, np.minimum(match_ends, cursors + min_length) - 1
            )
            cursors = np.where(extended, cursors, match_ends)
            suffix_ranges = np.where(extended, suffix_ranges, full_range)
            active = np.flatnonzero(
                ~exhausted & (match_ends - starts[query_ids] >= min_length)
            )
            query_ids = query_ids[active]
            match_ends = match_ends[active]
            cursors = cursors[active]
            suffix_ranges = suffix_ranges.take(active, axis=1)
        matches = np.concatenate(match_batches, axis=1)
        return tuple(matches[:, np.argsort(matches[0], kind="stable")])


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Zero sentinels rank by position, so comparisons end there."""
    is_sentinel = text == 0
    ranks = np.where(
        is_sentinel,
        np.cumsum(is_sentinel),
        text + np.int64(np.count_nonzero(is_sentinel)),
    )
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        is_new_key = np.diff(keys[order], prepend=-1) != 0
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
        prefix_length *= 2
