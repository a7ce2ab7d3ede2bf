"""Parity sketches of shingle sets (the odd sketch of Mitzenmacher, Pagh and Pham, 2014).

Each shingle flips one bit of its set's sketch. Shingles that two sets share cancel out, so the
Hamming distance of two sketches is at most the size of the sets' symmetric difference. If that is
at most ``k``, the sketches differ in at most ``k`` segments, however they are partitioned.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm import ragged
from touchline.llm.words import TokenizedTexts, mix64

# Maximum set size in each size band.
_BAND_UPPER_BOUNDS = np.ceil(8 * 1.5 ** np.arange(52)).astype(np.int64)

_FOLDED_BITS_PER_SHINGLE = 8


class ShingleSets(NamedTuple):
    """The sorted 64-bit hashes of each text's distinct shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts. A short text yields one shingle and a blank text none."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        hashes = words.run_hashes(shingle_size)[
            ragged.concat_ranges(words.offsets[:-1], counts)
        ]
        offsets = ragged.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_idx = ragged.find_run_starts(ragged.get_parent_indices(counts), hashes)
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def members(self, set_idx: int) -> np.ndarray:
        """Return the shingle hashes of one set."""
        return self.hashes[self.offsets[set_idx] : self.offsets[set_idx + 1]]

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        sets = map(self.members, range(len(self.sizes)))
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())

    def folded(self) -> np.ndarray:
        """Return equal-width sketches for Hamming distances, one row of 64-bit words per set."""
        width = int(np.median(self.sizes)) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
        sketches = np.zeros(len(self.sizes) * width, np.uint64)
        word_idx = (
            ragged.get_parent_indices(self.sizes) * width
            + (self.hashes >> 6).astype(np.int64) % width
        )
        np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (self.hashes & 63))
        return sketches.reshape(-1, width)

    def deviations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's symmetric difference from the majority set, as codes and offsets.

        The majority set holds the shingles found in more than half of the sets, and codes are
        zero-based shingle ids. This preserves the symmetric difference between any two sets and is
        compact for near-duplicates.
        """
        _, codes, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        set_ids = np.arange(len(self.sizes) + 1)
        num_codes = max(len(doc_freqs), 1)
        majority_keys = set_ids[:-1, None] * num_codes + np.flatnonzero(
            2 * doc_freqs > len(self.sizes)
        )
        member_keys = ragged.get_parent_indices(self.sizes) * num_codes + codes
        parent_ids, codes = np.divmod(
            np.setxor1d(member_keys, majority_keys.ravel(), assume_unique=True),
            num_codes,
        )
        return codes, np.searchsorted(parent_ids, set_ids)

    def banded_segments(self, threshold: Fraction) -> pa.ListArray:
        """Return each set's size bands as structs of ``band``, ``tolerance`` and segment ``keys``.

        A pair is assigned to the band of its smaller set, so a set appears in its own band and in
        any lower band that could contain a match. A matching set's sketch differs in at most
        ``tolerance`` segments. The segment count slightly exceeds the band's maximum tolerance so
        that the most frequent keys can be excluded from the join.
        """
        sizes, (numerator, denominator) = self.sizes, threshold.as_integer_ratio()
        min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator)
        )
        band_counts = (np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_band + 1) * (
            sizes > 0
        )
        set_idx = ragged.get_parent_indices(band_counts)
        band = ragged.concat_ranges(min_band, band_counts)
        tolerance = (
            np.minimum(sizes[set_idx], _BAND_UPPER_BOUNDS[band])
            * (denominator - numerator)
            // numerator
        )
        segment_counts = (
            _BAND_UPPER_BOUNDS[band] * (denominator - numerator) // numerator * 9 // 8
            + 4
        )
        keys = ragged.to_lists(
            self._keys(set_idx, band, segment_counts),
            ragged.lengths_to_offsets(segment_counts),
        )
        entries = pa.StructArray.from_arrays(
            [band, tolerance, keys], ["band", "tolerance", "keys"]
        )
        return ragged.to_lists(entries, ragged.lengths_to_offsets(band_counts))

    def _keys(
        self, set_idx: np.ndarray, band: np.ndarray, segment_counts: np.ndarray
    ) -> np.ndarray:
        """Compute a join key for each segment from its band, position and bits.

        The upper half of a shingle's hash selects the segment and the lower half one of its 2^32
        bits, which avoids collisions between unrelated segments across billions of sets. The bits
        are never materialised: the key is the XOR of a pseudorandom value for each flipped bit.
        """
        sizes = self.sizes[set_idx]
        offsets = ragged.lengths_to_offsets(segment_counts)
        hashes = self.hashes[ragged.concat_ranges(self.offsets[set_idx], sizes)]
        entry_idx = ragged.get_parent_indices(sizes)
        segment_idx = offsets[entry_idx] + (
            (hashes >> 32).astype(np.int64) * segment_counts[entry_idx] >> 32
        )
        keys = mix64(
            ragged.concat_ranges((band + 1) << 40, segment_counts).view(np.uint64)
        )
        run_starts = ragged.find_run_starts(segment_idx)
        keys[segment_idx[run_starts]] ^= np.bitwise_xor.reduceat(
            mix64(hashes & (2**32 - 1)), run_starts
        )
        return keys.view(np.int64)


def find_spanning_edges(
    sets: ShingleSets,
    components: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: Fraction,
) -> list[tuple[int, int]]:
    """Return a spanning forest of edges that merges all components linked by a similar pair.

    Each set in ``rows`` is checked against the higher-indexed sets in ``columns``. Sets in the same
    component are already connected and are skipped. Exact Jaccard similarity is computed only for
    candidates that pass the sketch distance filter, nearest first.
    """
    sizes, sketches, (numerator, denominator) = (
        sets.sizes,
        sets.folded(),
        threshold.as_integer_ratio(),
    )
    components, edges = components.copy(), []
    for row in rows:
        candidates = columns[(columns > row) & (components[columns] != components[row])]
        distance = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        distance = np.maximum(distance, np.abs(sizes[candidates] - sizes[row]))
        in_range = distance * (denominator + numerator) <= (
            sizes[candidates] + sizes[row]
        ) * (denominator - numerator)
        for candidate in candidates[in_range][np.argsort(distance[in_range])]:
            if components[candidate] == components[row]:
                continue
            overlap = len(
                np.intersect1d(
                    sets.members(row), sets.members(candidate), assume_unique=True
                )
            )
            if (
                overlap * denominator
                >= (sizes[row] + sizes[candidate] - overlap) * numerator
            ):
                components[components == components[candidate]] = components[row]
                edges.append((row, candidate))
    return edges


def sum_neighbour_weights(
    sets: ShingleSets,
    weights: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Sum the weights of each set's neighbours at the given Jaccard threshold.

    Only pairs of a set in ``rows`` and a higher-indexed set in ``columns`` are considered.
    """
    sizes, sketches, (numerator, denominator) = (
        sets.sizes,
        sets.folded(),
        threshold.as_integer_ratio(),
    )
    codes, offsets = sets.deviations()
    lengths = np.diff(offsets)
    code_mask = np.zeros(codes.max(initial=0) + 1, bool)
    totals = np.zeros(len(sizes), np.int64)

    def filter_by_distance(
        row: int, candidates: np.ndarray, distance: np.ndarray
    ) -> np.ndarray:
        combined_sizes = sizes[candidates] + sizes[row]
        return candidates[
            distance * (denominator + numerator)
            <= combined_sizes * (denominator - numerator)
        ]

    for row in rows:
        candidates, row_codes = (
            columns[columns > row],
            codes[offsets[row] : offsets[row + 1]],
        )
        differing_bits = np.bitwise_count(sketches[candidates] ^ sketches[row])
        candidates = filter_by_distance(
            row, candidates, differing_bits.sum(axis=1, dtype=np.int64)
        )
        code_mask[row_codes] = True
        cum_hits = ragged.lengths_to_offsets(
            code_mask[
                codes[ragged.concat_ranges(offsets[candidates], lengths[candidates])]
            ]
        )
        code_mask[row_codes] = False
        overlap = np.diff(cum_hits[ragged.lengths_to_offsets(lengths[candidates])])
        candidates = filter_by_distance(
            row, candidates, lengths[candidates] + lengths[row] - 2 * overlap
        )
        totals[row] += weights[candidates].sum()
        totals[candidates] += weights[row]
    return totals
