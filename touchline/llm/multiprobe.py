"""Multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007) for maximum inner product search.

Each hash quantises a Gaussian projection into slots, and a bucket is the tuple of slots in one
table. A near neighbour outside the query's bucket most likely lies across the slot boundaries
closest to the query, so those perturbed buckets are probed first. Vectors are mapped onto a sphere
by appending one coordinate, which reduces maximum inner product to minimum Euclidean distance.

The sphere must enclose the vectors, but a larger radius makes the hashes less sensitive to their
direction. A few high-norm outliers are therefore excluded and stored in a dedicated bucket that
every query probes.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from touchline.llm.words import mix64

MAX_PROBES = 512

# Ordered from finest to coarsest. Zero hashes gives a single bucket, which means a full scan.
_HASHES_PER_TABLE = (20, 16, 14, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0)
_PERTURBATIONS = 192
_SLOT_WIDTH = 3.0

_OUTLIER_BUCKET = 0


@dataclass(frozen=True)
class LshTables:
    """LSH table parameters. ``directions`` has shape (tables, hashes, dimensions), in slot units."""

    directions: np.ndarray
    shifts: np.ndarray
    radius: float
    probes: int

    @classmethod
    def fit(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        radius: float,
        tables: int,
        recall: float,
    ) -> LshTables:
        """Fit tables with the finest buckets and fewest probes that reach the target ``recall``.

        Row ``i`` of ``neighbours`` is a ground-truth neighbour of row ``i`` of ``queries``, and
        ``radius`` is the radius of the bounding sphere.
        """
        rng = np.random.default_rng(0)
        shape = (tables, max(_HASHES_PER_TABLE))
        distances = np.linalg.norm(
            _lift_queries(queries) - _lift_rows(neighbours, radius), axis=1
        )
        distances = distances[~_is_outside_radius(neighbours, radius)]
        slot_width = _SLOT_WIDTH * max(
            np.quantile(distances, 0.9) if len(distances) else 0.1, 1e-6
        )
        directions = rng.normal(size=(*shape, queries.shape[1] + 1)) / slot_width
        shifts = rng.random(shape)
        unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
        for hashes in _HASHES_PER_TABLE:
            trial = cls(
                directions[:, :hashes], shifts[:, :hashes], radius, MAX_PROBES + 1
            )
            probed_keys = trial.probe_keys(unique_queries)[inverse]
            is_hit = False
            for bucket_keys in trial.row_keys(neighbours).T:
                is_hit = is_hit | (probed_keys == bucket_keys[:, None])
            cumulative_recall = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
            if cumulative_recall[-1] >= recall:
                break
        return replace(
            trial, probes=max(int(np.searchsorted(cumulative_recall, recall)), 1) + 1
        )

    def scored_share(self, queries: np.ndarray, vectors: np.ndarray) -> float:
        """Return the mean fraction of ``vectors`` that a query retrieves as candidates."""
        bucket_keys = self.row_keys(vectors)
        fractions = [
            np.isin(bucket_keys, keys).any(axis=1).mean()
            for keys in self.probe_keys(queries)
        ]
        return float(np.mean(fractions))

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return len(self.shifts)

    def row_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        is_outlier = _is_outside_radius(vectors, self.radius)[:, None]
        slots = np.floor(
            self._project(_lift_rows(np.where(is_outlier, 0, vectors), self.radius))
        )
        return np.where(is_outlier, _OUTLIER_BUCKET, self._keys(slots))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys each query probes across all tables, in order of increasing cost.

        The outlier bucket always comes first. The cost of any other bucket is the sum of squared
        distances to the slot boundaries crossed to reach it.
        """
        projections = self._project(_lift_queries(queries))
        slots = np.floor(projections)
        is_upper_half = projections - slots > 0.5
        margins = np.abs(projections - slots - is_upper_half)
        margin_order = np.argsort(margins, axis=2)
        margins = np.take_along_axis(margins, margin_order, 2)
        key_steps = np.where(is_upper_half, 1, -1) * self._multipliers()[:, 1:]
        key_steps = np.take_along_axis(key_steps, margin_order, 2)
        perturbation_masks = perturbations(margins.shape[2]).T
        costs = (
            np.concatenate([margins, 1 - margins[..., ::-1]], 2) ** 2
            @ perturbation_masks
        )
        key_deltas = (
            np.concatenate([key_steps, -key_steps[..., ::-1]], 2) @ perturbation_masks
        )
        keys = self._keys(slots)[..., None] + key_deltas
        order = np.argsort(costs.reshape(len(queries), -1), axis=1, kind="stable")
        probed_keys = np.take_along_axis(
            keys.reshape(len(queries), -1), order[:, : self.probes - 1], 1
        )
        return np.pad(probed_keys, ((0, 0), (1, 0)), constant_values=_OUTLIER_BUCKET)

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("nd,thd->nth", points, self.directions) + self.shifts

    def _multipliers(self) -> np.ndarray:
        count = self.shifts.size + self.tables
        return (
            mix64(np.arange(1, count + 1, dtype=np.uint64))
            .view(np.int64)
            .reshape(self.tables, -1)
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Compute bucket keys linearly from slots, so an adjacent slot's key takes one addition."""
        multipliers = self._multipliers()
        return multipliers[:, 0] + (slots.astype(np.int64) * multipliers[:, 1:]).sum(
            axis=2
        )


@cache
def perturbations(hashes: int) -> np.ndarray:
    """Return the most likely perturbation sets as 0/1 boundary masks, starting with the empty set.

    Boundaries are indexed by distance from the query, so ``b`` and ``2 * hashes - 1 - b`` are
    opposite sides of the same slot. A valid set never contains both.
    """
    num_boundaries = 2 * hashes
    expected_costs = ((np.arange(num_boundaries) + 1) / (num_boundaries + 1)) ** 2
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))] if hashes else []
    while heap and len(valid_sets) < _PERTURBATIONS:
        _, boundaries = heapq.heappop(heap)
        if all(
            num_boundaries - 1 - boundary not in boundaries for boundary in boundaries
        ):
            valid_sets.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < num_boundaries:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(np.arange(num_boundaries), boundaries) for boundaries in valid_sets],
        np.int64,
    )


def _is_outside_radius(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.linalg.norm(vectors / radius, axis=1) > 1 + 1e-9


def _lift_rows(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _lift_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )
