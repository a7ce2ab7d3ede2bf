"""N-best lattice decoding using a forward Viterbi pass followed by a backward A* search.

The best score from the start to each node is an exact heuristic for the backward search, so
complete paths are dequeued in score order with no wasted expansions (Nagata, 1994).
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

from touchline.llm import ragged

# An edge is (source node, score, label). Scores are integers, so ties are exact. A lattice lists
# the incoming edges of each node; every node except the first has at least one.
Edge = tuple[int, int, bytes]
Lattice = list[list[Edge]]

# Sentinel score for a path that does not exist.
NO_PATH = -(2**62)


def compute_forward_scores(lattice: Lattice) -> list[int]:
    """Return the score of the best path from the first node to each node."""
    best_scores = [0]
    for edges in lattice[1:]:
        best_scores.append(
            max([best_scores[source] + score for source, score, _ in edges])
        )
    return best_scores


def run_batched_forward_pass(
    lengths: np.ndarray, starts: np.ndarray, spans: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass over a batch of concatenated lattices, each shorter than 256 steps.

    Edge ``e`` covers ``spans[e]`` steps starting at ``starts[e]``. Scores must be non-positive.
    Returns each lattice's best and second-best scores, and a mask of the edges on the first path
    that :func:`find_n_best_paths` would return.
    """
    node_offsets = ragged.lengths_to_offsets(lengths + 1)
    lattice_ids = ragged.get_parent_indices(lengths)[starts]
    sources = starts + lattice_ids
    # A lattice has at most one edge per (start, span) key, so same-key edges never share a target.
    edge_keys = ((sources - node_offsets[lattice_ids]) << 8 | spans).astype(np.uint16)
    order = np.argsort(edge_keys, kind="stable")
    best, second_best = np.full((2, node_offsets[-1]), NO_PATH)
    best[node_offsets[:-1]], backpointers = 0, np.full(node_offsets[-1], -1)
    for edges in np.split(order, ragged.find_run_starts(edge_keys[order])[1:]):
        source, score = sources[edges], scores[edges]
        target = source + spans[edges]
        candidate = best[source] + score
        current = best[target]
        runner_up = np.maximum(
            np.minimum(candidate, current), second_best[source] + score
        )
        second_best[target] = np.maximum(second_best[target], runner_up)
        best[target] = np.maximum(candidate, current)
        backpointers[target] = np.where(
            candidate > current, edges, backpointers[target]
        )
    end_nodes = node_offsets[1:] - 1
    on_best_path = np.zeros(len(starts), bool)
    edges = backpointers[end_nodes]
    while len(edges := edges[edges >= 0]):
        on_best_path[edges] = True
        edges = backpointers[sources[edges]]
    return best[end_nodes], second_best[end_nodes], on_best_path


def find_n_best_paths(lattice: Lattice, n: int) -> list[tuple[int, list[bytes]]]:
    """Return the score and labels of up to ``n`` paths from the first node to the last, best first.

    When estimates are equal, the path closest to the start is expanded first, so ties add no extra
    work and are broken deterministically.
    """
    forward_scores = compute_forward_scores(lattice)
    paths = []
    counter = 0
    queue = [(-forward_scores[-1], len(lattice) - 1, counter, 0, None)]
    while queue and len(paths) < n:
        _, node, _, suffix_score, suffix = heappop(queue)
        for source, score, label in lattice[node]:
            counter += 1
            new_score = suffix_score + score
            heappush(
                queue,
                (
                    -forward_scores[source] - new_score,
                    source,
                    counter,
                    new_score,
                    (label, suffix),
                ),
            )
        if node == 0:
            labels = []
            while suffix:
                label, suffix = suffix
                labels.append(label)
            paths.append((suffix_score, labels))
    return paths
