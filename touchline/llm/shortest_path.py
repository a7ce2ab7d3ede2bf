"""Bidirectional Dijkstra with lexicographic tie-breaking on edge labels."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

Node = tuple[int, int]
Label = str | int

# Adjacency function that returns a node's edges as (label, cost, neighbour) tuples.
Edges = Callable[[Node], Iterable[tuple[Label, int, Node]]]


class Path(NamedTuple):
    """A path's total cost and the label and destination node of each edge."""

    cost: int
    steps: list[tuple[Label, Node]]


class _Frontier:
    """Search state for one direction. Costs below ``radius`` are final."""

    def __init__(self, origin: Node, edges: Edges):
        self.costs = {origin: 0}
        self._edges = edges
        self._heap = [(0, origin)]

    @property
    def radius(self) -> float:
        return self._heap[0][0] if self._heap else math.inf

    def advance(self) -> Iterator[Node]:
        """Pop the lowest-cost node, relax its edges and yield the neighbours whose cost improved."""
        cost, node = heapq.heappop(self._heap)
        if cost > self.costs[node]:
            return
        for _, edge_cost, neighbour in self._edges(node):
            if cost + edge_cost < self.costs.get(neighbour, math.inf):
                self.costs[neighbour] = cost + edge_cost
                heapq.heappush(self._heap, (cost + edge_cost, neighbour))
                yield neighbour


def find_shortest_path(
    start: Node, goal: Node, out_edges: Edges, in_edges: Edges
) -> Path | None:
    """Return the shortest path with the lexicographically smallest labels, or None if unreachable.

    A node's outgoing edges must have distinct labels, and every cycle must have a positive cost.
    Both searches continue after they first meet, until the sum of their radii exceeds the best
    cost. By then every shortest path contains a meeting node whose cost is known to both searches.
    """
    forward = _Frontier(start, out_edges)
    reverse = _Frontier(goal, in_edges)
    best_cost = 0 if start == goal else math.inf
    while (
        radius_sum := forward.radius + reverse.radius
    ) <= best_cost and radius_sum < math.inf:
        frontier, opposite = (
            (forward, reverse)
            if forward.radius <= reverse.radius
            else (reverse, forward)
        )
        for node in frontier.advance():
            best_cost = min(
                best_cost, frontier.costs[node] + opposite.costs.get(node, math.inf)
            )
    if best_cost == math.inf:
        return None
    shared_nodes = forward.costs.keys() & reverse.costs.keys()
    meeting_nodes = [
        node
        for node in shared_nodes
        if forward.costs[node] + reverse.costs[node] == best_cost
    ]
    prefix_nodes = _backtrack_path_nodes(meeting_nodes, forward.costs, in_edges)
    cost_to_goal = reverse.costs | {
        node: best_cost - forward.costs[node] for node in prefix_nodes
    }
    return Path(
        best_cost, list(_iter_lexicographic_path(start, goal, cost_to_goal, out_edges))
    )


def _backtrack_path_nodes(
    meeting_nodes: list[Node], costs: dict[Node, int], in_edges: Edges
) -> set[Node]:
    """Return the nodes on all shortest paths from the start to the meeting nodes."""
    visited = set(meeting_nodes)
    stack = list(meeting_nodes)
    while stack:
        node = stack.pop()
        for _, edge_cost, predecessor in in_edges(node):
            if (
                predecessor not in visited
                and costs.get(predecessor, math.inf) + edge_cost == costs[node]
            ):
                visited.add(predecessor)
                stack.append(predecessor)
    return visited


def _iter_lexicographic_path(
    node: Node, goal: Node, cost_to_goal: dict[Node, int], out_edges: Edges
) -> Iterator[tuple[Label, Node]]:
    """Yield a shortest path's steps, greedily taking the smallest label to avoid enumerating paths."""
    while node != goal:
        label, node = min(
            (label, successor)
            for label, edge_cost, successor in out_edges(node)
            if edge_cost + cost_to_goal.get(successor, math.inf) == cost_to_goal[node]
        )
        yield label, node
