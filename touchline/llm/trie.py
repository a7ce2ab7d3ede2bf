"""Vectorized trie search for all vocabulary pieces in a batch of texts."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from touchline.llm import ragged

_CODE_POINT_BITS = 21


class Trie:
    """Maps pieces to ids. The index of each (state, character) transition is its target state."""

    def __init__(self, pieces: Mapping[str, int]):
        transitions, piece_id_by_state = {}, {}
        for piece, piece_id in pieces.items():
            state = -1
            for character in piece:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(transitions)
                )
            piece_id_by_state[state] = piece_id
        self._steps = pd.Index(list(transitions))
        self._numbers = np.array(
            [piece_id_by_state.get(state, -1) for state in range(len(transitions))]
        )

    def matches(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return all matches in the concatenated texts as three rows: start, length and piece id."""
        ends = np.repeat(ragged.lengths_to_offsets(lengths)[1:], lengths)
        starts = np.arange(len(code_points))
        states = np.full(len(code_points), -1)
        results, depth = [np.zeros((3, 0), np.int64)], 0
        while len(starts):
            transitions = states << _CODE_POINT_BITS | code_points[starts + depth]
            states = self._steps.get_indexer(transitions)
            depth = depth + 1
            starts = starts[states >= 0]
            states = states[states >= 0]
            piece_ids = self._numbers[states]
            match_indices = np.flatnonzero(piece_ids >= 0)
            results.append(
                [
                    starts[match_indices],
                    np.full(len(match_indices), depth),
                    piece_ids[match_indices],
                ]
            )
            has_next = starts + depth < ends[starts]
            starts = starts[has_next]
            states = states[has_next]
        return np.concatenate(results, axis=1)
