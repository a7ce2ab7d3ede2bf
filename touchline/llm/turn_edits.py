"""Find the minimum-cost edits that make a sequence of turns a well-formed conversation.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant
pairs. Each node of the edit lattice holds the number of turns consumed and the state of the
edited conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

from touchline.llm.shortest_path import Node, find_shortest_path

DELETE, INSERT, KEEP, REROLE = "DIKR"

# Conversation states: no turns yet; after a system, user or assistant turn; and finished.
START, PROMPTED, ASKED, ANSWERED, CLOSED = range(5)
OPEN_STAGES = (START, PROMPTED, ASKED, ANSWERED)

# Maps each state to the expected role and the next state.
_EXPECTED_TRANSITIONS = {state: ("user", ASKED) for state in OPEN_STAGES} | {
    ASKED: ("assistant", ANSWERED)
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping is free, but retaining a ``truncated`` turn adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("every change must cost something")


def encode_turn(role: str, truncated: bool) -> str:
    """Encode a turn for the search as its role's initial, uppercased if the turn is truncated."""
    initial = role[0] if role.startswith(("s", "u", "a")) else "x"
    return initial.upper() if truncated else initial


@lru_cache(maxsize=8192)
def cheapest_edits(
    symbols: str, costs: EditCosts, first: int = START, last: int = CLOSED
) -> tuple[int, str] | None:
    """Return the minimum cost and its opcodes from state ``first`` to ``last``, or None if unreachable.

    Ties are broken alphabetically by opcode. Nothing is inserted after the last turn unless the
    conversation closes there, so segments of a conversation can be searched independently.
    """
    turn_count = len(symbols)

    def get_transitions(position: int) -> tuple:
        if 0 <= position < turn_count:
            return _get_edit_transitions(symbols[position], costs)
        return (
            _get_edit_transitions(None, costs)
            if position == turn_count and last == CLOSED
            else ()
        )

    def get_outgoing_edges(node: Node) -> list:
        position, state = node
        return [
            (opcode, cost, (position + consumed, to_state))
            for opcode, cost, from_state, to_state, consumed in get_transitions(
                position
            )
            if from_state == state
        ]

    def get_incoming_edges(node: Node) -> list:
        position, state = node
        return [
            (opcode, cost, (position - lookback, from_state))
            for lookback in (0, 1)
            for opcode, cost, from_state, to_state, consumed in get_transitions(
                position - lookback
            )
            if to_state == state and consumed == lookback
        ]

    path = find_shortest_path(
        (0, first), (turn_count, last), get_outgoing_edges, get_incoming_edges
    )
    return path and (path.cost, "".join(opcode for opcode, _ in path.steps))


def apply_edits(
    turns: Iterable[tuple[str, str]], opcodes: str, state: int
) -> Iterator[tuple[str, str]]:
    """Apply edits starting from ``state`` and yield (role, text) pairs. Inserted turns are empty."""
    turns = iter(turns)
    for opcode in opcodes:
        role, text = ("", "") if opcode == INSERT else next(turns)
        if opcode == KEEP and role.startswith("s"):
            state = PROMPTED
            yield role, text
        elif opcode != DELETE:
            expected_role, state = _EXPECTED_TRANSITIONS[state]
            yield role if opcode == KEEP else expected_role, text


@cache
def _get_edit_transitions(
    turn: str | None, costs: EditCosts
) -> tuple[tuple[str, int, int, int, int], ...]:
    """Return (opcode, cost, from state, to state, turns consumed) edges for a turn or end of input."""
    transitions = [
        (INSERT, costs.insert, state, to_state, 0)
        for state, (_, to_state) in _EXPECTED_TRANSITIONS.items()
    ]
    if turn is None:
        return (*transitions, ("", 0, START, CLOSED, 0), ("", 0, ANSWERED, CLOSED, 0))
    truncation_penalty = costs.truncated if turn.isupper() else 0
    for state, (role, to_state) in _EXPECTED_TRANSITIONS.items():
        opcode, cost = (KEEP, 0) if role[0] == turn.lower() else (REROLE, costs.rerole)
        transitions.append((opcode, cost + truncation_penalty, state, to_state, 1))
        transitions.append((DELETE, costs.delete, state, state, 1))
    if turn.lower() == "s":
        transitions.append((KEEP, truncation_penalty, START, PROMPTED, 1))
    return tuple(transitions)
