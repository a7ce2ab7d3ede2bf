"""Reference implementation of conversation repair that enumerates edits without lattice search."""

import hashlib
import re
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")


def detect_faults(rows):
    faults = []
    for index, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif any(prior_row[1:] == (role, text) for prior_row in rows[:index]):
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def get_role_initials(messages):
    return "".join(role[:1] or "?" for role, _ in messages)


def find_best_edits(rows, faults, exhaustive):
    """Return the (cost, audit, messages) of the minimum-cost repair.

    Unless ``exhaustive`` is set, each step keeps only the best candidate per final role.
    """

    def prune(paths):
        paths = sorted(
            path
            for path in paths
            if VALID_ROLE_PREFIX.fullmatch(get_role_initials(path[2]))
        )
        if exhaustive:
            return paths
        return list(
            {get_role_initials(path[2][-1:]): path for path in reversed(paths)}.values()
        )

    def add_insertions(paths):
        frontier = paths
        for _ in range(2):
            frontier = prune(
                (c + 3, a + "I", [*m, (r, "")]) for c, a, m in frontier for r in ROLES
            )
            paths = paths + frontier
        return paths

    paths = [(0, "", [])]
    for (_, role, text), fault in zip(rows, faults):
        truncation_cost = 3 * (fault == "truncated")
        edits = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            edits += [(truncation_cost, "K", [(role, text)])]
            edits += [
                (3 + truncation_cost, "R", [(new_role, text)]) for new_role in ROLES
            ]
        paths = prune(
            (c + cost, a + op_code, m + new_messages)
            for c, a, m in add_insertions(paths)
            for cost, op_code, new_messages in edits
        )
    return min(
        path
        for path in add_insertions(paths)
        if VALID_ROLE_SEQUENCE.fullmatch(get_role_initials(path[2]))
    )


def report(rows, exhaustive=False):
    """Build the repair report for one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = detect_faults(rows)
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, messages = find_best_edits(rows, faults, exhaustive)
    transcript = "\n".join(f"{role}:{text}" for role, text in messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
