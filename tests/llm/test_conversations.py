"""Tests for conversation repair. All turns are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest

from tests.llm import plain_repair
from touchline.llm import queries
from touchline.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from touchline.llm.shortest_path import find_shortest_path
from touchline.llm.turn_edits import EditCosts, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User", "agent"]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def generate_malformed_turns(seed, conv_id, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        utterance = f"t{rng.randrange(3 * count)}{rng.choice(['.', '.', '?', '! \n', '', '.\xa0'])}"
        text = rng.choice([utterance] * 8 + ["", " \t\x0b", None])
        turn = rng.choice([rng.randrange(-2, 2 * count)] * 9 + [None])
        rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice([1] * 9 + [3])
    return rows


def build_expected_report(rows):
    turns_by_id = {}
    for conv_id, turn, role, text in rows:
        turns_by_id.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return [
        (conv_id, *plain_repair.report(turns_by_id[conv_id]))
        for conv_id in sorted(turns_by_id)
    ]


def collect_repair_report(turns_df, **kwargs):
    return sorted(
        map(
            tuple,
            build_repair_report(
                repair_conversations(turns_df, **kwargs), turns_df
            ).collect(),
        )
    )


def test_edit_search_matches_brute_force_on_short_conversations():
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    for symbols in (
        s for length in range(4) for s in product("suaxSUAX", repeat=length)
    ):
        rows = [
            (n, roles[s.lower()], f"{n}" + "." * s.islower())
            for n, s in enumerate(symbols)
        ]
        expected = plain_repair.report(rows, exhaustive=True)
        assert cheapest_edits("".join(symbols), EditCosts()) == expected[5:7]
        assert plain_repair.report(rows) == expected


@pytest.mark.parametrize("seed", range(40))
def test_shortest_path_breaks_ties_lexicographically(seed):
    rng, depth = random.Random(seed), 6
    edges = [
        ((level, source), label, rng.randrange(3), (level + 1, rng.randrange(3)))
        for level, source, label in product(range(depth), range(3), "abc")
    ]
    paths = [(0, "", (0, 0))]
    for _ in range(depth):
        paths = [
            (c + w, s + x, dst)
            for c, s, node in paths
            for src, x, w, dst in edges
            if src == node
        ]
    actual = find_shortest_path(
        (0, 0),
        (depth, 0),
        lambda node: [
            (label, weight, dst) for src, label, weight, dst in edges if src == node
        ],
        lambda node: [
            (label, weight, src) for src, label, weight, dst in edges if dst == node
        ],
    )
    expected = min(((c, s) for c, s, node in paths if node == (depth, 0)), default=None)
    assert expected == (
        actual and (actual.cost, "".join(label for label, _ in actual.steps))
    )


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Who won?"),
        (1, 1, "user", "Who won?"),
        (1, 2, "user", "The home side."),
        (1, 5, "user", " "),
        (1, 6, "user", "By how much?"),
    ]
    (actual,) = repair_conversations(table(spark, rows)).collect()
    assert actual[2:8] == (2, 1, 1, 0, 4, 14)
    assert actual.audit == "KKDIKDR"
    assert [tuple(message) for message in actual.messages] == [
        ("system", "Be brief."),
        ("user", "Who won?"),
        ("assistant", ""),
        ("user", "The home side."),
        ("assistant", "By how much?"),
    ]


@pytest.mark.parametrize("part_turns", [2048, 7, 1])
def test_malformed_conversations_match_reference_for_any_part_size(spark, part_turns):
    rows = [
        row
        for key in range(150)
        for row in generate_malformed_turns(key, key, 1 + key % 30)
    ]
    assert collect_repair_report(
        table(spark, rows), part_turns=part_turns
    ) == build_expected_report(rows)


def test_splits_large_conversation_with_null_turn_numbers(spark):
    rows = [(0, None, ROLES[n % 2], f"t{n}.") for n in range(600)] + [
        (0, 1, "user", "Hi.")
    ] * 900
    turns_df = table(spark, rows + generate_malformed_turns(1, 1, 5))
    parts = (
        repair_conversations(turns_df, part_turns=50).filter("conv_id = 0").collect()
    )
    assert len(parts) >= 12 and max(len(part.messages) for part in parts) <= 101
    assert collect_repair_report(turns_df, part_turns=50) == build_expected_report(
        rows + generate_malformed_turns(1, 1, 5)
    )


def test_custom_costs_change_selected_edits():
    assert cheapest_edits("uu", EditCosts()) == (3, "KR")
    assert cheapest_edits("uu", EditCosts(rerole=9)) == (6, "KIKI")
    assert cheapest_edits("uu", EditCosts(delete=1)) == (2, "DD")
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_handles_long_texts_null_ids_and_column_name_collisions(spark):
    rows = [(1, 0, "user", "long " * 400_000 + "?"), (1, 1, "assistant", "Yes.")]
    turns_df = table(spark, [*rows, (None, 0, "user", "Lost.")])
    colliding_df = turns_df.selectExpr(
        "*", "1 AS part", "5 AS copies", "'x' AS audit", "0 AS count"
    )
    assert (
        collect_repair_report(colliding_df)
        == collect_repair_report(colliding_df, part_turns=1)
        == build_expected_report(rows)
    )


def test_empty_input_returns_no_rows_and_reports_zeros_for_expected_conversation(spark):
    repaired_df = repair_conversations(table(spark, []))
    assert repaired_df.collect() == []
    report_df = build_repair_report(
        repaired_df, table(spark, [(7, 0, "user", "Gone.")])
    )
    assert list(map(tuple, report_df.collect())) == [(7, *plain_repair.report([]))]


def test_repaired_sample_conversations_have_valid_role_sequences(spark, sample_dir):
    repaired_rows = queries.repaired_conversations(spark, sample_dir).collect()
    assert repaired_rows
    for row in repaired_rows:
        assert plain_repair.VALID_ROLE_SEQUENCE.fullmatch(
            plain_repair.get_role_initials(row.messages)
        )


def test_repaired_turns_are_numbered_consecutively_across_parts(spark):
    rows = [
        row
        for n, count in enumerate([1, 3, 6, 40, 90])
        for row in generate_malformed_turns(n, n, count)
    ]
    rows += [(9, 0, "user", None)]
    repaired_df = repair_conversations(table(spark, rows), part_turns=8).selectExpr(
        "*", "'extra' AS start"
    )
    actual = sorted(explode_repaired_turns(repaired_df).collect())
    for conv_id, *_, audit, digest in build_expected_report(rows):
        turns = [row for row in actual if row.conv_id == conv_id]
        transcript = "\n".join(f"{row.role}:{row.text}" for row in turns)
        assert [row.turn for row in turns] == list(range(len(turns)))
        assert hashlib.sha256(transcript.encode()).hexdigest() == digest
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in turns))
        assert sum(row.inserted for row in turns) == audit.count("I")
    assert explode_repaired_turns(repair_conversations(table(spark, []))).isEmpty()
