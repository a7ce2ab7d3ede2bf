"""Test that engaged user counts are exact for any event and action timing, and scale linearly."""

import random
import re
from collections import defaultdict

import pytest

from tests.builders import NOW, at, make_dataframe
from tests.compare import assert_rows_equal, count_processed_rows, count_shuffled_rows
from touchline.catalog import JOBS
from touchline.operators import impact


def compute_expected_impact(events, actions):
    actions_by_match = defaultdict(list)
    responses = defaultdict(list)
    for action in actions:
        actions_by_match[action[0]].append(action)
    for match_id, event_type, minute, event_ts in events:
        responses[match_id, event_type, minute] += [
            user_id
            for _, user_id, action_minute, action_ts in actions_by_match[match_id]
            if action_minute - minute in (0, 1)
            and 0 < (action_ts - event_ts).total_seconds() < 120
        ]
    return [(*key, len(users), len(set(users))) for key, users in responses.items()]


@pytest.mark.parametrize(
    "start", [0, -NOW.timestamp() - 400], ids=["now", "across 1970"]
)
def test_scattered_types_and_users_equal_the_plain_join(spark, start):
    rng = random.Random(start)
    events = []
    actions = []
    for match_id in range(120):
        # Use a coarse time grid with occasional microsecond jitter so many rows hit each boundary.
        step, num_steps = rng.choice(
            [(60, 8), (30, 12), (20, 45), (0.001, 400_000), (120, 6)]
        )
        for rows, num_keys in ((events, 12), (actions, 40)):
            for key in range(num_keys):
                for _ in range(rng.randint(1, 6)):
                    ts = at(start + rng.randrange(num_steps) * step)
                    ts += (at(1e-6) - NOW) * rng.choice([0, 0, 0, 1, -1])
                    rows.append(
                        (str(match_id), str(key), rng.choice([0, 0, 0, 1, 2]), ts)
                    )
    result_df = impact.game_event_impact(
        make_dataframe(
            spark, "match_events", "match_id event_type game_minute ts", *events
        ),
        make_dataframe(
            spark, "engagement_events", "match_id user_id game_minute ts", *actions
        ),
    )
    assert_rows_equal(result_df, compute_expected_impact(events, actions))


@pytest.mark.parametrize(
    ("most", "start"), [(0, 0), (0, -NOW.timestamp() - 400), (10, 0)]
)
def test_matches_naive_join_when_minutes_exceed_event_limit(
    spark, monkeypatch, most, start
):
    monkeypatch.setattr(impact, "FLAGGED_EVENTS", most)
    test_scattered_types_and_users_equal_the_plain_join(spark, start)


def test_counts_all_events_around_bitmask_limit(spark):
    events = [
        ("m", str(n % 5), minute, at(n // 2 * 7))
        for minute, num_events in enumerate([63, 64, 65, 64, 129])
        for n in range(num_events)
    ]
    actions = [("m", str(n % 41), n % 6, at(n)) for n in range(600)]
    result_df = impact.game_event_impact(
        make_dataframe(
            spark, "match_events", "match_id event_type game_minute ts", *events
        ),
        make_dataframe(
            spark, "engagement_events", "match_id user_id game_minute ts", *actions
        ),
    )
    assert_rows_equal(result_df, compute_expected_impact(events, actions))


def test_shuffled_rows_per_action_are_bounded_for_typical_match(spark, settings):
    def make_match_df(num_rows, key_column, cardinality):
        return spark.range(num_rows).selectExpr(
            "'m' AS match_id",
            f"int(id * 90 div {num_rows}) AS game_minute",
            f"string(pmod(hash(id), {cardinality})) AS {key_column}",
            f"timestamp_millis(id * 5400000 div {num_rows}) AS ts",
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_actions = 100_000
    result_df = impact.game_event_impact(
        make_match_df(900, "event_type", 8), make_match_df(num_actions, "user_id", 2000)
    )
    assert all(row.users_engaged for row in result_df.collect())
    assert count_shuffled_rows(result_df) < 4 * num_actions


# (event offsets, action offsets), in milliseconds from each event type's or user's base timestamp.
SCENARIOS = {
    "once each": ([0], [0]),
    "users pause within the types' runs": ([0, 100_000], [0, 130_000]),
    "users bridge the types' pauses": ([0, 150_000], [70_000, 170_000]),
}


@pytest.mark.parametrize("shape", SCENARIOS)
def test_processed_rows_scale_linearly_with_event_types_and_users(spark, shape):
    def make_single_minute_df(num_keys, key_column, offsets):
        base_ms_sql = f"{int(NOW.timestamp()) * 1000} + id * 60000 div {num_keys}"
        ts_sql = ", ".join(
            f"timestamp_millis({base_ms_sql} + {offset})" for offset in offsets
        )
        return spark.range(num_keys).selectExpr(
            "'m' AS match_id",
            "7 AS game_minute",
            f"string(id) AS {key_column}",
            f"explode(array({ts_sql})) AS ts",
        )

    def has_response(lag_ms):
        return any(
            0 < lag_ms + b - a < 120_000
            for a in SCENARIOS[shape][0]
            for b in SCENARIOS[shape][1]
        )

    processed_rows = []
    for num_types, num_users in ((10_000, 30_000), (20_000, 60_000)):
        result_df = impact.game_event_impact(
            make_single_minute_df(num_types, "event_type", SCENARIOS[shape][0]),
            make_single_minute_df(num_users, "user_id", SCENARIOS[shape][1]),
        )
        user_counts = {
            row.game_event_type: row.users_engaged for row in result_df.collect()
        }
        processed_rows.append(count_processed_rows(result_df))
        for type_id in range(0, num_types, num_types // 5):
            lags_ms = (
                user * 60_000 // num_users - type_id * 60_000 // num_types
                for user in range(num_users)
            )
            assert user_counts[str(type_id)] == sum(map(has_response, lags_ms))
    assert (
        processed_rows[1] < 2.2 * processed_rows[0]
        and processed_rows[1] < num_types * num_users / 20
    )


def test_scans_each_table_at_most_twice(spark, sample_dir):
    result_df = JOBS["game_event_impact"](spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert len(re.findall("FileScan", final_plan)) <= 4
