"""Tests for per-player engagement when event IDs are shared arbitrarily between players."""

import random
import re

from tests.builders import make_dataframe
from tests.compare import assert_rows_equal, count_processed_rows
from touchline.catalog import JOBS
from touchline.operators import links
from touchline.sources.tables import Table


def get_player_engagement(spark, events, engagements):
    ranked = links.player_engagement(
        events, engagements, make_dataframe(spark, "roster_files", "csv_text")
    )
    return ranked.select("player_id", "linked_engagements", "linked_users")


def test_nested_and_overlapping_event_ids_match_reference_counts(spark):
    rng = random.Random(0)
    ids_by_player = {
        str(n): {"all", f"half{n // 40}", f"ten{n // 10}", f"column{n % 7}", f"own{n}"}
        - {rng.choice(["all", "half1", ""])}
        for n in range(80)
    }
    event_users = [
        (event, str(rng.randrange(60)))
        for event in sorted(set().union(*ids_by_player.values()))
        for _ in range(rng.choice([0, 3, 25, 25]))
    ]
    player_events = [
        (player, event) for player, ids in ids_by_player.items() for event in ids
    ]
    result = get_player_engagement(
        spark,
        make_dataframe(spark, "match_events", "player_id event_id", *player_events),
        make_dataframe(
            spark, "engagement_events", "related_game_event_id user_id", *event_users
        ),
    )
    users_by_player = {
        player: [user for event, user in event_users if event in ids]
        for player, ids in ids_by_player.items()
    }
    assert_rows_equal(
        result,
        [
            (player, len(users), len(set(users)))
            for player, users in users_by_player.items()
        ],
    )


def test_processed_rows_scale_linearly_with_players_and_users(spark):
    processed_row_counts = []
    for num_players, num_users in ((1000, 5000), (2000, 10_000)):
        events = spark.range(num_players).selectExpr(
            "explode(array('all', string(id div 10))) AS event_id",
            "'m' AS match_id",
            "1 AS team_id",
            "string(id) AS player_id",
            "'pass' AS event_type",
        )
        engagements = spark.range(num_users).selectExpr(
            f"explode(array('all', string(id % {num_players // 10}))) AS related_game_event_id",
            "string(id) AS user_id",
        )
        result = get_player_engagement(spark, events, engagements)
        assert {row[1:] for row in result.collect()} == {(num_users + 50, num_users)}
        processed_row_counts.append(count_processed_rows(result))
    assert processed_row_counts[1] < 2.2 * processed_row_counts[0]


def test_job_scans_each_input_once_and_pushes_down_match_filter(
    spark, sample_dir, monkeypatch, capsys
):
    def explain_and_write(table, df, original_write=Table._write):
        df.explain("formatted")
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    result = JOBS["player_engagement"](spark, sample_dir, match_id="m1")
    assert not any(
        re.search("(match|engagement)_events", file) for file in result.inputFiles()
    )
    scans = [
        node for node in capsys.readouterr().out.split("\n\n") if "ReadSchema" in node
    ]
    assert sum("engagement_events" in scan for scan in scans) == 1
    (events_scan,) = (scan for scan in scans if "match_events" in scan)
    assert "EqualTo(match_id,m1)" in events_scan
