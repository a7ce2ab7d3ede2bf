"""Tests for the most error-prone analytics rules, with hand-computed expected results."""

import pytest

from tests.builders import NOW, at, make_dataframe, make_uuid
from tests.compare import assert_rows_equal, rows, collect_tuples
from touchline.operators import (
    audience,
    impact,
    links,
    matches,
    requests,
    rollups,
    rosters,
    sessions,
)
from touchline.operators.audit import stored_data_audit
from touchline.operators.delivery import delivery_report


def test_impact_counts_pairs_with_exclusive_window_bounds(spark):
    events_df = make_dataframe(
        spark,
        "match_events",
        "event_type game_minute ts",
        ("goal", 10, at(0)),
        ("goal", 10, at(30)),
        ("foul", 50, at(2400)),
        ("odd", 11, at(59)),
    )
    engagements_df = make_dataframe(
        spark,
        "engagement_events",
        "user_id game_minute ts",
        ("a", 10, at(0)),
        ("a", 10, at(45)),
        ("b", 11, at(120)),
        ("c", 12, at(60)),
    )
    assert collect_tuples(impact.game_event_impact(events_df, engagements_df)) == [
        ("m", "goal", 10, 3, 2),
        ("m", "odd", 11, 2, 2),
        ("m", "foul", 50, 0, 0),
    ]


def test_impact_excludes_engagements_between_windows(spark):
    events_df = make_dataframe(spark, "match_events", "ts", at(-100), at(100))
    engagements_df = make_dataframe(
        spark, "engagement_events", "user_id ts", ("a", at(20)), ("a", at(100))
    )
    assert_rows_equal(
        impact.game_event_impact(events_df, engagements_df), [("m", "pass", 0, 0, 0)]
    )


def test_engagement_is_attributed_to_latest_strictly_earlier_notable_event(spark):
    events_df = make_dataframe(
        spark,
        "match_events",
        "event_id event_type ts",
        (make_uuid(1), "goal", at(0)),
        (make_uuid(2), "injury", at(0)),
        (make_uuid(3), "pass", at(5)),
    )
    engagements_df = make_dataframe(
        spark, "engagement_events", "ts", at(0), at(10), at(119.999), at(120)
    )
    attributed_df = impact.attribute_unlinked_engagements(
        events_df, engagements_df
    ).orderBy("ts")
    assert collect_tuples(attributed_df, "game_event_id", "delay_ms") == [
        (None, None),
        (make_uuid(2), 10_000),
        (make_uuid(2), 119_999),
        (None, None),
    ]


def test_spike_threshold_is_inclusive_and_strongest_cause_is_reported(spark):
    engagements_df = make_dataframe(
        spark, "engagement_events", "game_minute", *[2] * 5, *[7] * 3, *[20] * 9
    )
    events_df = make_dataframe(
        spark, "match_events", "event_type game_minute", ("penalty", 7), ("goal", 6)
    )
    assert_rows_equal(
        impact.engagement_spikes(events_df, engagements_df),
        [("m", 7, 3, 1.0, 3.0, "goal")],
    )


def test_duplicate_events_do_not_inflate_link_counts(spark):
    events_df = make_dataframe(
        spark,
        "match_events",
        "event_id ts",
        (make_uuid(1), at(0)),
        (make_uuid(1), at(9)),
    )
    engagements_df = make_dataframe(
        spark,
        "engagement_events",
        "match_id related_game_event_id ts",
        ("m", make_uuid(1), at(2)),
        ("other", make_uuid(1), at(4)),
        ("m", make_uuid(1), at(0)),
        ("m", make_uuid(2), at(1)),
    )
    assert_rows_equal(
        links.attributed_engagement(events_df, engagements_df),
        [("m", make_uuid(1), "pass", 0, 3, 1)],
    )
    assert_rows_equal(
        links.reaction_delay(events_df, engagements_df),
        [("pass", "reaction", 3, 2, 3000.0, 3900.0)],
    )
    audit_df = stored_data_audit(engagements_df, events_df)
    assert rows(
        audit_df, "match_id", "conflicting_ids", "dangling_links", "foreign_links"
    ) == [
        ("m", 1, 1, 0),
        ("other", 0, 0, 1),
    ]


def test_viewer_retention_can_exceed_100_pct_but_cohorts_do_not_grow(spark):
    user_minutes = [("a", 3), ("b", 3), ("a", 4), ("a", 31), ("d", 31), ("e", 31)]
    engagements_df = make_dataframe(
        spark, "engagement_events", "user_id game_minute", *user_minutes
    )
    retention_df = audience.viewer_retention(engagements_df)
    assert collect_tuples(retention_df, "game_minute", "retention_pct") == [
        (3, 100),
        (4, 50),
        (31, 150),
    ]
    cohorts_df = audience.cohort_retention(engagements_df).select(
        "cohort_minute", "game_minute", "viewers"
    )
    assert_rows_equal(cohorts_df, [(0, 0, 2), (0, 15, 1), (0, 30, 1), (30, 30, 2)])


def test_merged_rollups_count_distinct_users(spark):
    def make_batch_df(*engagements):
        return make_dataframe(
            spark, "engagement_events", "user_id engagement_type", *engagements
        )

    rollup = rollups.PER_MINUTE
    rebuilt_df = rollup.rebuilt(make_batch_df(("a", "reaction"), ("a", "comment")))
    merged_df = rebuilt_df.unionByName(
        rollup.partials(make_batch_df(("a", "reaction"), ("", "reaction")))
    )
    for stored_df in (merged_df, rollup.compacted(merged_df)):
        by_minute_df = rollup.totals(stored_df, "match_id", "game_minute")
        assert_rows_equal(rollups.peak_engagement(by_minute_df), [("m", 0, 4, 2, 1)])
        by_type_df = rollup.totals(stored_df).select("engagement_type", "unique_users")
        assert_rows_equal(by_type_df, [("reaction", 2), ("comment", 1)])


def test_goal_count_excludes_own_goals_and_peak_ties_use_earliest_minute(spark):
    events_df = make_dataframe(
        spark, "match_events", "event_type ts", ("own_goal", at(61)), ("goal", at(1))
    )
    assert_rows_equal(
        matches.match_summary(events_df), [("m", 2, 1, 0, 0, at(1), at(61))]
    )
    assert_rows_equal(matches.peak_minute(events_df), [("m", at(0), 1)])


def test_running_score_counts_duplicate_goals(spark):
    goals = [
        ("goal", 2, at(9)),
        *[("goal", 1, at(1))] * 2,
        ("goal", 3, at(2)),
        ("goal", 1, at(60)),
    ]
    score_df = matches.running_score(
        make_dataframe(spark, "match_events", "event_type team_id ts", *goals)
    )
    assert rows(score_df, "goal_no", "home_score", "away_score") == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 2, 1),
        (4, 3, 1),
    ]


def test_match_progress_reports_each_interval_up_to_last_minute(spark):
    events_df = make_dataframe(
        spark, "match_events", "event_type game_minute", ("goal", 30)
    )
    engagements_df = make_dataframe(
        spark,
        "engagement_events",
        "user_id game_minute",
        ("a", 17),
        ("a", 59),
        ("b", 45),
    )
    assert_rows_equal(
        matches.match_progress(events_df, engagements_df),
        [
            ("m", 0, 0, 0, 0, 0),
            ("m", 15, 0, 0, 0, 0),
            ("m", 30, 1, 0, 1, 0),
            ("m", 45, 1, 0, 2, 1),
        ],
    )


def test_concurrent_viewers_uses_latest_session_version(spark):
    versions_df = make_dataframe(
        spark,
        "active_sessions",
        "user_id session_id device_type last_heartbeat left_at",
        ("a", "1", "mobile", at(0), None),
        ("a", "2", "tv", at(500), None),
        ("b", "3", "tv", at(-20), None),
        ("b", "3", "tv", at(-20), at(-10)),
        ("c", "4", "tv", at(-300), None),
    )
    assert_rows_equal(
        sessions.concurrent_viewers(versions_df, NOW), [("m", 1, 1, 0, 0, 1)]
    )


def test_overlapping_user_sessions_count_as_one_viewer(spark):
    versions_df = make_dataframe(
        spark,
        "active_sessions",
        "session_id joined_at left_at",
        ("1", at(0), at(120)),
        ("2", at(1), at(121)),
        ("3", at(301), at(359)),
        ("4", at(600), at(0)),
    )
    assert_rows_equal(
        sessions.concurrent_viewers_timeline(versions_df),
        [("m", at(0), 1, 1), ("m", at(60), 1, 2), ("m", at(120), 1, 1)],
    )


@pytest.mark.parametrize(
    ("back", "left_at", "seconds"), [(20, at(20), 19), (20.001, None, 39)]
)
def test_session_reopens_only_on_reconnect_strictly_after_leave(
    spark, back, left_at, seconds
):
    engagements_df = make_dataframe(
        spark,
        "engagement_events",
        "engagement_type engagement_subtype ts",
        ("session", "join", at(0.5)),
        ("session", "leave", at(20)),
        ("session", "reconnect", at(back)),
        ("click", "leave", at(40)),
    )
    columns = ("left_at", "total_watch_time_seconds", "engagement_count")
    assert collect_tuples(sessions.track_sessions(engagements_df), *columns) == [
        (left_at, seconds, 1)
    ]


def test_api_health_returns_zero_counts_and_null_rates_for_empty_window(spark):
    expired_events_df = make_dataframe(spark, "api_events", "ts", at(-3600))
    assert_rows_equal(
        requests.api_health(expired_events_df, NOW), [(0, 0, 0, 0, 0, None, None, None)]
    )


def test_upload_without_response_counts_as_error_but_not_as_call(spark):
    calls_df = make_dataframe(
        spark,
        "sender_calls",
        "status_code latency_ms event_count",
        (None, 900.0, 1),
        (None, None, 1),
        (204, 10.0, 1),
        (202, 30.0, 5),
    )
    assert_rows_equal(delivery_report(calls_df), [("m", 2, 3, 150.0, 20.0, 5, 0)])


def test_each_roster_file_is_parsed_with_its_own_header(spark):
    # Synthetic player data.
    csv_texts = [
        '\r\nNumber,Foot,"Name"\r\n07,left,"Dee, ""D"""\r\n\r\n8,,"two\nlines"',
        'Position\nGK\n""\n',
    ]
    files_df = make_dataframe(
        spark, "roster_files", "file_id csv_text", *enumerate(csv_texts)
    )
    players_df = rosters.get_roster_players(rosters.parse_roster_files(files_df))
    assert_rows_equal(
        players_df.drop("match_id", "team_id", "team_name"),
        [
            (0, 1, "player_1_07", 'Dee, "D"', "MF", 7),
            (0, 2, "player_1_8", "two\nlines", "MF", 8),
            (1, 1, "player_1_1", "Player 1", "GK", 1),
            (1, 2, "player_1_2", "Player 2", "MF", 2),
        ],
    )


def test_invalid_roster_files_are_reported_and_yield_no_players(spark):
    # Deliberately malformed roster files.
    expected_errors = {
        None: "no_text",
        "\n": "no_header",
        'Name\n"open': "malformed_csv",
        'Name\nsome"quote': "malformed_csv",
        'Name\n"a"b': "malformed_csv",
        "Name,Number\nA,1\nB": "uneven_rows",
        "Name,Number\nA, 1": "bad_number",
        "Name,Number\nA,1234567890": "bad_number",
    }
    files_df = make_dataframe(
        spark, "roster_files", "file_id csv_text", *enumerate(expected_errors)
    )
    parsed_df = rosters.parse_roster_files(files_df)
    assert rows(rosters.get_invalid_files(parsed_df), "file_id", "problem") == [
        *enumerate(expected_errors.values())
    ]
    assert rosters.get_roster_players(parsed_df).isEmpty()


def test_large_roster_file_is_not_truncated(spark):
    csv_text = "Name,Number\n" + "A,1\n" * 20_000 + '"' + 'x""' * 20_000 + '",2'
    parsed_df = rosters.parse_roster_files(
        make_dataframe(spark, "roster_files", "csv_text", csv_text)
    )
    last_player_df = rosters.get_roster_players(parsed_df).filter("shirt_number = 2")
    assert collect_tuples(last_player_df, "row_no", "player_name") == [
        (20_001, 'x"' * 20_000)
    ]


def test_player_names_come_only_from_latest_valid_roster(spark):
    csv_texts = [
        "Name,Number\nOld,1\nGone,2",
        "Name,Number\nFirst,1\nSecond,1",
        "Name,Number\nBad,x",
    ]
    files_df = make_dataframe(
        spark, "roster_files", "file_id csv_text", *enumerate(csv_texts)
    )
    events_df = make_dataframe(
        spark, "match_events", "player_id", "player_1_1", "player_1_2"
    )
    enriched_df = rosters.with_player_names(events_df, files_df)
    assert rows(enriched_df, "player_name") == [("First",), ("Unknown",)]
