"""Tests for job side effects: JSON documents, rollup tables, retention and views."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.builders import NOW, at, write_input_file
from tests.compare import assert_tables_equal, run_duckdb_query, rows, collect_tuples
from touchline.operators.rollups import BY_TYPE
from touchline.plans import engagement, matches, storage
from touchline.plans.sql import load_statement
from touchline.sources.layouts import STORED_TABLES
from touchline.views import register_tables_and_views


@pytest.fixture
def one_match(inbox):
    write_input_file(
        inbox,
        "match_events",
        [{"event_type": "goal", "ts": at(0.5)}, {"ts": at(70)}] * 2,
    )
    write_input_file(
        inbox,
        "engagement_events",
        [
            {
                "user_id": "a",
                "game_minute": 10,
                "engagement_subtype": "cheer",
                "country_code": "BR",
            },
            {"user_id": "b", "game_minute": 10, "engagement_subtype": "boo"},
            {
                "user_id": "a",
                "game_minute": 9,
                "engagement_type": "share",
                "device_type": "tv",
            },
            {"user_id": "a", "game_minute": 100, "engagement_subtype": "boo"},
        ],
    )
    write_input_file(
        inbox, "api_events", [{"response_time_ms": 10}, {"response_time_ms": 20}]
    )
    write_input_file(inbox, "sender_calls", [{"status_code": 500}])
    return inbox


def read_json_lines(store, name):
    files = Path(store.root, name).glob("write=*/*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_match_metrics_writes_expected_document(spark, one_match, store):
    matches.match_metrics(spark, one_match, out_dir=store.root, match_id="m")
    assert read_json_lines(store, "match_metrics") == [
        {
            "matchId": "m",
            "totalEvents": 4,
            "eventsByType": {"goal": 2, "pass": 2},
            "goals": 2,
            "yellowCards": 0,
            "redCards": 0,
            "firstEventAt": "2025-05-31T20:00:00.5Z",
            "lastEventAt": "2025-05-31T20:01:10Z",
            "peakMinute": {"minute": "2025-05-31T20:00:00Z", "eventCount": 2},
            "responseTimePercentiles": {"p50": 15.0, "p95": 19.5, "p99": 19.9},
        }
    ]


def test_unknown_match_writes_no_document_and_empty_match_id_raises(
    spark, one_match, store
):
    assert matches.match_metrics(
        spark, one_match, out_dir=store.root, match_id="other"
    ).isEmpty()
    assert read_json_lines(store, "match_metrics") == []
    with pytest.raises(ValueError, match="empty"):
        matches.match_metrics(spark, one_match, match_id="")
    with pytest.raises(ValueError, match="empty"):
        register_tables_and_views(spark, one_match, NOW, match_id="")


def test_engagement_metrics_writes_expected_document(spark, one_match, store):
    engagement.engagement_metrics(spark, one_match, out_dir=store.root)
    assert read_json_lines(store, "engagement_metrics") == [
        {
            "matchId": "m",
            "totalEngagements": 4,
            "uniqueUsers": 2,
            "engagementsByType": {"reaction": 3, "share": 1},
            "engagementsBySubtype": {
                "reaction": {"boo": 2, "cheer": 1},
                "share": {"": 1},
            },
            "deviceBreakdown": {"mobile": 3, "tv": 1},
            "platformBreakdown": {"": 4},
            "countryBreakdown": {"": 3, "BR": 1},
            "peakEngagement": {
                "gameMinute": 10,
                "engagementCount": 2,
                "uniqueUsers": 2,
            },
            "engagementTimeline": [
                {"gameMinute": minute, "engagements": count, "uniqueUsers": count}
                for minute, count in ((9, 1), (10, 2), (100, 1))
            ],
        }
    ]


def test_match_report_includes_event_types_and_engagement_shares(
    spark, one_match, store
):
    matches.match_report(spark, one_match, out_dir=store.root)
    (report,) = read_json_lines(store, "match_reports")
    assert [entry["event_type"] for entry in report["top_event_types"]] == [
        "goal",
        "pass",
    ]
    shares = [
        (entry["engagement_type"], entry["percentage"])
        for entry in report["engagement_shares"]
    ]
    assert shares == [("reaction", 75.0), ("share", 25.0)]
    assert (report["home_score"], report["peak_viewers"], report["api_errors"]) == (
        2,
        2,
        1,
    )


def test_rebuild_overwrites_rollup_and_reports_run_without_raw_data(
    spark, sample_dir, one_match, store
):
    for data_dir in (sample_dir, one_match):
        engagement.engagement_by_type(spark, data_dir, out_dir=store.root)
    assert store.table(BY_TYPE.layout).partitions() == {20250531: 1}
    reactions = engagement.reaction_breakdown(spark, store.root)
    assert collect_tuples(reactions) == [("m", "boo", 2), ("m", "cheer", 1)]
    engagement.engagement_per_minute(spark, one_match, out_dir=store.root)
    assert collect_tuples(engagement.peak_engagement(spark, store.root))[0] == (
        "m",
        10,
        2,
        2,
        1,
    )


def test_retention_deletes_expired_files_and_is_idempotent(spark, awkward_dir, store):
    first_run = storage.apply_retention(spark, awkward_dir, out_dir=store.root)
    assert first_run.filter("rows_kept = 0").count() > 0
    assert not any(store.table(layout).leftovers() for layout in STORED_TABLES.values())
    second_run = storage.apply_retention(spark, awkward_dir, out_dir=store.root)
    zero = lit(0).cast("bigint")
    assert_tables_equal(
        second_run, first_run.filter("rows_kept > 0").withColumn("rows_expired", zero)
    )


def test_each_view_matches_reference_sql(spark, sample_dir):
    views = register_tables_and_views(spark, sample_dir, NOW)
    assert len(views) == 12
    for view in views:
        expected = run_duckdb_query(sample_dir, load_statement(view.removeprefix("v_")))
        assert_tables_equal(spark.sql(f"SELECT * FROM {view}"), expected)


def test_views_can_be_filtered_by_match_id(spark, awkward_dir):
    views = register_tables_and_views(spark, awkward_dir, NOW, match_id="m1")
    match_views = [view for view in views if "match_id" in spark.table(view).columns]
    match_ids = spark.sql(
        " UNION ".join(f"SELECT match_id FROM {view}" for view in match_views)
    )
    assert len(match_views) == 7
    assert rows(match_ids) == [("m1",)]
