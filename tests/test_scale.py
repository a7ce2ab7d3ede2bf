"""Query plan and hot key tests that check jobs can scale to large, skewed tables."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.builders import NOW, make_dataframe
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_tuples,
    within_sketch_error,
)
from touchline.catalog import JOBS
from touchline.operators import impact, links, matches
from touchline.operators.shaping import look_up, union_by_name

# Read-only jobs. They write nothing, so the result's query plan covers all of their work.
QUERIES = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", [*QUERIES, "configured_dashboards"])
def test_plan_has_no_cartesian_product_python_udf_or_unbounded_broadcast(
    spark, sample_dir, settings, plan_of, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert not re.search(
        "NestedLoopJoin|CartesianProduct|EvalPython|InPandas|InArrow", plan
    )
    broadcast_sources = re.findall(
        r"- BroadcastExchange.*\n(?:.*- (?:Filter|Project).*\n)*(.*)", plan
    )
    # Only top-N results or the panel definitions (a literal of bounded size) may be broadcast.
    bounded_operator = "Generate" if name == "configured_dashboards" else "TakeOrdered"
    assert all(bounded_operator in source for source in broadcast_sources)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("request_rate", "GreaterThan(ts,", "user_agent"),
        ("engagement_rate", "GreaterThan(ts,", "content"),
        ("concurrent_viewers", "GreaterThan(last_heartbeat,", "country_code"),
        ("reaction_breakdown", "EqualTo(engagement_type,reaction)", "user_id"),
        ("running_score", "EqualTo(event_type,goal)", "metadata"),
        ("counter_rate", "EqualTo(metric,http_requests_total)", None),
        ("latest_values", "GreaterThan(ts,", None),
        ("arrival_lateness", "EqualTo(topic,", "headers"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, name, pushed, unread
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    filters = re.findall("PushedFilters: .*", plan)
    schemas = re.findall("ReadSchema: .*", plan)
    assert len(filters) == len(schemas) and all(pushed in line for line in filters)
    assert unread is None or not any(unread in line for line in schemas)


@pytest.mark.parametrize(
    "name", ["counter_rate", "histogram_quantile", "sustained_alerts"]
)
def test_all_windows_over_a_series_share_one_shuffle(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert plan.count("hashpartitioning(series#") == 1
    # One scan lists the series, the other reads their samples.
    assert plan.count("ReadSchema") == 2


# For each job, the table that cannot be filtered by match_id because event links can span matches.
CROSS_MATCH_JOINS = {
    "attributed_engagement": "engagement_events",
    "player_engagement": "engagement_events",
    "stored_data_audit": "match_events",
}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if "match_id" in inspect.signature(JOBS[name]).parameters
    ],
)
def test_match_id_filter_is_pushed_down_to_scans(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir, match_id="m1"))
    unfiltered_tables = ("api_events", CROSS_MATCH_JOINS.get(name))
    scans = [node for node in plan.split("\n\n") if "ReadSchema" in node]
    filtered_scans = [
        scan
        for scan in scans
        if re.search(r"(\w+)\.parquet", scan)[1] not in unfiltered_tables
    ]
    assert filtered_scans and all(
        "EqualTo(match_id,m1)" in scan for scan in filtered_scans
    )
    with pytest.raises(ValueError, match="empty"):
        JOBS[name](spark, sample_dir, match_id="")


@pytest.mark.parametrize("name", CROSS_MATCH_JOINS)
def test_match_id_filter_preserves_cross_match_links(spark, awkward_dir, name):
    expected = JOBS[name](spark, awkward_dir).where("match_id = 'm1'")
    assert_tables_equal(JOBS[name](spark, awkward_dir, match_id="m1"), expected)


def test_lookup_uses_skew_join_for_hot_key(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    joined_df = look_up(
        skewed_df,
        spark.range(100).groupBy(col("id").alias("key")).count(),
        ["key"],
        "left",
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_consumer_gaps_avoids_low_cardinality_join_keys(spark, sample_dir, plan_of):
    join_key_counts = re.findall(
        r"Left keys \[(\d+)\]", plan_of(JOBS["consumer_gaps"](spark, sample_dir))
    )
    assert join_key_counts and min(map(int, join_key_counts)) > len(
        ("topic", "partition_id")
    )


def test_event_impact_counts_billions_of_pairs_without_materializing_them(spark):
    def make_game_minute_df(num_rows, offset_ms_expr, *columns):
        ts = f"timestamp_millis({int(NOW.timestamp()) * 1000} + {offset_ms_expr}) AS ts"
        return spark.range(num_rows).selectExpr(
            "'m' AS match_id", "7 AS game_minute", ts, *columns
        )

    events = make_game_minute_df(50_000, "id", "'pass' AS event_type")
    engagements = make_game_minute_df(
        200_000,
        "50000 + id % 60000",
        "string(id % 999) AS user_id",
        "'share' AS engagement_type",
    )
    assert_rows_equal(
        impact.game_event_impact(events, engagements), [("m", "pass", 7, 10**10, 999)]
    )


def test_running_score_counts_every_copy_of_heavily_duplicated_goal(spark):
    duplicate_goals = spark.range(100_000).selectExpr(
        "'e' AS event_id",
        "'m' AS match_id",
        "'goal' AS event_type",
        "2 AS team_id",
        "7 AS game_minute",
        "timestamp_seconds(0) AS ts",
    )
    totals = matches.running_score(duplicate_goals).agg(
        count_distinct("goal_no"), F.max("away_score")
    )
    assert_rows_equal(totals, [(100_000, 100_000)])


def test_event_id_shared_by_all_players_does_not_cause_join_explosion(spark):
    shared_id = "'shared' AS event_id"
    unique_id = "string(id) AS event_id"
    player_cols = (
        "string(id) AS match_id",
        "1 AS team_id",
        "'p' AS player_id",
        "'pass' AS event_type",
    )
    events = union_by_name(
        *(
            spark.range(50_000).selectExpr(id_expr, *player_cols)
            for id_expr in (shared_id, unique_id)
        )
    )
    engagements = spark.range(200_000).selectExpr(
        "if(id < 100000, 'shared', string(id % 50000)) AS related_game_event_id",
        "string(if(id < 150000, id % 100000, -1)) AS user_id",
    )
    ranked = links.player_engagement(
        events, engagements, make_dataframe(spark, "roster_files", "csv_text")
    )
    assert_rows_equal(
        ranked.groupBy("linked_engagements", "linked_users").count(),
        [
            (100_002, 100_001, 50_000),
        ],
    )


def test_multiple_shared_event_ids_do_not_cause_join_explosion(spark):
    player_cols = (
        "string(id) AS match_id",
        "1 AS team_id",
        "'p' AS player_id",
        "'pass' AS event_type",
    )
    id_expr = "explode(array('a', 'b', string(id div 2))) AS event_id"
    engagements = spark.range(200_000).selectExpr(
        "if(id < 100000, 'a', 'b') AS related_game_event_id",
        "string(id % 150000) AS user_id",
    )
    events = spark.range(50_000).selectExpr(id_expr, *player_cols)
    ranked = links.player_engagement(
        events, engagements, make_dataframe(spark, "roster_files", "csv_text")
    )
    grouped = ranked.groupBy("linked_engagements", "linked_users")
    assert_rows_equal(grouped.count(), [(200_000, 150_000, 50_000)])


def test_high_cardinality_event_types_do_not_cause_join_explosion(spark):
    def make_game_minute_df(num_rows, offset_ms_expr, *columns):
        ts = f"timestamp_millis({int(NOW.timestamp()) * 1000} + {offset_ms_expr}) AS ts"
        return spark.range(num_rows).selectExpr(
            "'m' AS match_id", "7 AS game_minute", ts, *columns
        )

    events = make_game_minute_df(20_000, "id % 100 * 500", "string(id) AS event_type")
    engagements = make_game_minute_df(
        50_000, "id + 1", "string(id) AS user_id", "'share' AS engagement_type"
    )
    expected = {
        str(event_type): 50_000 - event_type % 100 * 500 for event_type in range(20_000)
    }
    exact_counts = impact.game_event_impact(events, engagements)
    assert (
        dict(collect_tuples(exact_counts, "game_event_type", "users_engaged"))
        == expected
    )
    reach = collect_tuples(
        impact.event_type_reach(events, engagements), "game_event_type", "users_reached"
    )
    assert all(
        within_sketch_error(users, expected[event_type]) for event_type, users in reach
    )
