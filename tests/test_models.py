"""Tests for model invariants, held-out quality, data leakage and degenerate training data."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import write_input_file, make_dataframe
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
    collect_tuples,
)
from touchline.models import dropoff, forecast, multipliers, personas
from touchline.plans import models
from touchline.plans.sql import load_statement
from touchline.sources.inputs import read_tables
from touchline.vocabulary import ACTION_TYPES, MAJOR_EVENT_TYPES


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def both_tables(spark, sample_dir):
    return read_tables(spark, sample_dir, "match_events", "engagement_events")


def read_output_table(store, name):
    return store.spark.read.parquet(*map(str, Path(store.root, name).glob("write=*")))


def report(store, name):
    (text,) = filter(
        None, (file.read_text() for file in Path(store.root, name).glob("w*/*.json"))
    )
    return json.loads(text)


def build_match_profiles(spark, cells):
    """Build match profiles from (match, event type, count) cells, using one game minute per cell."""
    events = [
        (match_id, event_type, minute)
        for minute, (match_id, event_type, _) in enumerate(cells)
    ]
    actions = [
        (match_id, minute)
        for minute, (match_id, _, n) in enumerate(cells)
        for _ in range(n)
    ]
    return multipliers.match_profiles(
        make_dataframe(
            spark, "match_events", "match_id event_type game_minute", *events
        ),
        make_dataframe(spark, "engagement_events", "match_id game_minute", *actions),
    ).checkpoint()


def test_fitted_totals_equal_observed_totals_per_match_and_class(
    spark, data_dir, store
):
    fitted = models.fit_event_multipliers(spark, data_dir, out_dir=store.root)
    multiplier_by_class = dict(collect_tuples(fitted, "event_class", "multiplier"))
    baselines = dict(
        collect_tuples(
            read_output_table(store, "match_baselines").filter("settled"),
            "match_id",
            "baseline",
        )
    )
    cells = collect_tuples(
        run_duckdb_query(
            data_dir,
            f"""
        WITH {load_statement("steps/minutes")}
        SELECT match_id, engagements, coalesce(
            arg_min(event_type, list_position({list(MAJOR_EVENT_TYPES)}, event_type)), 'none')
        FROM minutes LEFT JOIN match_events USING (match_id, game_minute)
        GROUP BY match_id, game_minute, engagements""",
        )
    )
    observed, expected = Counter(), Counter()
    for match_id, count, event_class in cells:
        for margin in (("match", match_id), ("class", event_class)):
            observed[margin] += count
            expected[margin] += baselines[match_id] * multiplier_by_class[event_class]
    assert multiplier_by_class["none"] == 1
    assert expected == pytest.approx(observed, rel=1e-10)
    class_sizes = Counter(event_class for _, _, event_class in cells)
    assert_rows_equal(
        fitted.drop("multiplier"),
        [(k, n, observed["class", k]) for k, n in class_sizes.items()],
    )


def test_multipliers_propagate_across_connected_matches_and_are_null_otherwise(spark):
    profiles = build_match_profiles(
        spark,
        [
            ("a", "pass", 2),
            ("a", "goal", 10),
            ("b", "goal", 1),
            ("b", "red_card", 400),
            ("c", "penalty", 3),
            ("c", "yellow_card", 6),
        ],
    )
    fit = multipliers.fit_multipliers(profiles)
    assert fit.settled
    assert_rows_equal(
        multipliers.class_multipliers(profiles, fit).select(
            "event_class", "multiplier"
        ),
        [
            ("none", 1.0),
            ("goal", 5.0),
            ("red_card", 2000.0),
            ("penalty", None),
            ("yellow_card", None),
        ],
    )
    assert_rows_equal(
        multipliers.match_baselines(profiles, fit),
        [("a", 2.0), ("b", 0.2), ("c", None)],
    )
    assert not multipliers.fit_multipliers(profiles, max_steps=2).settled


def test_segments_are_converged_compact_and_deterministic(spark, data_dir, store):
    result = models.viewer_segments(spark, data_dir, out_dir=store.root)
    count_exprs = ", ".join(
        f"count(*) FILTER (engagement_type = '{name}')" for name in ACTION_TYPES
    )
    action_counts = dict(
        collect_tuples(
            run_duckdb_query(
                data_dir,
                f"SELECT user_id, [{count_exprs}] FROM engagement_events GROUP BY 1",
            )
        )
    )
    users, totals, segments, distances = map(
        np.array, zip(*collect_tuples(result), strict=True)
    )
    assert dict(zip(users, totals, strict=True)) == {
        u: sum(n) for u, n in action_counts.items() if any(n)
    }
    profiles = np.array([action_counts[user] for user in users]) / totals[:, None]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), segments], abs=1e-3
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-3)
    assert (distances**2).sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    expected_profiles = [
        (n, int((segments == n).sum()), *centroids[n].tolist()) for n in range(5)
    ]
    assert_rows_equal(read_output_table(store, "segment_profiles"), expected_profiles)
    assert_tables_equal(models.viewer_segments(spark, data_dir), result)


@pytest.mark.parametrize("kinds", [0, 1, 3, 6])
def test_distinct_profiles_get_own_segments_up_to_limit_despite_skew(
    spark, inbox, kinds
):
    rare = [
        {"user_id": action_type, "engagement_type": action_type}
        for action_type in ACTION_TYPES[:kinds]
    ]
    common = [
        {"user_id": f"u{n}", "engagement_type": "reaction"}
        for n in range(500 * bool(kinds))
    ]
    write_input_file(
        inbox, "engagement_events", [*rare, *common, {"engagement_type": "session"}]
    )
    segments = {
        segment
        for (segment,) in collect_tuples(
            models.viewer_segments(spark, inbox), "segment"
        )
    }
    assert segments == set(range(min(kinds, 5)))


def test_persona_classifier_beats_majority_class_baseline(spark, large_dir, store):
    result = models.persona_classifier(spark, large_dir, out_dir=store.root)
    assert_tables_equal(
        result.select("user_id", "split", "tagged_persona"),
        run_duckdb_query(
            large_dir,
            """
        SELECT user_id,
            CASE WHEN tag IS NULL THEN 'untagged' WHEN user_id SIMILAR TO '.*[0-3]' THEN 'test'
                ELSE 'train' END AS split,
            tag AS tagged_persona
        FROM (SELECT user_id, metadata ->> 'persona' AS tag FROM engagement_events)
        GROUP BY user_id, tag
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(tag) DESC, tag) = 1""",
        ),
    )
    by_split = defaultdict(list)
    for _, split, *values in collect_tuples(result):
        by_split[split].append(values)
    train_label_counts = Counter(label for label, _, _ in by_split["train"])
    accuracy = np.mean(
        [label == prediction for label, prediction, _ in by_split["test"]]
    )
    baseline = np.mean(
        [
            label == train_label_counts.most_common(1)[0][0]
            for label, _, _ in by_split["test"]
        ]
    )
    assert accuracy >= baseline + 0.2
    assert all(
        prediction in train_label_counts and 0 <= confidence <= 1
        for _, prediction, confidence in by_split["untagged"]
    )
    metrics = report(store, "persona_quality")
    assert metrics.pop("converged") and metrics.pop("iterations") > 1
    assert metrics == pytest.approx(
        {
            "test_users": len(by_split["test"]),
            "accuracy": accuracy,
            "baseline_accuracy": baseline,
        }
    )
    assert list(Path(store.root, "models", "personas").glob("*/metadata"))


def test_persona_classifier_supports_high_cardinality_labels(spark):
    tagged_users = [(f"{n}9", json.dumps({"persona": f"kind {n}"})) for n in range(130)]
    actions = make_dataframe(
        spark, "engagement_events", "user_id metadata", *tagged_users
    )
    examples = personas.build_user_examples(actions)
    sample = personas.sample_training_users(examples)
    assert (
        personas.fit(sample, personas.get_training_personas(sample))
        .stages[0]
        .numClasses
        == 130
    )


def test_persona_features_ignore_metadata(both_tables):
    _, actions = both_tables
    retagged = actions.withColumn("metadata", lit('{"persona": "other"}'))
    assert_tables_equal(
        *(
            personas.build_user_examples(df).select("user_id", "inputs")
            for df in (actions, retagged)
        )
    )


@pytest.mark.parametrize(
    ("user", "answer"), [("u9", ("fan", 1.0)), ("u0", (None, None))]
)
def test_persona_classifier_with_one_or_no_training_users(spark, inbox, user, answer):
    write_input_file(
        inbox,
        "engagement_events",
        [{"user_id": user, "metadata": '{"persona": "fan"}'}, {}],
    )
    result = models.persona_classifier(spark, inbox)
    assert_rows_equal(
        result.select("predicted_persona", "confidence"), [answer, answer]
    )


def test_forecast_beats_previous_minute_baseline(spark, large_dir, store):
    result = models.engagement_forecast(spark, large_dir, out_dir=store.root)
    assert_tables_equal(
        result.drop("predicted"),
        run_duckdb_query(
            large_dir,
            f"""
        WITH {load_statement("steps/minutes")}
        SELECT m.match_id, m.game_minute,
            if(m.match_id SIMILAR TO '.*[012]', 'test', 'train') AS split,
            m.engagements, coalesce(p.engagements, 0) AS previous_engagements
        FROM minutes m
        LEFT JOIN minutes p ON p.match_id = m.match_id AND p.game_minute = m.game_minute - 1
        WHERE m.game_minute >= 5""",
        ),
    )
    held_out = result.filter("split = 'test'").drop("match_id", "game_minute", "split")
    actual, previous, predicted = np.array(collect_tuples(held_out)).T
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - previous).mean()
    assert (predicted >= 0).all() and mae <= 0.85 * baseline_mae
    assert report(store, "forecast_quality") == pytest.approx(
        {
            "test_minutes": len(actual),
            "mean_error": mae,
            "baseline_mean_error": baseline_mae,
        }
    )


def test_forecast_features_do_not_leak_target_or_future_data(both_tables):
    events, actions = both_tables
    modified_actions = actions.filter("game_minute <= 40").union(
        actions.filter("game_minute = 40")
    )
    assert_tables_equal(
        *(
            forecast.build_minute_examples(*tables)
            .filter("game_minute = 40")
            .select("match_id", "level", "inputs")
            for tables in (
                (events, actions),
                (events.filter("game_minute <= 40"), modified_actions),
            )
        )
    )


def test_forecast_falls_back_to_previous_minute_without_training_matches(spark, inbox):
    write_input_file(inbox, "match_events", [])
    write_input_file(
        inbox,
        "engagement_events",
        [{"match_id": "m0", "game_minute": m} for m in (4, 4, 5, 7)],
    )
    result = models.engagement_forecast(spark, inbox)
    assert_rows_equal(result.select("game_minute", "predicted"), [(5, 2.0), (7, 0.0)])


def test_forecast_is_finite_with_single_training_minute(spark, inbox):
    write_input_file(inbox, "match_events", [])
    write_input_file(
        inbox, "engagement_events", [{"game_minute": 4}, {"game_minute": 5}]
    )
    assert_rows_equal(
        models.engagement_forecast(spark, inbox).select("predicted"), [(1.0,)]
    )


def test_forecast_is_not_capped_relative_to_recent_level(spark):
    examples = spark.range(20).selectExpr(
        "'m' AS match_id",
        "id AS game_minute",
        "'train' AS split",
        "0 AS engagements",
        "0 AS previous_engagements",
        "0D AS level",
        "array(double(id)) AS inputs",
        "id AS label",
    )
    scored = forecast.score(examples, forecast.fit(examples))
    assert scored.agg(F.max("predicted")).first()[0] == pytest.approx(
        np.exp(19), rel=0.01
    )


def test_dropoff_risk_ranks_dropped_viewers_higher(spark, large_dir, store):
    result = models.viewer_dropoff_model(spark, large_dir, out_dir=store.root)
    assert_tables_equal(
        result.drop("risk"),
        run_duckdb_query(
            large_dir,
            """
        SELECT match_id, user_id, if(user_id SIMILAR TO '.*[0-3]', 'test', 'train') AS split,
            count(*) FILTER (game_minute <= 30) AS early_engagements,
            NOT bool_or(game_minute >= 60) AS dropped
        FROM engagement_events
        WHERE match_id IN (SELECT match_id FROM match_events WHERE event_type = 'full_time')
        GROUP BY ALL
        HAVING early_engagements > 0""",
        ),
    )
    dropped, risk = np.array(
        collect_tuples(result.filter("split = 'test'"), "dropped", "risk")
    ).T
    roc_auc = (np.sign(risk[dropped == 1][:, None] - risk[dropped == 0]).mean() + 1) / 2
    assert roc_auc >= 0.7 and ((risk >= 0) & (risk <= 1)).all()
    assert report(store, "dropoff_quality")["roc_area"] == pytest.approx(roc_auc)
    assert report(store, "dropoff_quality")["converged"]


def test_dropoff_features_use_only_first_30_minutes(both_tables):
    events, actions = both_tables
    truncated_tables = (
        events.filter("game_minute <= 30 OR event_type = 'full_time'"),
        actions.filter("game_minute <= 30"),
    )
    assert_tables_equal(
        *(
            dropoff.build_viewer_examples(*tables).drop("dropped")
            for tables in (both_tables, truncated_tables)
        )
    )


@pytest.mark.parametrize(
    ("user", "last", "risk"), [("u9", 5, 1.0), ("u9", 70, 0.0), ("u0", 5, 0.5)]
)
def test_dropoff_with_single_class_or_no_training_viewers(
    spark, inbox, user, last, risk
):
    write_input_file(
        inbox, "match_events", [{"event_type": "full_time", "game_minute": 90}]
    )
    write_input_file(
        inbox,
        "engagement_events",
        [{"user_id": user, "game_minute": m} for m in (0, last)],
    )
    assert_rows_equal(
        models.viewer_dropoff_model(spark, inbox).select("risk"), [(risk,)]
    )
