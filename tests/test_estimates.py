"""Tests that the approximate jobs stay within their stated error bounds of the exact results."""

import math

import pytest

from tests.compare import run_duckdb_query, collect_tuples, within_sketch_error
from touchline.plans import engagement, impact, service
from touchline.plans.sql import load_statement


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Return the largest sample (where sketches are no longer exact) or the edge-case dataset."""
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def collect_by_key(result, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:] for row in collect_tuples(result)
    }


def test_approx_viewer_retention_is_within_error_bounds(spark, data_dir):
    approx = collect_by_key(engagement.approx_viewer_retention(spark, data_dir), 2)
    exact = collect_by_key(
        run_duckdb_query(data_dir, load_statement("viewer_retention")), 2
    )
    assert approx.keys() == exact.keys()
    for (match_id, minute), (first_minute, active, initial, percent) in approx.items():
        assert active >= 1 and within_sketch_error(active, exact[match_id, minute][0])
        assert first_minute <= minute and initial == approx[match_id, first_minute][1]
        assert percent == pytest.approx(100 * active / initial)


def test_approx_audience_reach_is_within_error_bounds(spark, data_dir):
    approx = collect_by_key(engagement.approx_audience_reach(spark, data_dir), 1)
    exact = collect_by_key(
        run_duckdb_query(
            data_dir,
            """
        SELECT day, count(*) FILTER (ts::DATE = day),
            count(DISTINCT user_id) FILTER (ts::DATE = day),
            count(DISTINCT user_id) FILTER (ts::DATE > day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT ts::DATE AS day FROM engagement_events)
        JOIN engagement_events ON ts::DATE <= day
        GROUP BY day""",
        ),
        1,
    )
    assert approx.keys() == exact.keys()
    for day, (event_count, *user_counts) in approx.items():
        assert event_count == exact[day][0]
        assert all(map(within_sketch_error, user_counts, exact[day][1:]))


def test_approx_game_event_impact_is_within_error_bounds(spark, data_dir):
    approx = collect_by_key(impact.approx_game_event_impact(spark, data_dir), 2)
    exact = collect_by_key(
        run_duckdb_query(
            data_dir,
            f"""
        WITH plays AS (SELECT *, row_number() OVER () AS play_no FROM match_events),
        {load_statement("steps/responses")}
        SELECT match_id, event_type, count(DISTINCT play_no), count(user_id),
            count(DISTINCT user_id)
        FROM responses
        GROUP BY ALL""",
        ),
        2,
    )
    assert approx.keys() == exact.keys()
    for key, (event_count, pair_count, user_count) in approx.items():
        assert (event_count, pair_count) == exact[key][:2]
        assert within_sketch_error(user_count, exact[key][2]) and (user_count == 0) == (
            pair_count == 0
        )


def test_approx_response_times_are_within_error_bounds(spark, data_dir):
    approx = collect_by_key(service.approx_response_times(spark, data_dir), 2)
    exact = collect_by_key(
        run_duckdb_query(
            data_dir,
            """
        SELECT endpoint, method, list_sort(list(response_time_ms))
        FROM api_events
        GROUP BY ALL""",
        ),
        2,
    )
    assert approx.keys() == exact.keys()
    for key, (count, mean_ms, max_ms, *estimates) in approx.items():
        (values,) = exact[key]
        assert (count, mean_ms, max_ms) == pytest.approx(
            (len(values), sum(values) / count, values[-1])
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
