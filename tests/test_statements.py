"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_duckdb_query, collect_tuples
from touchline.catalog import JOBS
from touchline.plans.sql import list_sql_jobs, load_statement
from touchline.sources.tables import Table

# Sort columns for jobs that guarantee output order; a leading minus sign means descending.
SORT_KEYS = {
    "events_per_minute": "match_id clock_minute event_type",
    "engagement_clock_timeline": "match_id clock_minute",
    "engagement_distribution": "match_id -engagement_count",
    "reaction_breakdown": "match_id -reaction_count",
    "peak_engagement": "match_id busy_rank",
    "viewer_retention": "match_id game_minute",
    "game_event_impact": "-engagement_triggered",
    "request_rate": "-requests_per_second",
    "error_rate": "-error_rate_percent",
    "response_times": "-avg_ms",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since query planning dominates their run time.

    A job fails if the plan of any table write has a Cartesian product or a row-wise Python UDF.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    def check_plan_and_write(table, df, original_write=Table._write):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("NestedLoopJoin|CartesianProduct|EvalPython", plan)
        return original_write(table, df)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Table, "_write", check_plan_and_write)
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(results, data_dir, name):
    expected = run_duckdb_query(data_dir, load_statement(name))
    assert expected.num_rows > 0
    result = results[name].result()
    assert_tables_equal(result, expected)
    if name in SORT_KEYS:
        sort_keys = [
            (
                column.lstrip("-"),
                "descending" if column.startswith("-") else "ascending",
            )
            for column in SORT_KEYS[name].split()
        ]
        assert collect_tuples(result) == collect_tuples(result.sort_by(sort_keys))
