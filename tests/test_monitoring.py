"""Test metric series against hand-computed values and dashboards against standalone queries."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import NOW, at, make_dataframe
from tests.compare import assert_rows_equal, run_duckdb_query, collect_tuples
from touchline.operators import alerts
from touchline.operators.dashboards import DASHBOARDS
from touchline.operators.series import (
    bucket_quantiles,
    compute_counter_increases,
    select_series,
    values_over_time,
)
from touchline.plans import monitoring
from touchline.plans.sql import load_statement

MINUTE = timedelta(minutes=1)


def make_series_df(spark, *samples):
    sample_rows = [(at(second), float(value)) for second, value in samples]
    return select_series(
        make_dataframe(spark, "metric_samples", "ts sample_value", *sample_rows)
    )


@pytest.mark.parametrize(
    ("samples", "expected"),
    [
        pytest.param(
            [(-45, 10), (-30, 20), (-15, 5), (0, 15)], [100 / 3], id="restart"
        ),
        pytest.param(
            [(-59, 90), (-58, 95), (-57, 2), (-2, 9), (-1, 1), (0, 4)],
            [18 * 60 / 59],
            id="restarts within ticks",
        ),
        pytest.param([(-45, 1), (0, 46)], [46.0], id="not back past zero"),
        pytest.param([(-31.5, 100), (-16.5, 115)], [30.0], id="edge at 1.1 gaps"),
        pytest.param([(-60, 1), (-30, "nan"), (0, 2)], [], id="one usable sample"),
    ],
)
def test_counter_increase_over_one_minute(spark, samples, expected):
    result = compute_counter_increases(
        make_series_df(spark, *samples), [MINUTE], NOW
    ).filter(col("eval_at") == NOW)
    assert_rows_equal(result.select("increase"), [(value,) for value in expected])


def test_linear_counter_has_constant_rate_across_time_blocks(spark):
    counter = make_series_df(
        spark, *((second, 10**6 + 2 * second) for second in range(-9000, 1, 15))
    )
    rates = compute_counter_increases(counter, [MINUTE, 5 * MINUTE], NOW).filter(
        col("eval_at") > at(-8700)
    )
    assert [rate for (rate,) in collect_tuples(rates, "rate")] == pytest.approx(
        [2.0] * 2 * 580
    )


def test_window_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="multiple"):
        compute_counter_increases(
            make_series_df(spark, (0, 1)), [timedelta(seconds=20)], NOW
        )


def test_gauge_is_forward_filled_until_next_sample_or_lookback_expires(spark):
    gauge = values_over_time(make_series_df(spark, (-601, 1), (-600, 2), (-20, 3)), NOW)
    assert_rows_equal(
        gauge.select("eval_at", "sample_value"),
        [
            *((at(second), 2.0) for second in range(-600, -300, 15)),
            (at(-15), 3.0),
            (NOW, 3.0),
        ],
    )


def test_quantiles_from_buckets(spark):
    histograms = {
        "usual": {"0.1": 50, "0.5": 90, "+Inf": 100},
        "dipping": {"1": 60, "2": 40, "10": 100, "+Inf": 80, "junk": 999},
        "idle": {"1": 0, "+Inf": 0},
        "unbounded": {"+Inf": 5},
        "open": {"1": 5},
    }
    buckets = spark.createDataFrame(
        [
            (name, le, float(n))
            for name, counts in histograms.items()
            for le, n in counts.items()
        ],
        "name string, le string, observed double",
    )
    assert_rows_equal(
        bucket_quantiles(buckets, ["name"], {"p50": 0.5, "p70": 0.7, "p95": 0.95}),
        [
            ("usual", 0.1, 0.3, 0.5),
            ("dipping", 5 / 6, 4.0, 9.0),
            ("idle", None, None, None),
            ("unbounded", None, None, None),
        ],
    )


def test_alert_requires_full_hold_duration_and_spans_midnight(spark):
    midnight = -20 * 3600
    breach_seconds = [*range(midnight - 30, midnight + 31, 15), *range(-45, 1, 15)]
    readings = spark.createDataFrame(
        [
            ("Busy", at(second), 2.0 if second == midnight else 1.0)
            for second in breach_seconds
        ],
        "alert string, eval_at timestamp, value double",
    )
    rule = alerts.AlertRule(
        "Busy", "jobs_total", alerts.worst_series, threshold=0.5, hold=MINUTE
    )
    assert_rows_equal(
        alerts.find_fired_alerts(readings, [rule]),
        [("Busy", at(midnight - 30), at(midnight + 30), at(midnight + 30), 2.0)],
    )


def test_two_rules_group_same_counter_by_different_labels(spark):
    samples = make_dataframe(
        spark,
        "metric_samples",
        "metric labels ts sample_value",
        *(
            (
                "jobs_total",
                f'{{"status": "{status}"}}',
                at(second),
                rate * (second + 1000.0),
            )
            for status, rate in (("200", 3), ("503", 1))
            for second in range(-300, 1, 15)
        ),
    )
    rules = [
        alerts.AlertRule(
            "Failing", "jobs_total", alerts.server_error_share, 0.0, MINUTE, by="status"
        ),
        alerts.AlertRule("Busy", "jobs_total", alerts.worst_series, 0.0, MINUTE),
    ]
    latest = alerts.readings(samples, NOW, rules).filter(col("eval_at") == NOW)
    assert_rows_equal(
        latest.select("alert", "value"), [("Failing", 0.25), ("Busy", 900.0)]
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def refreshed(request, spark, tmp_path_factory):
    data_dir = request.getfixturevalue(request.param)
    out_dir = tmp_path_factory.mktemp("boards")
    return (
        data_dir,
        out_dir,
        collect_tuples(
            monitoring.refresh_dashboards(spark, data_dir, out_dir=str(out_dir))
        ),
    )


def test_every_line_of_every_panel_is_written(refreshed):
    _, out_dir, points = refreshed
    lines = [
        (dashboard, panel.title, line.legend)
        for dashboard, panels in DASHBOARDS.items()
        for panel in panels
        for line in panel.lines
    ]
    assert sorted({point[:3] for point in points}) == sorted(lines)
    assert len({point[:5] for point in points}) == len(points)
    assert {path.name for path in Path(out_dir).iterdir()} == {
        f"dashboard_{d}" for d in DASHBOARDS
    }


# Each entry is (dashboard line, job, SQL selecting the label, time and value from the job's result).
EQUIVALENT_QUERIES = [
    (
        ("api", "Requests per second by path", ""),
        "counter_rate",
        "path, eval_at, per_second FROM job WHERE span_seconds = 60",
    ),
    (
        ("api", "Latency by path", "p95"),
        "histogram_quantile",
        "path, eval_at, p95_seconds FROM job",
    ),
    (
        ("overview", "Errors in total", ""),
        "total_errors",
        "'', now, total_errors FROM job",
    ),
    (
        ("proxy", "Days left on certificates", ""),
        "days_to_expiry",
        "label_text, now, days_left FROM job",
    ),
    (
        ("overview", "API health", ""),
        "latest_values",
        "label_text, now, sample_value FROM job WHERE metric = 'up' AND label_text LIKE '%job=api'",
    ),
    (
        ("store", "Events by type", ""),
        "metric_totals",
        "label_value, now, total FROM job WHERE metric = 'events_ingested_total'",
    ),
    (
        ("producer", "Errors in percent of messages", ""),
        "error_ratio",
        "'', now, error_percent FROM job WHERE ratio_name = 'producer' AND eval_at = now",
    ),
]


@pytest.mark.parametrize(
    ("line", "job", "selection"),
    EQUIVALENT_QUERIES,
    ids=[case[1] for case in EQUIVALENT_QUERIES],
)
def test_panel_matches_standalone_query(refreshed, line, job, selection):
    data_dir, _, points = refreshed
    job_sql = f"SELECT *, TIMESTAMPTZ '{NOW}' AS now FROM ({load_statement(job)})"
    expected = collect_tuples(
        run_duckdb_query(data_dir, f"WITH job AS ({job_sql}) SELECT {selection}")
    )
    last_hour = {(label, ts): value for label, ts, value in expected if ts > at(-3600)}
    assert last_hour
    actual = {point[3:5]: point[5] for point in points if point[:3] == line}
    assert actual == pytest.approx(last_hour)


def test_mean_panel_is_ratio_of_totals(refreshed):
    data_dir, _, points = refreshed
    expected = run_duckdb_query(
        data_dir,
        f"""
        WITH wanted AS (
            SELECT 'message_size_bytes_' || unnest(['sum', 'count']) AS metric, 300 AS span_seconds
        ),
        {load_statement("steps/increases")}
        SELECT sum(rate) FILTER (metric LIKE '%sum') / sum(rate) FILTER (metric LIKE '%count')
        FROM increases
        WHERE eval_at = TIMESTAMPTZ '{NOW}'""",
    )
    assert_rows_equal(
        expected, [point[5:] for point in points if point[1] == "Mean message size"]
    )


def test_gauge_panel_sums_latest_values_at_each_evaluation_time(refreshed):
    data_dir, _, points = refreshed
    expected = run_duckdb_query(
        data_dir,
        f"""
        WITH {load_statement("steps/samples")},
        readings AS (
            SELECT *, TIMESTAMPTZ '{NOW}' - to_seconds(unnest(range(0, 3600, 15))) AS eval_at
            FROM samples WHERE metric = 'proxy_open_connections'
        ),
        newest AS (
            SELECT * FROM readings WHERE ts <= eval_at AND ts > eval_at - INTERVAL 5 MINUTE
            QUALIFY row_number() OVER (PARTITION BY label_text, eval_at ORDER BY ts DESC) = 1
        )
        SELECT coalesce(labels ->> 'entrypoint', ''), eval_at, sum(sample_value)
        FROM newest
        GROUP BY ALL""",
    )
    actual = [
        point[3:] for point in points if point[1] == "Open connections by entry point"
    ]
    assert_rows_equal(expected, actual)
