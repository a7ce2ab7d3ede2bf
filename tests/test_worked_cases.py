"""Tests for delivery, latency and dashboard reports against hand-computed expected results."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import (
    NOW,
    at,
    write_input_file,
    make_engagement_payload,
    match_message,
    record,
)
from tests.compare import assert_rows_equal, rows, collect_tuples
from touchline.catalog import JOBS
from touchline.operators.dashboards import DASHBOARDS
from touchline.operators.panels import compute_panels
from touchline.operators.shaping import union_by_name
from touchline.sources.inputs import read_tables


def flush(first_offset, last_offset, seconds, outcome="success", **overrides):
    offset_range = {"first_offset": first_offset, "last_offset": last_offset}
    return offset_range | {"flushed_at": at(seconds), "outcome": outcome} | overrides


def test_consumer_metrics_with_offset_gap_and_lag(spark, inbox):
    write_input_file(
        inbox,
        "topic_records",
        [
            *(
                record(offset, b"x" * 100 * offset, ts=at(-61))
                for offset in range(1, 7)
            ),
            record(40, None, partition_id=1, ts=at(-5)),
        ],
    )
    write_input_file(
        inbox,
        "consumer_flushes",
        [
            flush(1, 2, -60.5, duration_ms=10),
            flush(2, 2, -30, duration_ms=11),
            flush(3, 3, -30, "error", duration_ms=20_000),
            flush(4, 4, -10, duration_ms=50),
        ],
    )
    lag_df = JOBS["consumer_lag"](spark, inbox)
    assert_rows_equal(lag_df, [("events", 0, 6, 4, 2), ("events", 1, 40, None, 1)])
    assert_rows_equal(
        JOBS["consumer_gaps"](spark, inbox), [("events", 0, 1, 3, 3, at(-61))]
    )
    assert_rows_equal(
        JOBS["consumer_throughput"](spark, inbox),
        [
            ("events", at(-120), 6, 3, 2, 2, 500.0, 500),
            ("events", at(-60), 1, 1, 1, 0, 51_000.0, 51_000),
        ],
    )
    successes_df = JOBS["consumer_counter_series"](spark, inbox).filter(
        "outcome = 'success'"
    )
    assert rows(successes_df, "scrape_at", "batches_total", "records_total") == [
        (at(-60), 1, 2),
        (at(-45), 1, 2),
        (at(-30), 2, 3),
        (at(-15), 2, 3),
        (at(0), 3, 4),
    ]
    latest_df = JOBS["topic_histogram_series"](spark, inbox).filter(
        col("scrape_at") == NOW
    )
    buckets = {
        row[:2]: row[2:]
        for row in collect_tuples(latest_df, "histogram", "le", "bucket_count", "total")
    }
    assert buckets["message_size_bytes", "100"] == (2, 2100.0)
    assert buckets["message_size_bytes", "500"] == (6, 2100.0)
    assert buckets["batch_rows", "1"] == (3, 5.0)
    assert [
        buckets["flush_duration_seconds", le][0] for le in ("0.01", "10", "+Inf")
    ] == [1, 3, 4]


def test_arrival_lateness_at_bucket_boundaries(spark, inbox):
    delays = (-0.001, 0, 0.999, 1, 120)
    records = [
        record(n, match_message(n), ts=at(delay)) for n, delay in enumerate(delays)
    ]
    write_input_file(
        inbox, "topic_records", [*records, record(9, match_message(timestamp="soon"))]
    )
    assert_rows_equal(
        JOBS["arrival_lateness"](spark, inbox),
        [
            ("events", "m", 5, 1, 2, 1, 1, 1000 + 0.96 * 119_000, 120_000),
        ],
    )


def test_ingest_counters_and_rejection_summary(spark, inbox):
    match_payloads = [match_message(teamId=3), match_message(teamId=0), match_message()]
    write_input_file(
        inbox,
        "match_requests",
        [
            {"request_id": n, "received_at": at(-10 * n), "body": json.dumps(payload)}
            for n, payload in enumerate(match_payloads)
        ],
    )
    engagement_payloads = [
        make_engagement_payload(user_id=user) for user in ("", ..., "a")
    ]
    write_input_file(
        inbox,
        "engagement_requests",
        [{"body": json.dumps({"events": engagement_payloads})}],
    )
    write_input_file(inbox, "topic_records", [record(0, None, topic="retry", ts=at(1))])
    assert_rows_equal(
        JOBS["rejection_summary"](spark, inbox).drop("error_message"),
        [
            ("/api/events", "teamId", 2, 2, at(-10), at(0)),
            ("/api/engagements", "user_id", 2, 1, at(0), at(0)),
        ],
    )
    assert_rows_equal(
        JOBS["ingest_counter_series"](spark, inbox),
        [
            *(
                ("events_ingested_total", "goal", at(seconds), 1)
                for seconds in (-15, 0)
            ),
            *(
                ("messages_produced_total", "events", at(seconds), 1)
                for seconds in (-15, 0)
            ),
            ("engagements_ingested_total", "reaction", at(0), 1),
            ("messages_produced_total", "engagements", at(0), 1),
            *(("dead_letter_events_total", "", at(-15 * n), 0) for n in range(240)),
        ],
    )


def test_slow_endpoints_and_latency_histograms(spark, inbox):
    calls = [("/a", 5, -3600), ("/a", 6, -60), ("/a", 30, 0), ("/b", 20, 0)]
    write_input_file(
        inbox,
        "api_events",
        [
            {"endpoint": path, "response_time_ms": ms, "ts": at(seconds)}
            for path, ms, seconds in calls
        ],
    )
    slowest = collect_tuples(JOBS["slow_endpoints"](spark, inbox).drop("method"))
    assert slowest == [("/b", 1, 20.0, 20, 1), ("/a", 2, 18.0, 30, 2)]
    series_df = JOBS["histogram_series"](spark, inbox).filter(
        "endpoint = '/a' AND le = '0.01'"
    )
    recent_df = series_df.filter(col("scrape_at") >= at(-120))
    assert_rows_equal(
        recent_df.select("scrape_at", "bucket_count", "request_count", "sum_seconds"),
        [
            (at(-120), 1, 1, 0.005),
            (at(-60), 2, 2, 0.011),
            (at(0), 2, 3, 0.041),
        ],
    )


def test_top_engagement_minute_breaks_ties_by_earliest_minute(spark, inbox):
    events = [(9, "a"), (9, "b"), (4, "a"), (4, "a"), (1, "c")]
    write_input_file(
        inbox,
        "engagement_events",
        [{"game_minute": m, "user_id": u} for m, u in events],
    )
    assert_rows_equal(JOBS["top_engagement_minute"](spark, inbox), [("m", 4, 2, 1)])


def test_configured_dashboards_evaluate_each_query_kind(spark, inbox):
    def make_counter_samples(metric, rate, **labels):
        series = {"metric": metric, "labels": json.dumps(labels)}
        scrape_seconds = range(-600, 1, 15)
        return [
            series | {"ts": at(s), "sample_value": rate * (s + 900)}
            for s in scrape_seconds
        ]

    def make_query(panel, kind, metric, **overrides):
        defaults = {
            "filter_pattern": "*",
            "span_seconds": 60,
            "factor": 1.0,
            "now_only": True,
        }
        return {"panel": panel, "kind": kind, "metric": metric} | defaults | overrides

    write_input_file(
        inbox,
        "metric_samples",
        [
            *make_counter_samples("calls", 2, code="500"),
            *make_counter_samples("calls", 6, code="5.0"),
            *make_counter_samples("errors", 1),
            {
                "metric": "ends",
                "ts": at(-100),
                "sample_value": at(3 * 86_400).timestamp(),
            },
        ],
    )
    write_input_file(
        inbox,
        "service_samples",
        [
            *make_counter_samples("took", 4, le="2"),
            *make_counter_samples("took", 4, le="+Inf"),
        ],
    )
    write_input_file(
        inbox,
        "dashboard_queries",
        [
            make_query("by code", "rate", "calls", group_label="code"),
            make_query("by code", "rate", "calls", group_label="code"),
            make_query(
                "dotted", "increase", "calls", filter_label="code", filter_pattern="?.*"
            ),
            make_query(
                "share", "ratio", "errors", divisor_metric="calls", factor=100.0
            ),
            make_query(
                "quartile", "quantile", "took", quantile_level=0.25, factor=1000.0
            ),
            make_query("days", "days_left", "ends", span_seconds=300),
            make_query("stale", "current", "ends"),
            make_query("sum", "current", "errors"),
            make_query("sum", "current", "absent", fallback=7.0),
        ],
    )
    series_df = JOBS["configured_dashboards"](spark, inbox)
    assert_rows_equal(
        series_df.select("panel", "label_value", "value"),
        [
            ("by code", "500", 2.0),
            ("by code", "5.0", 6.0),
            ("dotted", "", 360.0),
            ("share", "", 12.5),
            ("quartile", "", 500.0),
            ("days", "", 3.0),
            ("stale", "", None),
            ("sum", "", 907.0),
        ],
    )
    assert all("/dashboard_samples/" in file for file in series_df.inputFiles())


def test_empty_dashboard_queries_return_no_rows(spark, sample_dir, inbox):
    for name in ("metric_samples", "service_samples", "dashboard_queries"):
        write_input_file(inbox, name, [])
    series_df = JOBS["configured_dashboards"](spark, inbox)
    assert series_df.isEmpty()
    assert series_df.dtypes == JOBS["configured_dashboards"](spark, sample_dir).dtypes


def test_all_builtin_series_have_values_when_all_services_are_scraped(
    spark, sample_dir
):
    samples_df = union_by_name(
        *read_tables(spark, sample_dir, "metric_samples", "service_samples")
    )
    grouped_series = compute_panels(samples_df, DASHBOARDS, NOW).groupBy(
        "dashboard", "panel", "legend"
    )
    counts = collect_tuples(grouped_series.agg(F.count("value")))
    assert [series_key for *series_key, count in counts if not count] == []
