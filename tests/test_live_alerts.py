"""Tests for streaming alerts, including corrections for late-arriving samples."""

import pytest

from tests.builders import NOW, at, write_input_file, make_dataframe
from tests.compare import assert_tables_equal, run_duckdb_query, rows, collect_tuples
from touchline.catalog import JOBS
from touchline.operators.monitoring import PRODUCE_ERRORS_METRIC
from touchline.plans.sql import load_statement
from touchline.sources.inputs import read_table
from touchline.sources.tables import Batch
from touchline.streaming import alerts
from touchline.streaming.alerts import ALERT_STATES, AlertMonitor
from touchline.streaming.jobs import TriggerConfig

START = -3600


@pytest.fixture
def scrape(spark, store):
    """Return a function that sends producer error counter samples to a restarted ``AlertMonitor``.

    It takes (second, value) pairs and returns each alert's times (seconds since ``START``) and state.
    """
    batch_ids = iter(range(100))

    def process_samples(*samples, number=None):
        values = [
            (PRODUCE_ERRORS_METRIC, at(START + second), float(value))
            for second, value in samples
        ]
        batch = Batch("stream", next(batch_ids) if number is None else number)
        monitor = AlertMonitor(store, lambda: NOW)
        monitor.take(
            make_dataframe(spark, "metric_samples", "metric ts sample_value", *values),
            batch,
        )
        return [
            (*(ts and (ts - at(START)).total_seconds() for ts in row[:3]), row[3])
            for row in sorted(
                collect_tuples(
                    monitor.read(), "active_at", "fired_at", "ended_at", "state"
                )
            )
        ]

    return process_samples


def test_alert_transitions_from_pending_to_firing_to_resolved(scrape, store):
    assert scrape((0, 0), (15, 0)) == []
    assert scrape((30, 1)) == [(30, None, None, "pending")]
    assert scrape((89, 1)) == [(30, None, None, "pending")]
    assert scrape((90, 1)) == [(30, 90, None, "firing")]
    assert scrape((90, 1), number=3) == [(30, 90, None, "firing")]
    assert scrape((315, 1)) == [(30, 90, 315, "resolved")]
    inserted_states = store.table(ALERT_STATES).scan().filter("change = 1")
    assert rows(inserted_states, "state") == [("firing",), ("pending",), ("resolved",)]


def test_late_sample_merges_two_alerts(scrape):
    separate_alerts = [(15, 75, 300, "resolved"), (495, 555, 780, "resolved")]
    assert scrape((0, 0), (15, 1), (480, 5), (495, 6), (1200, 6)) == separate_alerts
    assert scrape((240, 2), (255, 3)) == [(15, 75, 780, "resolved")]


def test_late_sample_fires_cancelled_alert(scrape):
    assert scrape((0, 0), (270, 1), (900, 1)) == [(270, None, 300, "cancelled")]
    assert scrape((120, 0)) == [(270, 330, 420, "resolved")]


def test_late_traffic_splits_then_retracts_alert(spark, inbox, store):
    def ingest_and_count_alerts(status, instance, start, end, rate):
        labels = f'{{"status": "{status}", "instance": "{instance}"}}'
        write_input_file(
            inbox,
            "metric_samples",
            [
                {
                    "metric": "http_requests_total",
                    "labels": labels,
                    "ts": at(START + second),
                    "sample_value": second * rate,
                }
                for second in range(start, end + 1, 15)
            ],
        )
        result = JOBS["stream_alerts"](spark, inbox, out_dir=store.root)
        assert_tables_equal(
            result, run_duckdb_query(inbox, load_statement("stream_alerts"))
        )
        return result.count()

    assert ingest_and_count_alerts(500, "a", 15, 1800, 1) == 1
    assert ingest_and_count_alerts(200, "a", 720, 780, 10**6) == 2
    assert ingest_and_count_alerts(200, "b", 0, 2400, 10**6) == 0


def test_alert_state_is_evaluated_as_of_now(spark, inbox, store):
    write_input_file(
        inbox,
        "metric_samples",
        [
            {"metric": PRODUCE_ERRORS_METRIC, "ts": at(second), "sample_value": value}
            for second, value in ((-30, 0), (-15, 1), (30, 2))
        ],
    )
    states = [
        collect_tuples(
            JOBS["stream_alerts"](spark, inbox, out_dir=store.root, now=at(second)),
            "state",
        )
        for second in (0, 284, 285)
    ]
    assert states == [[("pending",)], [("firing",)], [("resolved",)]]


def test_batch_evaluates_only_samples_in_affected_windows(scrape, monkeypatch):
    def spy_readings(samples, *args, readings=alerts.alerts.readings):
        sample_counts.append(samples.count())
        return readings(samples, *args)

    sample_counts = []
    scrape(*((second, second // 5000) for second in range(-200_000, 0, 15)))
    monkeypatch.setattr(alerts.alerts, "readings", spy_readings)
    scrape((0, 0), (-100_001, -21))
    assert 0 < sum(sample_counts) < 200


def test_out_of_order_samples_produce_same_alerts_as_batch_query(
    spark, data_root, inbox
):
    source_dir = str(data_root / "sf0.1")
    shuffled = read_table(spark, source_dir, "metric_samples").repartition(4)
    shuffled.write.parquet(f"{inbox}/metric_samples.parquet")
    result = JOBS["stream_alerts"](spark, inbox, pace=TriggerConfig(batch_size=1))
    assert_tables_equal(
        result, run_duckdb_query(source_dir, load_statement("stream_alerts"))
    )
    alert_columns = ("alert", "active_at", "fired_at")
    fired = result.filter("fired_at IS NOT NULL")
    assert (
        rows(fired, *alert_columns)
        == rows(JOBS["sustained_alerts"](spark, source_dir), *alert_columns)
        != []
    )
