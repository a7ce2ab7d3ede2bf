"""Tests for clock-driven session timeouts and their correction by late-arriving events."""

import threading
import time
from datetime import timedelta

import pytest

from tests.builders import NOW, at, write_input_file, make_dataframe
from tests.compare import assert_tables_equal, run_duckdb_query, collect_tuples
from touchline.catalog import JOBS
from touchline.operators import timeouts
from touchline.plans.sql import load_statement
from touchline.sources.tables import Batch
from touchline.streaming.jobs import SHUTDOWN, TriggerConfig
from touchline.streaming.timeouts import SESSION_TIMEOUTS, SessionTimeoutTracker


def read_silence_intervals(df):
    """Return the start and end of each inactivity interval, in seconds relative to ``NOW``."""
    return [
        tuple(ts and (ts - NOW).total_seconds() for ts in row)
        for row in sorted(collect_tuples(df, "last_seen_at", "resumed_at"))
    ]


@pytest.fixture
def act(spark, store):
    """Return a function that restarts the tracker at a given time with (second, subtype) events."""
    batch_ids = iter(range(100))

    def run_tracker(now_seconds, *events):
        tracker = SessionTimeoutTracker(store, lambda: at(now_seconds))
        if events:
            values = [(at(second), "session", subtype) for second, subtype in events]
            columns = "ts engagement_type engagement_subtype"
            batch = Batch("stream", next(batch_ids))
            tracker.take(
                make_dataframe(spark, "engagement_events", columns, *values), batch
            )
        else:
            tracker.tick()
        return read_silence_intervals(tracker.read())

    return run_tracker


def test_clock_triggers_timeouts_and_late_events_correct_them(act):
    assert act(0, (0, "join")) == []
    assert act(299.999) == []
    assert act(300) == [(0, None)]
    assert act(1000, (900, "heartbeat")) == [(0, 900)]
    assert act(1000, (300, "heartbeat")) == [(300, 900)]
    assert act(1000, (600, "heartbeat"), (600, "heartbeat")) == []
    assert act(1200) == act(0) == [(900, None)]


def test_late_leave_event_retracts_timeouts_until_reconnect(act):
    heartbeats = [(second, "heartbeat") for second in (0, 1000, 90_000)]
    assert act(100_000, *heartbeats) == [(0, 1000), (1000, 90_000), (90_000, None)]
    assert act(100_000, (10, "leave"), (10, "join")) == []
    assert act(100_000, (89_999, "reconnect")) == [(90_000, None)]


def test_reruns_with_advancing_clock_and_no_new_rows_match_batch_query(
    spark, sample_dir, store
):
    job, counts = JOBS["stream_session_timeouts"], []
    for second in (-20 * 86_400, -1800, 0):
        timeouts_df = job(spark, sample_dir, out_dir=store.root, now=at(second))
        counts.append(timeouts_df.count())
    assert counts == sorted(set(counts))
    assert_tables_equal(
        timeouts_df,
        run_duckdb_query(sample_dir, load_statement("stream_session_timeouts")),
    )
    assert store.table(SESSION_TIMEOUTS).scan().count() == counts[-1]


def test_running_stream_reports_timeout_without_new_input(spark, inbox, store):
    def stop_once_reported():
        deadline = time.monotonic() + 120
        while (
            store.table(SESSION_TIMEOUTS).read().isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        SHUTDOWN.set()

    write_input_file(inbox, "engagement_events", [{"ts": at(-297)}])
    assert JOBS["stream_session_timeouts"](spark, inbox, out_dir=store.root).isEmpty()
    shutdown_thread = threading.Thread(target=stop_once_reported)
    shutdown_thread.start()
    try:
        trigger_config = TriggerConfig(flush_interval=timedelta(milliseconds=500))
        timeouts_df = JOBS["stream_session_timeouts"](
            spark, inbox, out_dir=store.root, pace=trigger_config
        )
    finally:
        shutdown_thread.join()
        SHUTDOWN.clear()
    assert read_silence_intervals(timeouts_df) == [(-297, None)]
    assert not store.table(SESSION_TIMEOUTS).leftovers()


def test_shared_session_aggregates_to_one_row_per_five_minutes(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "'m' AS match_id",
        "'guest' AS user_id",
        "'' AS session_id",
        "'click' AS engagement_type",
        "'' AS engagement_subtype",
        "timestamp_millis(id * 3) AS ts",
    )
    slots_df = timeouts.activity_slots(events_df)
    assert (
        slots_df.count() == 10 and timeouts.session_timeouts(slots_df, NOW).count() == 1
    )
