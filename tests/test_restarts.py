"""Tests that streaming jobs match batch results regardless of arrival order or crash point.

Rows are delivered in three shuffled batches, so most arrive late. While the job processes the
second batch, a crash is injected immediately after each of its commits in turn.
"""

import threading
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.builders import make_arrow_table, at, write_input_file, make_uuid
from tests.compare import (
    assert_tables_equal,
    run_duckdb_query,
    rows,
    collect_tuples,
    within_sketch_error,
)
from tests.crashes import crashes_after_first_publish
from touchline.catalog import JOBS
from touchline.operators import messages
from touchline.operators.rollups import ROLLUPS
from touchline.plans import live
from touchline.plans.sql import load_statement
from touchline.sources.inputs import read_table, stream_table
from touchline.sources.layouts import ENGAGEMENT_EVENTS, MATCH_EVENTS
from touchline.streaming.dedupe import dedupe_engagements
from touchline.streaming.impact import EVENT_RESPONSES, correlate_streams
from touchline.streaming.jobs import Job, TriggerConfig, run
from touchline.streaming.scoreboard import SCOREBOARD, maintain_scoreboard

NUM_BATCHES = 3

# Source tables for each streaming job.
STREAMS = {
    "match_requests_to_metrics": ["match_requests"],
    "engagement_requests_to_peaks": ["engagement_requests"],
    "engagement_topic_to_views": ["topic_records"],
    "maintain_api_hourly": ["api_events"],
    "upsert_active_sessions": ["active_sessions"],
    "track_sessions": ["engagement_events"],
    "stream_scoreboard": ["match_events"],
    "stream_active_users": ["engagement_events"],
    "stream_game_event_impact": ["match_events", "engagement_events"],
    "stream_counter_rate": ["metric_samples"],
    "stream_alerts": ["metric_samples"],
    "stream_session_timeouts": ["engagement_events"],
}


@pytest.fixture
def in_lots(spark, awkward_rows, inbox, store):
    """Provide a function that runs a job batch by batch, with crashes, and returns its final result."""

    def run_in_batches(job, tables):
        run_job = partial(job, spark, inbox, out_dir=store.root)
        for batch_index in range(NUM_BATCHES):
            for name in tables:
                write_input_file(
                    inbox, name, awkward_rows[name][batch_index::NUM_BATCHES]
                )
            if batch_index == 1:
                assert crashes_after_first_publish(run_job)
                assert not all(
                    crashes_after_first_publish(run_job) for _ in range(30)
                ), "no attempt gets any further"
            else:
                result = run_job()
        return result

    return run_in_batches


def test_consumer_ingests_records_exactly_once(in_lots, awkward_dir):
    stored = in_lots(JOBS["ingest_engagement_stream"], ["topic_records"])
    records = plain.read_table_rows(
        awkward_dir, "topic_records", "topic = 'engagements'"
    )
    expected = [row[:2] for row in map(plain.stored_engagement, records) if row]
    assert sorted(collect_tuples(stored, "partition_id", "record_offset")) == sorted(
        expected
    )


def test_rollups_count_rows_once_and_compact_to_one_row_per_key(
    spark, in_lots, awkward_dir, store
):
    merged = in_lots(live.maintain_engagement_rollups, ["engagement_events"])
    engagements = read_table(spark, awkward_dir, "engagement_events")
    for rollup in ROLLUPS:
        keys = [col(name).cast("string") for name in rollup.dimensions]
        exact_counts = rollup.rebuilt(engagements).select(
            "match_id", rollup.bucket, *keys, "engagement_count", "counted_users"
        )
        expected = {row[:-1]: row[-1] for row in collect_tuples(exact_counts)}
        actual = collect_tuples(
            merged.filter(col("rollup_name") == rollup.name).drop("rollup_name")
        )
        assert len(actual) == len(expected) == store.table(rollup.layout).read().count()
        assert all(within_sketch_error(row[-1], expected[row[:-1]]) for row in actual)


def test_deduplication_keeps_one_input_row_per_event_id(in_lots, awkward_rows):
    deduped_rows = collect_tuples(
        in_lots(live.stream_dedupe_engagements, ["engagement_events"])
    )
    input_rows = set(
        collect_tuples(
            make_arrow_table("engagement_events", awkward_rows["engagement_events"])
        )
    )
    assert set(deduped_rows) <= input_rows
    assert sorted(row[0] for row in deduped_rows) == sorted(
        {row[0] for row in input_rows}
    )


def test_deduplication_writes_one_file_per_day_not_per_state_partition(
    spark, sample_dir, store
):
    deduped_df = live.stream_dedupe_engagements(spark, sample_dir, out_dir=store.root)
    assert len(deduped_df.inputFiles()) == len(
        store.table(ENGAGEMENT_EVENTS).partitions()
    )


def test_watermark_bounds_deduplication_state(spark, inbox, store):
    for seconds in ([0, 1], [2], [9000], [9001]):
        records = [
            {"event_id": make_uuid(1 if second == 9000 else 0), "ts": at(second)}
            for second in seconds
        ]
        write_input_file(inbox, "engagement_events", records)
        engagements = stream_table(spark, inbox, "engagement_events")
        run(dedupe_engagements(engagements, store, horizon=timedelta(minutes=10)))
    assert rows(store.table(ENGAGEMENT_EVENTS).read(), "ts") == [
        (at(s),) for s in (0, 9000, 9001)
    ]
    assert list(Path(store.root).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_session_is_deduplicated_across_date_partitions(spark, inbox, store):
    for day, heartbeat in ((-1, 0), (0, 10), (-2, 5)):
        version = {"joined_at": at(day * 86_400), "last_heartbeat": at(heartbeat)}
        write_input_file(inbox, "active_sessions", [version])
    sessions = live.upsert_active_sessions(
        spark, inbox, out_dir=store.root, pace=TriggerConfig(batch_size=1)
    )
    assert collect_tuples(sessions, "joined_at", "last_heartbeat") == [(at(0), at(10))]
    assert_tables_equal(JOBS["latest_sessions"](spark, store.root), sessions)


def test_live_tables_can_stream_directly_from_topics(spark, sample_dir, store):
    JOBS["publish_match_events"](spark, sample_dir, out_dir=store.root)
    JOBS["publish_engagements"](spark, sample_dir, out_dir=store.root)
    events = messages.filter_valid_records(
        messages.decode_match_events(store.topic("events").stream())
    )
    engagements = messages.filter_valid_records(
        messages.decode_engagements(store.topic("engagements").stream())
    )
    run(
        maintain_scoreboard(events, store),
        correlate_streams(events, engagements, store),
    )
    for layout, name in (
        (SCOREBOARD, "scoreboard"),
        (EVENT_RESPONSES, "game_event_impact"),
    ):
        assert_tables_equal(
            store.table(layout).read(),
            run_duckdb_query(sample_dir, load_statement(f"stream_{name}")),
        )


def test_stop_finishes_in_flight_batch_without_starting_another(spark, inbox, store):
    for i in range(3):
        write_input_file(inbox, "match_events", [{"event_id": make_uuid(i)}])
    table = store.table(MATCH_EVENTS)
    started = threading.Event()
    released = threading.Event()

    def wait_and_append(events, batch):
        started.set()
        assert released.wait(60)
        table.append(events, batch)

    job = Job(
        "slow",
        stream_table(spark, inbox, "match_events", batch_size=1),
        wait_and_append,
        store,
    )
    job.start(flush_interval=timedelta(0))
    assert started.wait(60)
    threading.Timer(1, released.set).start()
    job.stop()
    assert job.has_ended()
    assert table.read().count() == 1
    run(job)
    assert rows(table.read(), "event_id") == [(make_uuid(i),) for i in range(3)]
