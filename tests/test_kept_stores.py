"""Tests for persistent stores: incremental runs and batches, and maintenance by another process."""

import json
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import plain
from tests.builders import (
    action_record,
    at,
    write_input_file,
    make_dataframe,
    match_message,
    record,
    make_uuid,
)
from tests.compare import assert_rows_equal, rows, collect_tuples
from touchline.catalog import JOBS
from touchline.operators import messages
from touchline.operators.rollups import BY_TYPE
from touchline.sources.folders import Folder
from touchline.sources.layouts import ENGAGEMENT_EVENTS
from touchline.sources.tables import Batch
from touchline.streaming.jobs import TriggerConfig
from touchline.streaming.sessions import TRACKED_SESSIONS

DAY = 86_400


def count_rows_on_disk(store, table):
    files = Path(store.root, table).rglob("*.parquet")
    return sum(pq.ParquetFile(file).metadata.num_rows for file in files)


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("publish_match_events", "match_events", lambda n: {"event_id": make_uuid(n)}),
        (
            "publish_engagements",
            "engagement_events",
            lambda n: {"event_id": make_uuid(n)},
        ),
        ("approx_audience_reach", "engagement_events", lambda n: {"ts": at(n * DAY)}),
        (
            "run_consumers",
            "topic_records",
            lambda n: record(0, match_message(), partition_id=n),
        ),
    ],
)
def test_incremental_run_ingests_new_files_once(spark, inbox, store, name, table, row):
    for run_index in range(2):
        write_input_file(inbox, table, [row(run_index)])
        result = JOBS[name](spark, inbox, out_dir=store.root)
    assert result.count() == 2
    assert rows(result) == rows(JOBS[name](spark, inbox))


def test_offsets_are_unique_and_increasing_after_batch_replay(
    spark, store, monkeypatch
):
    def publish(batch_id):
        events = make_dataframe(
            spark, "match_events", "match_id", *(f"{batch_id}-{n}" for n in range(20))
        )
        records = messages.encode_match_events(events.repartition(3))
        store.topic("events").publish(records, Batch("stream", batch_id))

    def publish_text_then_crash(*args, publish_text=Folder.publish_text):
        publish_text(*args)
        raise RuntimeError("made-up crash")

    publish(0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folder, "publish_text", publish_text_then_crash)
        publish(1)
    for batch_id in (1, 1, 2):
        publish(batch_id)
    published = sorted(
        collect_tuples(store.topic("events").read(), "record_offset", "key")
    )
    assert len(dict(published)) == 60
    assert [key[:1] for _, key in published] == [b"0"] * 20 + [b"1"] * 20 + [b"2"] * 20


@pytest.mark.parametrize(
    ("name", "table", "column", "written"),
    [
        ("upsert_active_sessions", "active_sessions", "user_id", "active_sessions"),
        ("track_sessions", "engagement_events", "user_id", "tracked_sessions"),
        ("maintain_api_hourly", "api_events", "endpoint", "api_hourly"),
        ("stream_scoreboard", "match_events", "match_id", "scoreboard"),
    ],
)
def test_single_row_batch_writes_one_row(
    spark, inbox, store, name, table, column, written
):
    for row_count in (5000, 1):
        write_input_file(inbox, table, [{column: str(i)} for i in range(row_count)])
        result = JOBS[name](spark, inbox, out_dir=store.root)
    assert result.count() == 5000
    assert count_rows_on_disk(store, written) == 5001


def test_rollups_update_on_ingest_before_and_after_rebuild(spark, inbox, store):
    for offsets in ([0], [1, 2]):
        write_input_file(inbox, "topic_records", map(action_record, offsets))
        JOBS["ingest_engagement_stream"](spark, inbox, out_dir=store.root)
        reports = ("engagement_distribution", "engagement_type_counts")
        distribution, counts = (
            collect_tuples(JOBS[name](spark, store.root)) for name in reports
        )
        assert distribution[0][:3] == counts[0] == ("m", "reaction", offsets[-1] + 1)
        JOBS["engagement_by_type"](spark, store.root, out_dir=store.root)
    assert collect_tuples(
        JOBS["approx_audience_reach"](spark, store.root), "engagements"
    ) == [(3,)]


def test_rollup_job_runs_on_consumer_loaded_store(spark, inbox, store):
    for offsets in ([0], [1, 2]):
        write_input_file(inbox, "topic_records", map(action_record, offsets))
    JOBS["ingest_engagement_stream"](
        spark, inbox, out_dir=store.root, pace=TriggerConfig(batch_size=1)
    )
    for out_dir, expected_writes in ((None, 2), (store.root, 1)):
        result = JOBS["maintain_engagement_rollups"](spark, store.root, out_dir=out_dir)
        assert collect_tuples(result, "engagement_count") == [(3,)] * 3
        assert store.table(BY_TYPE.layout).partitions().total() == expected_writes


@pytest.mark.parametrize(
    "writer", ["engagement_per_minute", "maintain_engagement_rollups"]
)
def test_peaks_from_stored_rollup_are_exact(spark, inbox, store, writer):
    actions = [{"user_id": str(n), "ts": at(n % 120)} for n in range(20_000)]
    write_input_file(inbox, "engagement_events", actions)
    JOBS[writer](spark, inbox, out_dir=store.root)
    exact, estimated = (
        JOBS["peak_engagement"](spark, store.root, estimate=estimate)
        .first()
        .unique_users
        for estimate in (False, True)
    )
    assert exact == 20_000 == pytest.approx(estimated, rel=0.05)


def test_hourly_rollup_matches_logs_after_incremental_runs(
    spark, awkward_rows, inbox, store
):
    for run_index in range(2):
        write_input_file(
            inbox, "service_logs", awkward_rows["service_logs"][run_index::2]
        )
        hourly = JOBS["logs_to_api_hourly"](spark, inbox, out_dir=store.root)
    requests_by_key = defaultdict(list)
    for row in plain.read_table_rows(inbox, "service_logs"):
        entry = plain.read(row["line"], plain.LOG_LINE_SCHEMA)
        if (
            entry
            and entry["msg"] == "request completed"
            and plain.parse_timestamp(entry["time"])
        ):
            if 100 <= entry["status"] <= 999 and entry["duration"] >= 0:
                hour = plain.parse_timestamp(entry["time"]).replace(
                    minute=0, second=0, microsecond=0
                )
                request = entry["status"] >= 400, entry["duration"] // 10**6
                requests_by_key[hour, entry["path"], entry["method"]].append(request)
    expected = []
    for key, requests in requests_by_key.items():
        error_flags, latencies = zip(*requests)
        percentiles = np.percentile(latencies, [50, 95, 99]).tolist()
        expected.append(
            (
                *key,
                len(requests),
                sum(error_flags),
                sum(latencies) / len(requests),
                *percentiles,
                max(latencies),
            )
        )
    assert_rows_equal(hourly, expected)
    assert_rows_equal(
        JOBS["maintain_api_hourly"](spark, store.root).select(hourly.columns), expected
    )


def test_expired_sessions_are_purged_from_all_files(spark, inbox, store):
    for day, user in ((-40, "old"), (-8, "long"), (0, "long"), (-1, "new"), (0, "new")):
        write_input_file(
            inbox, "engagement_events", [{"ts": at(day * DAY), "user_id": user}]
        )
    report = JOBS["store_lifecycle"](
        spark, inbox, out_dir=store.root, pace=TriggerConfig(batch_size=1)
    )
    assert collect_tuples(report) == [("m", 4, 1, 1, 2, 5)]
    assert count_rows_on_disk(store, "engagement_events") == 4
    files = Path(store.root, "tracked_sessions").rglob("*.parquet")
    assert {
        row
        for f in files
        for row in collect_tuples(pq.ParquetFile(f).read(), "user_id")
    } == {("new",)}
    retained_sessions = store.table(TRACKED_SESSIONS).read()
    assert collect_tuples(retained_sessions, "joined_at", "engagement_count") == [
        (at(-DAY), 2)
    ]
    rerun_report = JOBS["store_lifecycle"](spark, inbox, out_dir=store.root)
    assert collect_tuples(rerun_report) == [("m", 4, 0, 1, 0, 5)]


def test_retention_lists_expired_folders_and_writer_vacuums_them(spark, store):
    table = store.table(ENGAGEMENT_EVENTS)
    table.append(make_dataframe(spark, "engagement_events", "ts", at(-40 * DAY), at(0)))
    unmanaged_file = Path(store.root, "engagement_events", "notes.txt")
    unmanaged_file.write_text("not the store's")
    report = JOBS["apply_retention"](spark, store.root, out_dir=store.root)
    assert rows(report, "rows_kept", "rows_expired") == [(0, 1), (1, 0)]
    unused_folders = spark.read.json(f"{store.root}/unused_folders/write=*")
    assert [Path(row.folder).name for row in unused_folders.collect()] == [
        "ts_day=20250421"
    ]
    table.vacuum(grace=timedelta(0))
    assert (
        count_rows_on_disk(store, "engagement_events") == 1 and unmanaged_file.exists()
    )


def test_publishing_preserves_extreme_numbers_in_metadata(spark, inbox):
    payloads = [
        '{"huge": 1e400, "long": 0.12345678901234567890123}',
        '{"a": 1} and more',
    ]
    write_input_file(
        inbox, "match_events", [{"metadata": metadata} for metadata in payloads]
    )
    published = collect_tuples(
        JOBS["publish_match_events"](spark, inbox), "record_value"
    )
    actual = [
        json.loads(value, parse_float=Decimal)["metadata"] for (value,) in published
    ]
    assert sorted(actual, key=len) == [
        {"a": 1},
        json.loads(payloads[0], parse_float=Decimal),
    ]
