"""Tests that jobs sharing a store count each input row exactly once, regardless of run order."""

from datetime import timedelta
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, write_input_file, make_uuid
from tests.compare import rows, collect_tuples
from touchline.catalog import JOBS
from touchline.operators.rollups import BY_TYPE
from touchline.plans.sql import load_statement
from touchline.sources.inputs import read_table, stream_table
from touchline.sources.layouts import ACTIVE_SESSIONS
from touchline.sources.store import DuplicateFeedError
from touchline.sources.tables import Table
from touchline.streaming.jobs import TriggerConfig
from touchline.streaming.rebuilds import UnsafeRebuildError
from touchline.streaming.rollups import API_HOURLY, ROLLUP_TABLES
from touchline.streaming.sessions import TRACKED_SESSIONS, track_sessions

DAY = 86_400

SHARED_STORE_JOBS = [
    "maintain_engagement_rollups",
    "maintain_api_hourly",
    "upsert_active_sessions",
    "track_sessions",
    "store_lifecycle",
    "approx_audience_reach",
    "engagement_per_minute",
    "apply_retention",
]


def write_input_batch(inbox, batch_index):
    """Write one expired and two unexpired input rows for each stored table."""
    timestamps = [at(-100 * DAY), at(-batch_index), at(-batch_index)]
    engagements = [
        {"event_id": make_uuid(batch_index), "user_id": str(ts), "ts": ts}
        for ts in timestamps
    ]
    write_input_file(inbox, "engagement_events", engagements)
    write_input_file(
        inbox,
        "active_sessions",
        [{"user_id": str(ts), "joined_at": ts} for ts in timestamps],
    )
    for name in ("match_events", "api_events"):
        write_input_file(inbox, name, [{"ts": ts} for ts in timestamps])


def total(store, layout, column="engagement_count"):
    return store.table(layout).read().agg(F.sum(column)).first()[0]


def list_table_files(store, layouts):
    return {
        file for layout in layouts for file in Path(store.root, layout.name).rglob("*")
    }


@pytest.mark.parametrize(
    "order", [SHARED_STORE_JOBS, SHARED_STORE_JOBS[::-1]], ids=["forwards", "backwards"]
)
def test_rows_are_counted_once_regardless_of_job_order(spark, inbox, store, order):
    for batch_index, job_names in enumerate((order[:3], order)):
        write_input_batch(inbox, batch_index)
        results = {
            name: rows(JOBS[name](spark, inbox, out_dir=store.root))
            for name in job_names
        }
    assert [total(store, layout) for layout in ROLLUP_TABLES] == [6] * 4
    assert total(store, API_HOURLY, "request_count") == 6
    assert total(store, TRACKED_SESSIONS) == 4
    assert sum(row[1] for row in results["approx_audience_reach"]) == 6
    assert [(row[1], row[3], row[5]) for row in results["store_lifecycle"]] == [
        (4, 2, 6)
    ]
    assert [row[2] for row in results["apply_retention"] if row[2]] == [4] * 4


def test_retention_does_not_modify_rollups(spark, inbox, store):
    write_input_batch(inbox, 0)
    for name in ("maintain_engagement_rollups", "maintain_api_hourly"):
        JOBS[name](spark, inbox, out_dir=store.root)
    files_before = list_table_files(store, [*ROLLUP_TABLES, API_HOURLY])
    write_input_batch(inbox, 1)
    JOBS["apply_retention"](spark, inbox, out_dir=store.root)
    assert list_table_files(store, [*ROLLUP_TABLES, API_HOURLY]) == files_before


@pytest.mark.parametrize("other", ["maintain_engagement_rollups", "apply_retention"])
def test_duplicate_feed_is_rejected(spark, inbox, tmp_path, other):
    write_input_batch(inbox, 0)
    for first_job, second_job in permutations(["stream_dedupe_engagements", other]):
        JOBS[first_job](spark, inbox, out_dir=str(tmp_path / first_job))
        with pytest.raises(DuplicateFeedError, match="count its rows again"):
            JOBS[second_job](spark, inbox, out_dir=str(tmp_path / first_job))


def test_rebuild_requires_force_to_drop_expired_partitions(spark, inbox, store):
    write_input_batch(inbox, 0)
    JOBS["store_lifecycle"](spark, inbox, out_dir=store.root)
    with pytest.raises(UnsafeRebuildError, match="no longer"):
        JOBS["engagement_by_type"](spark, f"file://{store.root}/", out_dir=store.root)
    assert total(store, BY_TYPE.layout) == 3
    JOBS["engagement_by_type"](spark, store.root, out_dir=store.root, force=True)
    assert total(store, BY_TYPE.layout) == 2


def test_rebuild_raises_when_rollup_stream_is_behind(spark, inbox, store):
    write_input_batch(inbox, 0)
    JOBS["apply_retention"](spark, inbox, out_dir=store.root)
    with pytest.raises(UnsafeRebuildError, match="behind"):
        JOBS["engagement_by_type"](spark, store.root, out_dir=store.root)


def test_failed_rebuild_does_not_mark_files_as_processed(
    spark, inbox, store, monkeypatch
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    write_input_batch(inbox, 0)
    JOBS["engagement_by_type"](spark, inbox, out_dir=store.root)
    write_input_batch(inbox, 1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(Table, "replace", crash)
        JOBS["engagement_by_type"](spark, inbox, out_dir=store.root)
    JOBS["maintain_engagement_rollups"](spark, inbox, out_dir=store.root)
    assert [total(store, layout) for layout in ROLLUP_TABLES] == [6] * 4


def test_retention_uses_latest_version_of_upserted_session(spark, inbox, store):
    for heartbeat, retained_user_day, expired_user_day in ((0, -9, -1), (1, -1, -9)):
        write_input_file(
            inbox,
            "active_sessions",
            [
                {
                    "user_id": user,
                    "joined_at": at(day * DAY),
                    "last_heartbeat": at(heartbeat),
                }
                for user, day in (
                    ("stays", retained_user_day),
                    ("goes", expired_user_day),
                )
            ],
        )
    JOBS["upsert_active_sessions"](
        spark, inbox, out_dir=store.root, pace=TriggerConfig(batch_size=1)
    )
    report = JOBS["apply_retention"](spark, store.root, out_dir=store.root)
    assert rows(report, "rows_kept", "rows_expired") == [(0, 1), (1, 0)]
    assert collect_tuples(store.table(ACTIVE_SESSIONS).scan(), "user_id") == [
        ("stays",)
    ]


def test_duplicate_start_does_not_stop_running_stream(spark, inbox, store):
    write_input_batch(inbox, 0)
    running_job = track_sessions(stream_table(spark, inbox, "engagement_events"), store)
    running_job.start(flush_interval=timedelta(seconds=1))
    try:
        with pytest.raises(Exception, match="already active"):
            JOBS["track_sessions"](spark, inbox, out_dir=store.root)
        assert not running_job.has_ended()
    finally:
        running_job.stop()
