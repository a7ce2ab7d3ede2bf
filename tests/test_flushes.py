"""Tests for count-based consumer flushes and consumer metrics. All messages are synthetic."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import action_record, write_input_file, match_message, record
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
    rows,
    collect_tuples,
)
from tests.crashes import crashes_after_first_publish
from touchline.catalog import JOBS
from touchline.plans.sql import load_statement
from touchline.sources.backlog import assign_flush_rounds
from touchline.sources.layouts import FLUSH_LOG, MATCH_EVENTS
from touchline.streaming.flushes import QUARANTINE
from touchline.streaming.jobs import TriggerConfig
from touchline.streaming.progress import read_progress

TWO_RECORD_FLUSHES = TriggerConfig(flush_size=2)
FLUSH_METRIC_COLUMNS = (
    "flush_no",
    "first_offset",
    "last_offset",
    "stored",
    "quarantined",
    "offset_lag",
)


def make_match_records(*offsets, **overrides):
    """Build match event records. Those whose offset ends in 7 cannot be decoded."""
    return [
        record(n, None if n % 10 == 7 else match_message(n), **overrides)
        for n in offsets
    ]


@pytest.fixture
def job(spark, inbox, store):
    return lambda name, **options: JOBS[name](
        spark, inbox, out_dir=store.root, **options
    )


def read_flush_log(store, *columns):
    return sorted(collect_tuples(store.table(FLUSH_LOG).read(), *columns))


def read_written_offsets(store):
    dfs = (store.table(layout).read() for layout in (MATCH_EVENTS, QUARANTINE))
    return sorted(
        offset for df in dfs for (offset,) in collect_tuples(df, "record_offset")
    )


def test_single_file_is_consumed_in_batches_of_500_with_accurate_lag_after_stop(
    spark, data_root, store
):
    input_dir = str(data_root / "sf0.1")
    status_df = JOBS["consume_next_batch"](spark, input_dir, out_dir=store.root)
    assert_tables_equal(
        status_df, run_duckdb_query(input_dir, load_statement("consume_next_batch"))
    )
    assert (
        len(read_written_offsets(store))
        - status_df.groupBy().sum("quarantined").first()[0]
        < 1500
    )
    lag_df = JOBS["consumer_lag"](spark, store.root)
    assert_tables_equal(lag_df, status_df.select(lag_df.columns))
    assert min(collect_tuples(lag_df.filter("topic = 'events'"), "offset_lag")) > (500,)
    source_lag_df = JOBS["consumer_lag"](spark, input_dir, store_dir=store.root)
    assert_tables_equal(source_lag_df.filter("topic LIKE 'e%'"), lag_df)

    flushes_df = JOBS["consume_with_flush_log"](spark, input_dir, out_dir=store.root)
    assert_tables_equal(
        flushes_df,
        run_duckdb_query(input_dir, load_statement("consume_with_flush_log")),
    )
    assert set(
        collect_tuples(JOBS["consumer_lag"](spark, store.root), "offset_lag")
    ) == {(0,)}
    assert JOBS["consumer_gaps"](spark, input_dir, store_dir=store.root).isEmpty()
    throughput_df = JOBS["consumer_throughput"](spark, input_dir, store_dir=store.root)
    assert throughput_df.groupBy().sum("stored").first()[0] == sum(
        map(sum, collect_tuples(flushes_df, "stored", "quarantined"))
    )
    batch_totals_df = (
        flushes_df.filter("topic = 'events'")
        .groupBy("flush_no")
        .sum("stored", "quarantined")
    )
    progress_df = read_progress(store).filter("stream = 'flush_events'")
    assert_rows_equal(
        progress_df.selectExpr("batch_no + 1", "observed.decoded", "observed.rejected"),
        collect_tuples(batch_totals_df),
    )


def test_flushes_follow_offset_order_regardless_of_gaps_files_and_row_order(
    inbox, store, job
):
    records = make_match_records(
        3, 4, 7, 17, 2**16, 2**40, 2**40 + 2
    ) + make_match_records(4, partition_id=1)
    records += [action_record(offset) for offset in range(4)] + make_match_records(
        9, topic="dead"
    )
    random.Random(0).shuffle(records)
    for file_index in range(3):
        write_input_file(inbox, "topic_records", records[file_index::3])
    flushes_df = job(
        "consume_with_flush_log",
        match_pace=TWO_RECORD_FLUSHES,
        engagement_pace=TriggerConfig(flush_size=3),
    )
    assert_rows_equal(
        flushes_df,
        [
            ("events", 0, 1, 3, 4, 2, 0, 2**40 - 2),
            ("events", 0, 2, 7, 17, 0, 2, 2**40 - 15),
            ("events", 0, 3, 2**16, 2**40, 2, 0, 2),
            ("events", 0, 4, 2**40 + 2, 2**40 + 2, 1, 0, 0),
            ("events", 1, 1, 4, 4, 1, 0, 0),
            ("engagements", 0, 1, 0, 2, 3, 0, 1),
            ("engagements", 0, 2, 3, 3, 1, 0, 0),
        ],
    )
    assert len(set(read_flush_log(store, "flush_id"))) == 7


@pytest.mark.parametrize(
    "paces",
    [(TWO_RECORD_FLUSHES, TriggerConfig()), (TriggerConfig(), TWO_RECORD_FLUSHES)],
    ids=["cut", "whole"],
)
def test_records_are_written_exactly_once_across_crashes_and_flush_size_changes(
    inbox, store, job, paces
):
    write_input_file(inbox, "topic_records", make_match_records(5, 6, 7))
    attempts = 0
    while crashes_after_first_publish(
        partial(job, "ingest_match_stream", pace=paces[attempts % 2])
    ):
        attempts += 1
    assert attempts >= 3 and read_written_offsets(store) == [5, 6, 7]
    split_flushes = [(1, 5, 6, 2, 0, 1), (2, 7, 7, 0, 1, 0)]
    single_flush = [(1, 5, 7, 2, 1, 0)]
    assert read_flush_log(store, *FLUSH_METRIC_COLUMNS) == (
        split_flushes if paces[0] == TWO_RECORD_FLUSHES else single_flush
    )


def test_flush_numbers_and_lag_continue_across_files_and_jobs(inbox, store, job):
    write_input_file(inbox, "topic_records", make_match_records(0))
    job("ingest_match_stream")
    write_input_file(inbox, "topic_records", make_match_records(1, 2, 3))
    job("consume_next_batch", match_pace=TWO_RECORD_FLUSHES)
    write_input_file(inbox, "topic_records", make_match_records(4, 5, 6))
    job("ingest_match_stream")
    assert read_flush_log(store, "flush_no", "last_offset", "offset_lag") == [
        (1, 0, 0),
        (2, 2, 1),
        (3, 3, 3),
        (4, 6, 0),
    ]
    assert read_written_offsets(store) == list(range(7))


def test_flushed_backlog_files_are_deleted(inbox, store, job):
    write_input_file(inbox, "topic_records", make_match_records(0, 1, 2))
    job("consume_with_flush_log", match_pace=TWO_RECORD_FLUSHES)
    assert not list(Path(store.root, "backlog").rglob("*.parquet"))


def test_failed_flush_is_logged_and_retried_on_restart(
    spark, inbox, store, job, one_outage
):
    write_input_file(inbox, "topic_records", make_match_records(6, 7, 8))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job("consume_with_flush_log", match_pace=TWO_RECORD_FLUSHES)
    assert collect_tuples(JOBS["consumer_lag"](spark, store.root)) == [
        ("events", 0, 8, None, 3)
    ]
    flushes_df = job("consume_with_flush_log", match_pace=TWO_RECORD_FLUSHES)
    assert rows(flushes_df, *FLUSH_METRIC_COLUMNS) == [
        (1, 6, 7, 1, 1, 1),
        (2, 8, 8, 1, 0, 0),
    ]
    assert read_flush_log(store, "flush_no", "outcome") == [
        (1, "error"),
        (1, "success"),
        (2, "success"),
    ]
    assert read_written_offsets(store) == [6, 7, 8]


def test_rerouted_flush_is_logged_under_retry_topic(inbox, store, job, one_outage):
    write_input_file(inbox, "topic_records", make_match_records(6, 7, 8))
    job("ingest_match_stream")
    assert read_flush_log(store, "topic", "outcome", "stored", "quarantined") == [
        ("events", "error", 0, 1),
        ("retry", "success", 2, 0),
    ]


def test_consumer_service_stops_mid_stream_and_resumes(inbox, store, job):
    write_input_file(
        inbox,
        "topic_records",
        make_match_records(*range(5)) + list(map(action_record, range(2))),
    )
    assert rows(job("run_consumers")) == [
        ("engagements", 0, 2, 0, 2),
        ("events", 0, 5, 0, 5),
    ]
    assert read_flush_log(store, "topic", "flush_no", "stored", "offset_lag") == [
        ("engagements", 1, 1, 1),
        ("engagements", 2, 1, 0),
        ("events", 1, 3, 2),
        ("events", 2, 2, 0),
    ]


def test_replayed_batch_is_not_logged_or_reported_twice(spark, inbox, store, job):
    write_input_file(inbox, "topic_records", make_match_records(6, 7, 8))
    metric_columns = ("stream", "batches", "decoded", "rejected")
    initial_metrics = rows(job("consumer_progress"), *metric_columns)
    assert ("consume_events", 1, 2, 1) in initial_metrics
    for commit_file in Path(store.progress_path("consume_events"), "commits").iterdir():
        commit_file.unlink()
    assert rows(job("consumer_progress"), *metric_columns) == initial_metrics
    assert read_flush_log(store, "stored", "quarantined") == [(2, 1)]
    assert len(spark.streams._jsqm.listListeners()) == 0


def test_request_log_loader_reports_progress_metrics(spark, awkward_dir, store):
    loaded_count = JOBS["load_request_log"](
        spark, awkward_dir, out_dir=store.root
    ).count()
    (progress,) = read_progress(store).collect()
    assert (
        progress.observed["decoded"] == loaded_count
        and progress.observed["rejected"] > 0
    )
    assert progress.duration_ms >= progress.handling_ms > 0


def test_large_partition_is_split_into_flush_rounds_without_single_task_sort(spark):
    records_df = spark.range(300_000).selectExpr(
        "'events' AS topic", "0L AS partition_id", "id * 3 AS record_offset"
    )
    rounds_df = assign_flush_rounds(records_df, 7000)
    assert rounds_df.filter("round != record_offset div 21000").isEmpty()
    plan = rounds_df._jdf.queryExecution().executedPlan().toString()
    offset_windows = [
        line
        for line in plan.splitlines()
        if "Window" in line and "record_offset" in line
    ]
    assert offset_windows and all("_block" in line for line in offset_windows)
