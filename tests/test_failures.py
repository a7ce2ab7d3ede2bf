"""Tests for retries, dead letters, quarantine and recovery, with synthetic messages and outages."""

import json
from pathlib import Path

import pytest

from tests import plain
from tests.builders import (
    at,
    write_input_file,
    make_dataframe,
    match_message,
    record,
    make_uuid,
)
from tests.compare import assert_rows_equal, assert_tables_equal, rows, collect_tuples
from touchline.operators import messages
from touchline.plans import ingest, topics
from touchline.sources.folders import Folder
from touchline.sources.inputs import read_table, stream_table
from touchline.sources.layouts import MATCH_EVENTS
from touchline.sources.tables import Batch
from touchline.sources.topics import FolderTopic, records_from_export
from touchline.streaming.consumers import consume_match_events
from touchline.streaming.flushes import QUARANTINE
from touchline.streaming.jobs import TriggerConfig, run
from touchline.streaming.retries import ROUTED, FailedEventRouter


def make_failed_records(spark):
    """Build one record on its first failure and one that has exhausted its three retries."""
    payloads = [
        json.dumps(match_message(n, timestamp="2025-05-31T20:00:00.000123Z"))
        for n in (0, 1)
    ]
    export_df = make_dataframe(
        spark,
        "topic_records",
        "record_offset record_value headers",
        (0, payloads[0].encode(), None),
        (1, payloads[1].encode(), '[{"key": "retry_count", "value": "Aw=="}]'),
    )
    decoded_df = messages.decode_match_events(records_from_export(export_df))
    return decoded_df.withColumn("failed_at", decoded_df.arrived_at)


def read_headers(topic):
    return [
        {h["key"]: h["value"] for h in headers}
        for (headers,) in collect_tuples(topic.read(), "headers")
    ]


def test_retry_and_dead_letter_records_have_expected_headers(spark, store):
    retry_topic = store.topic("retry")
    dead_letter_topic = store.topic("dead")
    FailedEventRouter(store, retry_topic, dead_letter_topic).route(
        make_failed_records(spark), Batch("stream", 0)
    )
    assert read_headers(retry_topic) == [
        {
            "event_type": b"goal",
            "event_id": make_uuid(0).encode(),
            "retry_count": b"\x01",
            "original_timestamp": b"2025-05-31T20:00:00.000123Z",
        }
    ]
    assert read_headers(dead_letter_topic) == [
        {
            "event_type": b"goal",
            "event_id": make_uuid(1).encode(),
            "failed_at": b"2025-05-31T20:00:00Z",
        }
    ]
    assert (
        collect_tuples(retry_topic.read(), "key")
        == collect_tuples(dead_letter_topic.read(), "key")
        == [(b"m",)]
    )


@pytest.mark.parametrize("trouble", ["missing", "down"])
def test_events_are_permanently_dead_lettered_when_retry_topic_is_unavailable(
    spark, store, tmp_path, trouble
):
    (tmp_path / "a file").touch()
    unwritable_topic = FolderTopic(spark, str(tmp_path / "a file" / "retry"), "retry")
    dead_letter_topic = store.topic("dead")
    batch = Batch("stream", 0)
    FailedEventRouter(
        store, unwritable_topic if trouble == "down" else None, dead_letter_topic
    ).route(make_failed_records(spark), batch)
    recovered_topic = store.topic("retry")
    FailedEventRouter(store, recovered_topic, dead_letter_topic).route(
        make_failed_records(spark), batch
    )
    assert dead_letter_topic.read().count() == 2
    assert recovered_topic.read().isEmpty()
    assert collect_tuples(store.table(ROUTED).read(), "destination") == [
        ("dead",),
        ("dead",),
    ]


def test_failed_batch_write_is_recovered_from_retry_topic(
    spark, inbox, store, monkeypatch
):
    def failing_append(*_):
        raise OSError("made-up outage")

    write_input_file(
        inbox, "topic_records", [record(n, match_message(n)) for n in range(3)]
    )
    records_df = records_from_export(stream_table(spark, inbox, "topic_records"))
    router = FailedEventRouter(store, store.topic("retry"), store.topic("dead"))
    table = store.table(MATCH_EVENTS)
    with monkeypatch.context() as patch:
        patch.setattr(table, "append", failing_append)
        run(*consume_match_events(records_df, store, router).jobs)
    assert table.read().isEmpty()
    run(*consume_match_events(records_df, store, router).jobs)
    run(*consume_match_events(router.retry.stream(), store, router, name="retry").jobs)
    assert rows(table.read(), "event_id", "game_minute") == [
        (make_uuid(n), 10) for n in range(3)
    ]


def test_dead_letters_contain_original_event_and_are_published_once(
    spark, data_dir, store
):
    failed_flushes = plain.read_table_rows(
        data_dir, "consumer_flushes", "outcome = 'error'"
    )
    expected = {}
    for row in plain.read_table_rows(
        data_dir, "topic_records", "topic IN ('events', 'retry')"
    ):
        position = (row["topic"], row["partition_id"], row["record_offset"])
        retry_counts = [
            value[0]
            for key, value in plain.parse_headers(row) or []
            if key == "retry_count" and value
        ]
        failure_times = [
            flush["flushed_at"]
            for flush in failed_flushes
            if (flush["topic"], flush["partition_id"]) == position[:2]
            and flush["first_offset"] <= position[2] <= flush["last_offset"]
        ]
        if (
            failure_times
            and retry_counts
            and retry_counts[0] >= 3
            and plain.stored_match_event(row)
        ):
            expected[position] = (row, min(failure_times))

    topics.dead_letters(spark, data_dir, out_dir=store.root)
    dead_letters = (
        topics.dead_letters(spark, data_dir, out_dir=store.root).toArrow().to_pylist()
    )
    assert len(dead_letters) == len(expected) > 0
    for dead_letter in dead_letters:
        row, failed_at = expected[
            dead_letter["topic"],
            dead_letter["partition_id"],
            dead_letter["record_offset"],
        ]
        envelope = json.loads(dead_letter["envelope"])
        event = envelope.pop("event")
        assert (
            plain.parse_timestamp(envelope.pop("failed_at"))
            == dead_letter["failed_at"]
            == failed_at
        )
        assert envelope == {
            k: dead_letter[k] for k in ("event_id", "match_id", "event_type", "reason")
        }
        assert event["eventId"] == dead_letter["event_id"]
        rebuilt_row = row | {"record_value": json.dumps(event), "ts": None}
        assert plain.stored_match_event(rebuilt_row) == plain.stored_match_event(row)
    published = sorted(
        value.decode()
        for (value,) in collect_tuples(store.topic("dead").read(), "value")
    )
    assert published == sorted(dead_letter["envelope"] for dead_letter in dead_letters)


def test_record_is_routed_once_across_multiple_failed_flushes(spark, inbox, store):
    write_input_file(
        inbox, "topic_records", [record(n, match_message(n)) for n in range(3)]
    )
    for last_offset in (1, 2):
        flush = {
            "last_offset": last_offset,
            "outcome": "error",
            "flushed_at": at(last_offset),
        }
        write_input_file(inbox, "consumer_flushes", [flush])
        routed_df = topics.route_retries(spark, inbox, out_dir=store.root)
    assert rows(routed_df, "record_offset") == [(0,), (1,), (2,)]
    assert store.topic("retry").read().count() == 3


def test_dead_letter_uses_earliest_failure_time_regardless_of_batching(spark, inbox):
    max_retry_headers = '[{"key": "retry_count", "value": "Aw=="}]'
    write_input_file(
        inbox, "topic_records", [record(0, match_message(), headers=max_retry_headers)]
    )
    for seconds in (0, -600):
        write_input_file(
            inbox, "consumer_flushes", [{"outcome": "error", "flushed_at": at(seconds)}]
        )
    dead_letters_df = topics.dead_letters(
        spark, inbox, pace=TriggerConfig(batch_size=1)
    )
    assert collect_tuples(dead_letters_df, "failed_at") == [(at(-600),)]


@pytest.mark.parametrize(
    ("job", "first_batch"), [(ingest.ingest_match_stream, 2), (ingest.run_consumers, 1)]
)
def test_consumers_automatically_retry_failed_write(
    spark, inbox, store, one_outage, job, first_batch
):
    write_input_file(
        inbox,
        "topic_records",
        [record(n, match_message(n), partition_id=5) for n in (7, 8)],
    )
    job(spark, inbox, out_dir=store.root)
    stored_df = store.table(MATCH_EVENTS).read()
    assert rows(stored_df, "partition_id", "record_offset") == [(5, 7), (5, 8)]
    assert store.topic("retry").read().count() == first_batch


def test_logged_and_runtime_failures_accumulate_across_crash(
    spark, inbox, store, one_outage, monkeypatch
):
    valid_records = [record(n, match_message(n)) for n in range(3)]
    write_input_file(inbox, "topic_records", [*valid_records, record(3, b"?")])
    offset_ranges = [(1, 3), (1, 2), (2, 2), (2, 200)]
    flushes = [
        {"first_offset": first, "last_offset": last, "outcome": "error"}
        for first, last in offset_ranges
    ]
    write_input_file(inbox, "consumer_flushes", flushes)
    original_publish = Folder.publish
    pending_errors = [RuntimeError("made-up crash")]

    def publish_then_crash_once(folder, staging_path, name):
        result = original_publish(folder, staging_path, name)
        if folder.path.endswith("stored_attempts") and pending_errors:
            raise pending_errors.pop()
        return result

    monkeypatch.setattr(Folder, "publish", publish_then_crash_once)
    with pytest.raises(Exception, match="made-up crash"):
        ingest.consume_with_retries(spark, inbox, out_dir=store.root)
    outcomes_df = ingest.consume_with_retries(spark, inbox, out_dir=store.root)
    assert rows(outcomes_df, "record_offset", "outcome", "attempts", "retry_count") == [
        (0, "stored", 2, 1),
        (1, "stored", 3, 2),
        (2, "dead", 4, 4),
        (3, "quarantined", 0, None),
    ]
    assert rows(store.table(MATCH_EVENTS).read(), "event_id") == [
        (make_uuid(0),),
        (make_uuid(1),),
    ]
    assert store.topic("dead").read().count() == 1


def test_replay_inserts_missing_events_once(spark, awkward_dir, store):
    replayed_df = topics.replay_failed_events(spark, awkward_dir, out_dir=store.root)
    inserted = collect_tuples(
        replayed_df.filter("outcome = 'inserted'"), "event_id", "ts"
    )
    quarantined_count = store.table(QUARANTINE).read().count()
    rerun_df = topics.replay_failed_events(spark, awkward_dir, out_dir=store.root)
    assert inserted and set(collect_tuples(rerun_df, "outcome")) == {("skipped",)}
    existing = collect_tuples(
        read_table(spark, awkward_dir, "match_events"), "event_id", "ts"
    )
    assert_rows_equal(
        store.table(MATCH_EVENTS).read().select("event_id", "ts"), existing + inserted
    )
    assert store.table(QUARANTINE).read().count() == quarantined_count > 0


def test_quarantine_reports_counts_by_topic_and_is_idempotent(
    spark, awkward_dir, store
):
    first_run_df = topics.quarantine_messages(spark, awkward_dir, out_dir=store.root)
    (report_path,) = Path(store.root, "quarantine_counts").glob("write=*")
    reported_counts = rows(spark.read.json(str(report_path)), "topic", "messages")
    assert reported_counts == rows(first_run_df.groupBy("topic").count())
    assert_tables_equal(
        topics.quarantine_messages(spark, awkward_dir, out_dir=store.root), first_run_df
    )
