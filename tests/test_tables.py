"""Tests for managed tables and file-backed topics: idempotency, failures, compaction and cleanup."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.builders import NOW, at, make_dataframe
from tests.compare import rows, collect_tuples
from touchline.functions.headers import make_headers
from touchline.operators import messages
from touchline.operators.shaping import filter_trailing_window
from touchline.sources import upkeep
from touchline.sources.fanout import run_concurrently
from touchline.sources.folders import Folder, get_shared_folder
from touchline.sources.inputs import read_table, stream_table
from touchline.sources.layouts import MATCH_EVENTS
from touchline.sources.store import Store
from touchline.sources.tables import Batch, ConcurrentModificationError
from touchline.sources.topics import RECORD_COLUMNS, KafkaTopic, records_from_kafka
from touchline.streaming.retries import WRITE_ERRORS

DAY = 86_400
TODAY, YESTERDAY = 20250531, 20250530


def make_events_df(spark, *seconds):
    return make_dataframe(spark, "match_events", "ts", *map(at, seconds))


def read_event_seconds(table):
    return sorted(
        (ts - NOW).total_seconds() for (ts,) in collect_tuples(table.read(), "ts")
    )


def list_data_files(store):
    return set(Path(store.root).rglob("*.parquet"))


def reopen_table(store):
    return Store(store.spark, store.root).table(MATCH_EVENTS)


def test_new_table_is_empty_with_schema_columns(store):
    table = store.table(MATCH_EVENTS)
    assert table.read().columns == table.schema.names
    assert table.read().isEmpty()


def test_files_are_partitioned_by_day_and_sorted(spark, store):
    input_rows = [("b", at(2)), ("a", at(3)), ("b", at(1)), ("a", at(-DAY))]
    store.table(MATCH_EVENTS).append(
        make_dataframe(spark, "match_events", "match_id ts", *input_rows)
    )
    by_day = {
        path.parent.name: pq.ParquetFile(path).read() for path in list_data_files(store)
    }
    assert by_day.keys() == {f"ts_day={TODAY}", f"ts_day={YESTERDAY}"}
    assert collect_tuples(by_day[f"ts_day={TODAY}"], "match_id", "ts") == sorted(
        input_rows[:3]
    )


def test_replayed_batch_is_skipped_after_compaction_and_reopening(spark, store):
    table = store.table(MATCH_EVENTS)
    table.append(make_events_df(spark, 0), Batch("one", 0))
    table.append(make_events_df(spark, 1), Batch("one", 1))
    table.compact()
    assert table.partitions() == {TODAY: 1}
    reopen_table(store).append(make_events_df(spark, 1), Batch("one", 1))
    reopen_table(store).append(make_events_df(spark, 2), Batch("another", 0))
    assert read_event_seconds(table) == [0, 1, 2]


def test_small_files_are_compacted_once_with_concurrent_writers(spark, store):
    table = store.table(MATCH_EVENTS)
    event_df = make_events_df(spark, 0)
    for batch_id in range(16):
        table.append(event_df, Batch("stream", batch_id))
    run_concurrently(
        spark, lambda: table.append(event_df), lambda: table.append(event_df)
    )
    assert table.partitions() == {TODAY: 3}
    assert table.read().count() == 18


def test_failed_rewrite_leaves_table_unchanged(spark, store):
    table = store.table(MATCH_EVENTS)
    table.append(make_events_df(spark, 0, -DAY))
    error_expr = raise_error(lit("made-up failure"))
    with pytest.raises(WRITE_ERRORS):
        table.rewrite(
            [TODAY], lambda df: df.withColumn("player_id", error_expr), Batch("s", 0)
        )
    assert read_event_seconds(reopen_table(store)) == [-DAY, 0]
    assert not table.holds(Batch("s", 0))


def test_reads_have_snapshot_isolation(spark, store):
    table = store.table(MATCH_EVENTS)
    table.append(make_events_df(spark, 0, 1))
    snapshot_df = table.read()
    table.replace(make_events_df(spark, -DAY))
    assert snapshot_df.count() == 2
    assert read_event_seconds(table) == [-DAY]


def test_concurrent_appends_are_all_committed(spark, store):
    table = store.table(MATCH_EVENTS)
    run_concurrently(
        spark, *(lambda n=n: table.append(make_events_df(spark, n)) for n in range(4))
    )
    assert read_event_seconds(table) == [0, 1, 2, 3]


def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_rewrite(
    spark, store
):
    table = store.table(MATCH_EVENTS)
    table.append(make_events_df(spark, 0))

    def with_concurrent_write(write_fn):
        def transform(df):
            write_fn(make_events_df(spark, 1))
            return df

        return transform

    table.rewrite([TODAY], with_concurrent_write(reopen_table(store).append))
    assert read_event_seconds(table) == [0, 1]
    with pytest.raises(ConcurrentModificationError):
        table.rewrite([TODAY], with_concurrent_write(reopen_table(store).replace))
    assert read_event_seconds(table) == [1]


def test_vacuum_only_deletes_files_from_current_run(spark, store):
    store.table(MATCH_EVENTS).append(make_events_df(spark, 0))
    previous_run_files = list_data_files(store)
    reopened_table = reopen_table(store)
    reopened_table.replace(make_events_df(spark, 1))
    current_run_files = list_data_files(store) - previous_run_files
    reopened_table.replace(make_events_df(spark, 2))
    reopened_table.vacuum(grace=timedelta(0))
    assert previous_run_files <= list_data_files(store)
    assert not current_run_files & list_data_files(store)
    assert reopened_table.leftovers() == [
        str(path.parent) for path in previous_run_files
    ]
    assert read_event_seconds(reopen_table(store)) == [2]


def test_folder_does_not_delete_or_overwrite_unowned_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    owned_name = folder.new_name("mine-")
    assert not any(map(folder.discard, ["theirs", "", ".", f"{owned_name}/../theirs"]))
    assert not folder.publish_text("theirs", "overwritten")
    assert (tmp_path / "theirs").read_text() == "kept"


def test_expiry_rewrites_only_the_boundary_partition(spark, store):
    table = store.table(replace(MATCH_EVENTS, time_to_live=timedelta(days=1)))
    table.append(
        make_events_df(spark, -3 * DAY, -DAY - 1, -DAY + 0.999, -DAY + 1, 0, DAY)
    )
    recent_files = set(table.read([TODAY, 20250601]).inputFiles())
    upkeep.expire(table, NOW)
    assert read_event_seconds(table) == [-DAY + 1, 0, DAY]
    files_after_expiry = set(table.read().inputFiles())
    assert recent_files < files_after_expiry
    upkeep.expire(table, NOW)
    assert set(table.read().inputFiles()) == files_after_expiry


def test_read_by_keys_and_time_spans_midnight_and_prunes_other_days(spark, store):
    table = store.table(MATCH_EVENTS)
    midnight = -20 * 3600
    table.append(
        make_events_df(spark, midnight - 30, midnight + 70, midnight + 5000, -5 * DAY)
    )
    result_df = upkeep.read_by_keys_and_time(
        table, make_events_df(spark, midnight + 20), ["match_id"], timedelta(minutes=1)
    )
    assert rows(result_df, "ts") == [(at(midnight - 30),), (at(midnight + 70),)]
    assert len(result_df.inputFiles()) == 2


def test_trailing_window_prunes_managed_table_partitions(spark, store, capsys):
    store.table(MATCH_EVENTS).append(make_events_df(spark, 0, -DAY))
    events_df = read_table(spark, store.root, "match_events")
    recent_df = filter_trailing_window(events_df, "ts", timedelta(hours=1), NOW)
    assert recent_df.count() == 1
    recent_df.explain("formatted")
    partition_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert f">= {TODAY}" in partition_filters[0]


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "match_events")


def test_stores_default_to_unique_roots_in_shared_folder(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert Store(spark).root.startswith(get_shared_folder(spark))
    assert Store(spark).root != Store(spark).root


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_publish_is_idempotent_and_partitions_by_key(spark, store):
    topic = store.topic("events")
    assert topic.read().isEmpty()
    events_df = make_dataframe(
        spark, "match_events", "match_id", *(f"m{n % 10}" for n in range(50))
    )
    for batch_id in (0, 0, 1):
        topic.publish(
            messages.encode_match_events(events_df.repartition(3)),
            Batch("stream", batch_id),
        )
    key_partitions = collect_tuples(topic.read(), "key", "partition_id")
    assert len(key_partitions) == 100
    assert len(set(key_partitions)) == 10
    assert len({partition for _, partition in key_partitions}) > 1


def test_publish_task_writes_records_incrementally(spark, store):
    root = store.root
    num_batches = 60
    batch_size = 1000

    def generate_batches_with_file_count(_):
        for batch_index in range(num_batches):
            file_count = len(list(Path(root).rglob("part-*.parquet")))
            keys = [f"{batch_index}:{n}".encode() for n in range(batch_size)]
            yield pa.record_batch(
                {"key": keys, "value": [bytes([file_count]) * 1000] * batch_size}
            )

    single_partition_df = spark.range(1, numPartitions=1)
    records_df = single_partition_df.mapInArrow(
        generate_batches_with_file_count, "key binary, value binary"
    )
    topic = store.topic("events")
    original_conf = spark.conf.getAll
    topic.publish(
        records_df.withColumn("headers", make_headers(id=records_df.key)),
        Batch("stream", 0),
    )
    record_count, max_file_count = (
        topic.read().selectExpr("count(*)", "max(value)").first()
    )
    assert (record_count, max_file_count[0]) == (
        num_batches * batch_size,
        topic.partition_count,
    )
    assert spark.conf.getAll == original_conf
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'records_*'").collect()


def test_failed_publish_commits_no_records(spark, store):
    topic = store.topic("events")
    records_df = messages.encode_match_events(make_events_df(spark, 0))
    failing_df = records_df.withColumn(
        "value", raise_error(lit("made-up failure")).cast("binary")
    )
    with pytest.raises(WRITE_ERRORS):
        topic.publish(records_df.union(failing_df), Batch("stream", 0))
    assert topic.read().isEmpty()
    assert not topic.holds(Batch("stream", 0))


def test_kafka_record_conversion_and_options(spark):
    kafka_df = spark.sql("""
        SELECT X'6b' AS key, X'76' AS value, 'events' AS topic, 2 AS partition, 7L AS offset,
            timestamp_seconds(0) AS timestamp, 0 AS timestampType, NULL AS headers""")
    records_df = records_from_kafka(kafka_df)
    assert tuple(records_df.columns) == RECORD_COLUMNS
    assert collect_tuples(records_df, "partition_id", "record_offset", "value") == [
        (2, 7, b"v")
    ]
    topic = KafkaTopic(spark, "broker.invalid:9092", "engagements", acks="1")
    assert topic.writer_options()["kafka.acks"] == "1"
    assert topic.reader_options(500)["maxOffsetsPerTrigger"] == "500"
    assert topic.reader_options(None)["startingOffsets"] == "earliest"
