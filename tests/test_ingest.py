"""Test request ingestion, publishers, consumers and the log loader against a Python reference."""

import json
from collections import Counter

import pytest

from tests import plain
from tests.builders import (
    at,
    write_input_file,
    make_engagement_payload,
    make_dataframe,
    match_message,
    make_uuid,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
    rows,
    collect_tuples,
)
from touchline.operators import messages, validation
from touchline.operators.messages import to_camel_case
from touchline.plans import ingest, topics
from touchline.plans.sql import load_statement
from touchline.sources import layouts
from touchline.sources.inputs import read_table
from touchline.streaming import front_door
from touchline.streaming.consumers import QUARANTINE, UNUSABLE_LOG_LINES
from touchline.streaming.jobs import TriggerConfig

DECODERS = {"events": plain.stored_match_event, "engagements": plain.stored_engagement}


def collect_with_parsed_metadata(df):
    records = df.toArrow().to_pylist()
    return [
        tuple((row | {"metadata": json.loads(row["metadata"])}).values())
        for row in records
    ]


def read_published_records(topic):
    """Return a topic's records as decoded (key, message, headers) tuples."""
    return [
        (
            key.decode(),
            json.loads(value),
            {header["key"]: header["value"].decode() for header in headers},
        )
        for key, value, headers in collect_tuples(
            topic.read(), "key", "value", "headers"
        )
    ]


def test_validation_reports_first_invalid_field(spark):
    invalid_values = {
        "eventId": "x",
        "matchId": "",
        "eventType": "PASS",
        "timestamp": "noon",
        "teamId": 3,
    }
    field_names = list(invalid_values)
    bodies = [
        match_message(**{name: invalid_values[name] for name in field_names[n:]})
        for n in range(6)
    ]
    requests_df = make_dataframe(
        spark, "match_requests", "request_id body", *enumerate(map(json.dumps, bodies))
    )
    validated_df = validation.validate_match_events(
        validation.parse_match_requests(requests_df)
    )
    assert rows(validated_df, "request_id", "error_field") == list(
        enumerate([*field_names, None])
    )


def test_recoverable_engagement_fields_fall_back_to_defaults(spark):
    dirty_payload = make_engagement_payload(
        device_type="MOBILE",
        timestamp="noon",
        related_game_event_id="",
        game_minute=...,
    )
    body = json.dumps(
        {"events": [dirty_payload, make_engagement_payload(game_minute=121), None]}
    )
    requests_df = make_dataframe(
        spark, "engagement_requests", "received_at body", (at(5), body)
    )
    validated_df = validation.validate_engagements(
        validation.parse_engagement_batches(requests_df)
    )
    defaulted_columns = ("device_type", "ts", "related_game_event_id", "game_minute")
    assert collect_tuples(
        validation.filter_valid(validated_df), *defaulted_columns
    ) == [("unknown", at(5), None, 0)]
    assert collect_tuples(validation.rejected(validated_df), "error_field") == [
        ("game_minute",),
        ("event_id",),
    ]
    assert_rows_equal(
        validation.ingest_receipts(validated_df), [(0, at(5), 202, "accepted", 1, 2)]
    )


def test_published_match_events_equal_accepted_events(spark, data_dir, store):
    responses_df = ingest.accept_match_events(spark, data_dir, out_dir=store.root)
    published = []
    for key, message, headers in read_published_records(store.topic("events")):
        assert key == message["matchId"]
        assert headers == {
            "event_type": message["eventType"],
            "event_id": message["eventId"],
        }
        published.append(
            (
                message["eventId"],
                key,
                message["teamId"],
                plain.parse_timestamp(message["timestamp"]),
            )
        )
    accepted_df = responses_df.filter("http_status = 202")
    assert_rows_equal(
        accepted_df.select("event_id", "match_id", "team_id", "ts"), published
    )


def test_published_engagements_equal_accepted_engagements(spark, data_dir, store):
    ingest.accept_engagement_batches(spark, data_dir, out_dir=store.root)
    columns = ("event_id", "related_game_event_id", "device_type", "game_minute")
    published = []
    for key, message, headers in read_published_records(store.topic("engagements")):
        assert key == f"{message['matchId']}:{message['userId']}"
        assert list(headers) == ["engagement_type", "event_id", "user_id"]
        assert all(
            value == message[to_camel_case(name)] for name, value in headers.items()
        )
        values = [message.get(to_camel_case(name)) for name in columns]
        published.append((*values, plain.parse_timestamp(message["timestamp"])))
    validation_sql = (
        f"FROM ({load_statement('validate_engagements')}) WHERE error_field IS"
    )
    assert_rows_equal(
        run_duckdb_query(
            data_dir, f"SELECT {', '.join(columns)}, ts {validation_sql} NULL"
        ),
        published,
    )
    error_columns = ("request_id", "element_index", "error_field", "error_message")
    assert_tables_equal(
        store.table(front_door.REJECTED_ENGAGEMENTS).read().select(*error_columns),
        run_duckdb_query(
            data_dir, f"SELECT {', '.join(error_columns)} {validation_sql} NOT NULL"
        ),
    )


def test_rejected_quarantined_and_stored_counts_sum_to_total_requests(
    spark, awkward_dir, awkward_rows, store
):
    ingest.match_requests_to_metrics(spark, awkward_dir, out_dir=store.root)
    rejected_df = (
        store.table(front_door.MATCH_RESPONSES).read().filter("http_status = 400")
    )
    output_dfs = [
        rejected_df,
        store.table(QUARANTINE).read(),
        store.table(layouts.MATCH_EVENTS).read(),
    ]
    counts = [df.count() for df in output_dfs]
    assert all(counts)
    assert sum(counts) == len(awkward_rows["match_requests"])


@pytest.mark.parametrize(
    ("job", "topic"),
    [
        (ingest.ingest_match_stream, "events"),
        (ingest.ingest_engagement_stream, "engagements"),
    ],
)
def test_consumer_stores_or_quarantines_every_record(
    spark, data_dir, store, job, topic
):
    records = plain.read_table_rows(data_dir, "topic_records", f"topic = '{topic}'")
    decode = DECODERS[topic]
    stored = collect_with_parsed_metadata(job(spark, data_dir, out_dir=store.root))
    assert sorted(stored) == sorted(filter(None, map(decode, records)))

    quarantine_columns = ("partition_id", "record_offset", "key", "value", "headers")
    quarantined = [
        (
            *row[:-1],
            row[-1] and [(header["key"], header["value"]) for header in row[-1]],
        )
        for row in collect_tuples(store.table(QUARANTINE).read(), *quarantine_columns)
    ]
    export_columns = ("partition_id", "record_offset", "record_key", "record_value")
    assert sorted(quarantined) == sorted(
        (*(record[name] for name in export_columns), plain.parse_headers(record))
        for record in records
        if decode(record) is None
    )


def test_consumer_service_accounts_for_every_record(spark, data_dir, inbox, store):
    for file_index in range(3):
        write_input_file(
            inbox,
            "topic_records",
            plain.read_table_rows(data_dir, "topic_records")[file_index::3],
        )
    records = plain.read_table_rows(
        data_dir, "topic_records", "topic IN ('events', 'engagements')"
    )
    records_by_partition = {}
    for record in records:
        records_by_partition.setdefault(
            (record["topic"], record["partition_id"]), []
        ).append(record)
    expected = []
    for (topic, partition), partition_records in records_by_partition.items():
        valid_count = sum(
            DECODERS[topic](record) is not None for record in partition_records
        )
        last_offset = max(record["record_offset"] for record in partition_records)
        expected.append(
            (
                topic,
                partition,
                valid_count,
                len(partition_records) - valid_count,
                last_offset + 1,
            )
        )
    trigger_configs = {
        "match_pace": TriggerConfig(batch_size=1),
        "engagement_pace": TriggerConfig(batch_size=2),
    }
    assert_rows_equal(
        ingest.run_consumers(spark, inbox, out_dir=store.root, **trigger_configs),
        expected,
    )
    assert max(store.table(layouts.MATCH_EVENTS).partitions().values()) > 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (topics.publish_match_events, "match_events"),
        (topics.publish_engagements, "engagement_events"),
    ],
)
def test_published_messages_match_stored_rows(spark, data_dir, job, table):
    def build_expected_message(row):
        metadata = plain.parse_json_or_text(row.pop("metadata"))
        ts = row.pop("ts")
        row["metadata"] = metadata if isinstance(metadata, dict) and metadata else None
        row["timestamp"] = f"{ts:%Y-%m-%dT%H:%M:%S}" + f"{ts:.%f}".rstrip("0.") + "Z"
        if table == "match_events":
            del row["game_minute"]
        return {
            to_camel_case(name): value
            for name, value in row.items()
            if value is not None
        }

    message_counts = Counter()
    for record in job(spark, data_dir).toArrow().to_pylist():
        message = json.loads(record["record_value"])
        message_counts[json.dumps(message, sort_keys=True)] += 1
        assert record["record_key"] == ":".join(
            message[k] for k in ("matchId", "userId") if k in message
        )
        assert record["wire_timestamp"] == message["timestamp"]
        assert record["has_metadata"] == ("metadata" in message)
        assert record.get("has_link", False) == ("relatedGameEventId" in message)
        for name in (name for name in record if name.startswith("header_")):
            assert record[name] == message[to_camel_case(name.removeprefix("header_"))]
    stored = plain.read_table_rows(data_dir, table)
    assert message_counts == Counter(
        json.dumps(build_expected_message(row), sort_keys=True) for row in stored
    )


def test_engagement_encode_decode_round_trip(spark, sample_dir, store):
    topics.publish_engagements(spark, sample_dir, out_dir=store.root)
    engagements_df = read_table(spark, sample_dir, "engagement_events")
    decoded_df = messages.decode_engagements(store.topic("engagements").read())
    assert_tables_equal(decoded_df.select(*engagements_df.columns), engagements_df)


def test_request_log_load_is_idempotent(spark, data_dir, store):
    log_rows = plain.read_table_rows(data_dir, "service_logs")
    expected = []
    for row in log_rows:
        entry = plain.read(row["line"], plain.LOG_LINE_SCHEMA)
        if (
            entry
            and entry["msg"] == "request completed"
            and plain.parse_timestamp(entry["time"])
        ):
            if 100 <= entry["status"] <= 999 and entry["duration"] >= 0:
                expected.append(
                    (
                        row["line_id"],
                        plain.parse_timestamp(entry["time"]).replace(microsecond=0),
                        entry["path"],
                        entry["method"],
                        entry["status"],
                        entry["duration"] // 10**6,
                        0,
                        0,
                        entry["user_agent"],
                        entry["remote_addr"],
                        "",
                        "",
                    )
                )
    ingest.load_request_log(spark, data_dir, out_dir=store.root)
    loaded_df = ingest.load_request_log(spark, data_dir, out_dir=store.root)
    assert_rows_equal(loaded_df.drop("event_id"), expected)
    assert store.table(UNUSABLE_LOG_LINES).read().count() == len(log_rows) - len(
        expected
    )
    ids = rows(loaded_df, "line_id", "event_id")
    assert len({plain.normalize_uuid(event_id) for _, event_id in ids} - {None}) == len(
        ids
    )
    assert rows(ingest.load_request_log(spark, data_dir), "line_id", "event_id") == ids


def test_year_one_timestamp_is_stored(spark, inbox):
    body = json.dumps(match_message(7, timestamp="0001-01-01T00:00:00Z"))
    write_input_file(inbox, "match_requests", [{"body": body}])
    responses_df = ingest.accept_match_events(spark, inbox)
    metrics_df = ingest.match_requests_to_metrics(spark, inbox)
    assert collect_tuples(responses_df, "event_id") == [(make_uuid(7),)]
    assert collect_tuples(metrics_df, "first_event_at") == [
        (plain.parse_timestamp("0001-01-01T00:00:00Z"),)
    ]
