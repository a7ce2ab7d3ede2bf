"""Detect, retry, dead-letter and recover match events whose write failed."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from touchline.functions.headers import (
    get_header_byte,
    get_header_value,
    make_headers,
    one_byte,
)
from touchline.functions.jsontext import TEXT, parse_messages, append_json_member
from touchline.functions.times import format_rfc3339
from touchline.operators import messages
from touchline.operators.coverage import find_earliest_flushes, count_covering_flushes
from touchline.sources import schemas
from touchline.sources.topics import DEAD, POSITION_KEY, RETRY

MAX_RETRIES = 3

# Failure reason recorded on every dead-letter record.
DEAD_LETTER_REASON = "max_retries_exceeded_or_permanent_failure"

# Schema of a retried event's ``origin`` header: its original position and write attempts so far.
_ORIGIN_SCHEMA = "topic string, partition_id bigint, record_offset bigint, attempts int"

_ENVELOPE_FIELDS = {
    "event": messages.MATCH_MESSAGE,
    **dict.fromkeys(
        ("failed_at", "reason", "event_id", "match_id", "event_type"), TEXT
    ),
}


def find_failed_offsets(records: DataFrame, flushes: DataFrame) -> DataFrame:
    """Return the position and earliest ``failed_at`` of each record covered by a failed flush."""
    failed = find_earliest_flushes(records, flushes.filter(col("outcome") == "error"))
    return failed.withColumnRenamed("flushed_at", "failed_at")


def with_next_attempt(decoded: DataFrame) -> DataFrame:
    """Restore each event's original record position and add ``retry_count`` and ``attempts``.

    ``attempts`` includes the upcoming write.
    """
    origin, columns = _attempt_columns()
    return decoded.withColumn("origin", origin).withColumns(columns).drop("origin")


@cache
def _attempt_columns() -> tuple[Column, dict[str, Column]]:
    """Build the origin and attempt expressions, cached because every flush needs them."""
    return from_json(
        get_header_value(col("headers"), "origin").cast("string"), _ORIGIN_SCHEMA
    ), {
        **{name: coalesce(f"origin.{name}", name) for name in POSITION_KEY},
        "attempts": coalesce("origin.attempts", lit(0)) + 1,
        "retry_count": _current_retry_count(),
    }


def with_recorded_failures(attempts: DataFrame, flushes: DataFrame) -> DataFrame:
    """Flag a record's first N attempts as ``refused``, where N failed flushes cover the record."""
    failure_counts = count_covering_flushes(
        attempts, flushes.filter(col("outcome") == "error")
    )
    is_refused = coalesce(col("attempts") <= col("flushes"), lit(False))
    return attempts.join(failure_counts, list(POSITION_KEY), "left").withColumn(
        "refused", is_refused
    )


def route_retries(failed: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Increment each decoded record's ``retry_count`` and set ``destination`` to 'retry' or 'dead'.

    The current count is a single raw header byte. Timestamps keep their wire precision (microseconds).
    """
    if not 0 <= max_retries <= 255:
        raise ValueError("max_retries must fit in one byte")
    retry_count = _current_retry_count() + 1
    return failed.withColumns(
        {
            "retry_count": retry_count,
            "destination": when(retry_count <= max_retries, RETRY).otherwise(DEAD),
            "ts": coalesce("sent_at", "arrived_at"),
        }
    )


def build_retry_records(routed: DataFrame) -> DataFrame:
    """Encode routed events for the retry topic, with an origin header if :func:`with_next_attempt` ran."""
    headers = {
        "retry_count": one_byte(col("retry_count")),
        "original_timestamp": format_rfc3339("ts"),
    }
    if "attempts" in routed.columns:
        headers["origin"] = to_json(struct(*POSITION_KEY, "attempts"))
    return messages.encode_match_events(routed, **headers)


def build_dead_letter_records(routed: DataFrame) -> DataFrame:
    """Encode routed events for the dead-letter topic."""
    headers = make_headers(
        event_type=col("event_type"),
        event_id=col("event_id"),
        failed_at=format_rfc3339("failed_at"),
    )
    return messages.to_topic_records(
        routed, col("match_id"), dead_letter_envelope(routed), headers
    )


def dead_letter_envelope(routed: DataFrame) -> Column:
    """Build each routed event's dead-letter JSON envelope, with the event and its failure time."""
    metadata = struct(
        "event_id",
        "match_id",
        "event_type",
        format_rfc3339("failed_at").alias("failed_at"),
        lit(DEAD_LETTER_REASON).alias("reason"),
    )
    return append_json_member(
        to_json(metadata), "event", messages.match_message(routed)
    )


def decode_failed_events(records: DataFrame) -> DataFrame:
    """Decode match events from the retry topic and from dead-letter envelopes."""
    envelopes = parse_messages(
        records.filter(col("topic") == DEAD), "value", _ENVELOPE_FIELDS
    )
    dead_letter_events = messages.validate_match_events(envelopes, "message.event")
    return messages.decode_match_events(
        records.filter(col("topic") == RETRY)
    ).unionByName(dead_letter_events)


def find_recoverable_events(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the earliest arrival and adding ``copies`` and ``source_topic``.

    ``outcome`` is 'skipped' if the event id is already stored and 'inserted' otherwise.
    """
    payload_columns = [
        c for c in schemas.column_names(schemas.MATCH_EVENTS) if c != "event_id"
    ]
    deduplicated = candidates.groupBy("event_id").agg(
        count("*").alias("copies"),
        F.min(struct("arrived_at", *POSITION_KEY, *payload_columns)).alias("first"),
    )
    existing_ids = stored.select("event_id", lit("skipped").alias("outcome")).distinct()
    return deduplicated.join(existing_ids, "event_id", "left").select(
        "event_id",
        "copies",
        col("first.topic").alias("source_topic"),
        *(f"first.{name}" for name in payload_columns),
        coalesce("outcome", lit("inserted")).alias("outcome"),
    )


def _current_retry_count() -> Column:
    return coalesce(get_header_byte(col("headers"), "retry_count"), lit(0))
