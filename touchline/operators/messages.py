"""Serialize match events and engagements to topic records, and deserialize them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, to_json, when

from touchline.functions.headers import make_headers
from touchline.functions.jsontext import (
    INTEGER,
    OBJECT,
    TEXT,
    extract_fields,
    extract_first_value,
    has_members,
    extract_member,
    parse_messages,
    append_json_member,
)
from touchline.functions.times import (
    MILLISECOND,
    floor_time,
    format_rfc3339,
    parse_rfc3339,
)
from touchline.functions.uuids import canonical_uuid

# Message schemas, keyed by column name. The wire format uses camelCase field names.
MATCH_FIELDS = {
    "event_id": TEXT,
    "match_id": TEXT,
    "event_type": TEXT,
    "timestamp": TEXT,
    "team_id": INTEGER,
    "player_id": TEXT,
    "metadata": OBJECT,
}
ENGAGEMENT_FIELDS = {
    "event_id": TEXT,
    "match_id": TEXT,
    "user_id": TEXT,
    "session_id": TEXT,
    "engagement_type": TEXT,
    "engagement_subtype": TEXT,
    "related_game_event_id": TEXT,
    "game_minute": INTEGER,
    "device_type": TEXT,
    "platform": TEXT,
    "country_code": TEXT,
    "content": TEXT,
    "metadata": OBJECT,
    "timestamp": TEXT,
}

# Team IDs and game minutes must fit in an unsigned byte in the stored tables.
_STORABLE_RANGE = (0, 255)


def to_camel_case(name: str) -> str:
    """``related_game_event_id`` as ``relatedGameEventId``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


MATCH_MESSAGE = {
    to_camel_case(name): json_type for name, json_type in MATCH_FIELDS.items()
}
ENGAGEMENT_MESSAGE = {
    to_camel_case(name): json_type for name, json_type in ENGAGEMENT_FIELDS.items()
}


def message_columns(fields: Mapping[str, Column]) -> dict[str, Column]:
    """Return message fields with ``event_id`` normalized and the timestamp parsed as ``sent_at``.

    ``event_id`` is null for an invalid UUID, and ``sent_at`` for an invalid RFC 3339 timestamp.
    """
    columns = dict(fields)
    columns["event_id"] = canonical_uuid(columns["event_id"])
    columns["sent_at"] = parse_rfc3339(columns["timestamp"])
    return columns


def match_columns(message: Column) -> dict[str, Column]:
    """Extract the fields of a parsed match message and apply :func:`message_columns`."""
    fields = extract_fields(message, MATCH_MESSAGE)
    return message_columns({name: fields[to_camel_case(name)] for name in MATCH_FIELDS})


def decode_match_events(records: DataFrame) -> DataFrame:
    """Add decoded match event columns to topic records. See :func:`validate_match_events`."""
    return validate_match_events(parse_messages(records, "value", MATCH_MESSAGE))


def validate_match_events(parsed: DataFrame, column: str = "message") -> DataFrame:
    """Flatten parsed match messages and set a rejection ``reason`` on those that cannot be stored.

    This is more lenient than ingestion validation: any event type is accepted, and invalid timestamps
    fall back to the arrival time. The game minute comes from the metadata, or is 0 if no integer is given.
    """
    field_cols, validation_cols = _match_decode_steps(column)
    return (
        parsed.withColumns(field_cols)
        .withColumns(validation_cols)
        .drop("readable", "message")
    )


def decode_engagements(records: DataFrame) -> DataFrame:
    """Add decoded engagement columns to topic records, with a rejection ``reason`` if invalid.

    Session, type and device are not validated. An invalid linked event ID becomes null, and an
    invalid timestamp falls back to the arrival time.
    """
    parsed = parse_messages(records, "value", ENGAGEMENT_MESSAGE)
    field_cols, validation_cols = _engagement_decode_steps()
    return (
        parsed.withColumns(field_cols)
        .withColumns(validation_cols)
        .drop("readable", "message")
    )


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation."""
    return decoded.filter(col("reason").isNull())


def get_undecodable_records(decoded: DataFrame) -> DataFrame:
    """Return the records that failed decoding or validation and should be quarantined."""
    return decoded.filter(col("reason").isNotNull())


def match_message(events: DataFrame) -> Column:
    """Serialize each match event to a JSON string."""
    return _encode_message_json(events, MATCH_FIELDS)


def encode_match_events(events: DataFrame, **more_headers: Column) -> DataFrame:
    """Encode match events as topic records, keyed by match to keep each match in one partition."""
    headers = make_headers(
        **{c: col(c) for c in ("event_type", "event_id")}, **more_headers
    )
    return to_topic_records(events, col("match_id"), match_message(events), headers)


def encode_engagements(actions: DataFrame) -> DataFrame:
    """Encode engagements as topic records, keyed by match and user to spread a match across partitions."""
    headers = make_headers(
        **{c: col(c) for c in ("engagement_type", "event_id", "user_id")}
    )
    key = concat_ws(":", "match_id", "user_id")
    return to_topic_records(
        actions, key, _encode_message_json(actions, ENGAGEMENT_FIELDS), headers
    )


def to_topic_records(
    df: DataFrame, key: Column, value: Column, headers: Column
) -> DataFrame:
    """Project rows to the topic record schema: ``key``, ``value`` and ``headers``."""
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        headers.alias("headers"),
    )


def _encode_message_json(df: DataFrame, message_fields: Mapping[str, str]) -> Column:
    """Serialize each row to JSON with camelCase keys, omitting null fields and empty metadata.

    Rows decoded from a message keep their original timestamp string if it is valid.
    """
    values = {name: col(name) for name in message_fields if name != "metadata"}
    values["timestamp"] = format_rfc3339("ts")
    if "sent_at" in df.columns:
        original_timestamp = when(col("sent_at").isNotNull(), col("timestamp"))
        values["timestamp"] = original_timestamp.otherwise(values["timestamp"])
    document = to_json(
        struct(*(value.alias(to_camel_case(name)) for name, value in values.items())),
        {"ignoreNullFields": "true"},
    )
    metadata = when(has_members(col("metadata")), extract_first_value(col("metadata")))
    return append_json_member(document, "metadata", metadata)


# Cache the column expressions so that consumers do not rebuild them on every flush.
@cache
def _match_decode_steps(column: str) -> tuple[dict[str, Column], ...]:
    message = col(column)
    minute = coalesce(extract_member(message["metadata"], "minute", INTEGER), lit(0))
    in_range = col("team_id").between(*_STORABLE_RANGE) & col("game_minute").between(
        *_STORABLE_RANGE
    )
    return {**match_columns(message), "game_minute": minute}, {
        "reason": _common_rejection_reason().when(~in_range, "out_of_range"),
        "team_id": col("team_id").try_cast("int"),
        "game_minute": col("game_minute").try_cast("int"),
        "ts": _event_timestamp(),
    }


@cache
def _engagement_decode_steps() -> tuple[dict[str, Column], ...]:
    fields = extract_fields(col("message"), ENGAGEMENT_MESSAGE)
    reason = (
        _common_rejection_reason()
        .when(col("user_id") == "", "missing_user_id")
        .when(~col("game_minute").between(*_STORABLE_RANGE), "out_of_range")
    )
    return message_columns(
        {name: fields[to_camel_case(name)] for name in ENGAGEMENT_FIELDS}
    ), {
        "reason": reason,
        "related_game_event_id": canonical_uuid(col("related_game_event_id")),
        "game_minute": col("game_minute").try_cast("int"),
        "ts": _event_timestamp(),
    }


def _common_rejection_reason() -> Column:
    return (
        when(~col("readable"), "unreadable")
        .when(col("event_id").isNull(), "bad_event_id")
        .when(col("match_id") == "", "missing_match_id")
    )


def _event_timestamp() -> Column:
    return floor_time(coalesce("sent_at", "arrived_at"), MILLISECOND)
