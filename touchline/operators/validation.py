"""Ingest API operators: parse request bodies, validate them, and build responses.

Validation failures are recorded as data rather than raised. Validated rows carry the
``error_field`` and ``error_message`` of the first failed check; both are null on a valid row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from touchline.functions.jsontext import extract_fields, parse_messages
from touchline.functions.uuids import canonical_uuid
from touchline.operators.messages import (
    ENGAGEMENT_FIELDS,
    MATCH_MESSAGE,
    match_columns,
    message_columns,
)
from touchline.operators.shaping import union_by_name
from touchline.vocabulary import (
    AWAY,
    DEVICE_TYPES,
    ENGAGEMENT_TYPES,
    ENGAGEMENTS_ENDPOINT,
    EVENT_TYPES,
    EVENTS_ENDPOINT,
    HOME,
    LAST_GAME_MINUTE,
)

ACCEPTED, BAD_REQUEST = 202, 400

# Response error messages. Clients match on the exact text.
INVALID_BODY = "invalid JSON body"
NO_EVENTS = "no events provided"
NOT_A_UUID = "must be a valid UUID"
REQUIRED = "is required"
BAD_EVENT_TYPE = "must be a valid event type"
BAD_ENGAGEMENT_TYPE = "must be a valid engagement type"
BAD_TIMESTAMP = "must be a valid RFC3339 timestamp"
BAD_TEAM = "must be 1 or 2"
BAD_MINUTE = "must be between 0 and 120"


def parse_match_requests(requests: DataFrame) -> DataFrame:
    """Parse each match event request into a typed row, with ``readable`` flagging parse success."""
    parsed = parse_messages(requests, "body", MATCH_MESSAGE)
    return parsed.withColumns(match_columns(col("message"))).drop("body", "message")


def validate_match_events(parsed: DataFrame) -> DataFrame:
    """Validate parsed match events without correcting or trimming any values."""
    error_cols = _first_failure(
        (~col("readable"), None, INVALID_BODY),
        (col("event_id").isNull(), "eventId", NOT_A_UUID),
        (col("match_id") == "", "matchId", REQUIRED),
        (~col("event_type").isin(*EVENT_TYPES), "eventType", BAD_EVENT_TYPE),
        (col("sent_at").isNull(), "timestamp", BAD_TIMESTAMP),
        (~col("team_id").isin(HOME, AWAY), "teamId", BAD_TEAM),
    )
    typed_cols = {"team_id": col("team_id").try_cast("int"), "ts": col("sent_at")}
    return parsed.withColumns(error_cols | typed_cols).drop("readable")


def build_match_responses(validated: DataFrame) -> DataFrame:
    """Build each request's response: 202 with the parsed event, or 400 with the error."""
    return validated.select(
        "request_id",
        "received_at",
        when(_is_valid(), ACCEPTED).otherwise(BAD_REQUEST).alias("http_status"),
        "error_field",
        "error_message",
        *(
            when(_is_valid(), col(name)).alias(name)
            for name in ("event_id", "match_id", "event_type", "team_id", "ts")
        ),
    )


def parse_engagement_batches(requests: DataFrame) -> DataFrame:
    """Explode each batch request into one typed row per element, with its ``element_index``.

    A body that is not ``readable``, or has no elements, yields one row with a null index. A type
    mismatch in any field makes the whole body unreadable.
    """
    elements = posexplode_outer(when(col("readable"), col("message.events")))
    return (
        parse_messages(requests, "body", {"events": [ENGAGEMENT_FIELDS]})
        .select(
            "request_id",
            "received_at",
            "readable",
            elements.alias("element_index", "element"),
        )
        .withColumns(message_columns(extract_fields(col("element"), ENGAGEMENT_FIELDS)))
        .drop("element")
    )


def validate_engagements(parsed: DataFrame) -> DataFrame:
    """Validate parsed engagements, and normalize values that do not warrant a rejection.

    An unrecognized device becomes 'unknown', an invalid timestamp falls back to ``received_at``,
    and an empty ``related_game_event_id`` becomes null.
    """
    related_id = col("related_game_event_id")
    error_cols = _first_failure(
        (~col("readable"), None, INVALID_BODY),
        (col("element_index").isNull(), None, NO_EVENTS),
        (col("event_id").isNull(), "event_id", NOT_A_UUID),
        *(
            (col(name) == "", name, REQUIRED)
            for name in ("match_id", "user_id", "session_id")
        ),
        (
            ~col("engagement_type").isin(*ENGAGEMENT_TYPES),
            "engagement_type",
            BAD_ENGAGEMENT_TYPE,
        ),
        (
            (related_id != "") & canonical_uuid(related_id).isNull(),
            "related_game_event_id",
            NOT_A_UUID,
        ),
        (~col("game_minute").between(0, LAST_GAME_MINUTE), "game_minute", BAD_MINUTE),
    )
    device = col("device_type")
    return parsed.withColumns(
        {
            **error_cols,
            "related_game_event_id": canonical_uuid(related_id),
            "game_minute": col("game_minute").try_cast("int"),
            "device_type": when(device.isin(*DEVICE_TYPES), device).otherwise(
                "unknown"
            ),
            "ts": coalesce("sent_at", "received_at"),
        }
    ).drop("readable")


def ingest_receipts(validated: DataFrame) -> DataFrame:
    """Build a receipt per batch request. A batch is accepted even if every element is rejected."""
    is_element = col("element_index").isNotNull()
    return validated.groupBy(
        "request_id",
        "received_at",
        when(is_element, ACCEPTED).otherwise(BAD_REQUEST).alias("http_status"),
        when(is_element, "accepted").otherwise(col("error_message")).alias("message"),
    ).agg(
        count_if(_is_valid()).alias("accepted"),
        count_if(is_element & ~_is_valid()).alias("rejected"),
    )


def rejection_summary(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Summarize failures by endpoint and check, from validated match events and engagements."""
    combined = union_by_name(
        events.withColumn("endpoint", lit(EVENTS_ENDPOINT)),
        engagements.withColumn("endpoint", lit(ENGAGEMENTS_ENDPOINT)),
    )
    return (
        combined.filter(~_is_valid())
        .groupBy("endpoint", "error_field", "error_message")
        .agg(
            count("*").alias("failures"),
            count_distinct("request_id").alias("requests"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed every validation check."""
    return validated.filter(_is_valid())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed a field-level validation check."""
    return validated.filter(col("error_field").isNotNull())


def _is_valid() -> Column:
    return col("error_message").isNull()


def _first_failure(*checks: tuple[Column, str | None, str]) -> dict[str, Column]:
    error = coalesce(
        *(
            when(failed, array(lit(field).cast("string"), lit(message)))
            for failed, field, message in checks
        )
    )
    return {"error_field": error[0], "error_message": error[1]}
