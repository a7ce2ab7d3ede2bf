"""Pure-Python reference implementation of the message rules, used to verify the Spark jobs."""

import base64
import json
import re
import uuid
from datetime import UTC, datetime

from tests.compare import run_duckdb_query

MATCH_SCHEMA = {
    "eventId": str,
    "matchId": str,
    "eventType": str,
    "timestamp": str,
    "teamId": int,
    "playerId": str,
    "metadata": dict,
}
ENGAGEMENT_STRING_FIELDS = (
    "eventId",
    "matchId",
    "userId",
    "sessionId",
    "engagementType",
    "engagementSubtype",
    "relatedGameEventId",
    "deviceType",
    "platform",
    "countryCode",
    "content",
    "timestamp",
)
ENGAGEMENT_SCHEMA = {
    **dict.fromkeys(ENGAGEMENT_STRING_FIELDS, str),
    "gameMinute": int,
    "metadata": dict,
}
LOG_LINE_SCHEMA = {
    "time": str,
    "msg": str,
    "method": str,
    "path": str,
    "remote_addr": str,
    "user_agent": str,
    "status": int,
    "duration": int,
}


def read_table_rows(data_dir, table_name, where="true"):
    """Read the rows of an input table as dicts."""
    return run_duckdb_query(
        data_dir, f"SELECT * FROM {table_name} WHERE {where}"
    ).to_pylist()


def parse_json_or_text(text):
    """Parse JSON, returning the input as a string if parsing fails."""
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return str(text)


def read(payload, schema):
    """Parse a message against a schema, defaulting null or missing fields. Return None if invalid."""
    parsed = parse_json_or_text(
        payload.decode(errors="replace") if isinstance(payload, bytes) else payload
    )
    parsed = {} if parsed is None else parsed
    if not isinstance(parsed, dict):
        return None
    message = {
        key: field_type() if parsed.get(key) is None else parsed[key]
        for key, field_type in schema.items()
    }
    return (
        message
        if all(
            _has_type(message[key], field_type) for key, field_type in schema.items()
        )
        else None
    )


def normalize_uuid(text):
    """Return the canonical form of a UUID, or None if it is invalid."""
    hyphenated = "-".join(f"[0-9a-f]{{{digits}}}" for digits in (8, 4, 4, 4, 12))
    pattern = rf"{hyphenated}|\{{{hyphenated}\}}|urn:uuid:{hyphenated}|[0-9a-f]{{32}}"
    return str(uuid.UUID(text.lower())) if re.fullmatch(pattern, text.lower()) else None


def parse_timestamp(text):
    """Parse an RFC 3339 timestamp to a UTC datetime, or return None if it is invalid."""
    if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text):
        try:
            return datetime.fromisoformat(text).astimezone(UTC)
        except ValueError:
            pass
    return None


def stored_match_event(record):
    """Return the match event row the consumer stores, with parsed metadata, or None if rejected."""
    message = read(record["record_value"], MATCH_SCHEMA)
    if message is None or not (
        normalize_uuid(message["eventId"]) and message["matchId"]
    ):
        return None
    minute = message["metadata"].get("minute")
    minute = minute if _has_type(minute, int) else 0
    if not (0 <= minute <= 255 and 0 <= message["teamId"] <= 255):
        return None
    return (
        record["partition_id"],
        record["record_offset"],
        normalize_uuid(message["eventId"]),
        *(message[key] for key in ("matchId", "eventType", "teamId", "playerId")),
        minute,
        message["metadata"],
        _resolve_stored_timestamp(message, record),
    )


def stored_engagement(record):
    """Return the engagement row the consumer stores, with parsed metadata, or None if rejected."""
    message = read(record["record_value"], ENGAGEMENT_SCHEMA)
    if message is None or not (
        normalize_uuid(message["eventId"]) and message["matchId"] and message["userId"]
    ):
        return None
    if not 0 <= message["gameMinute"] <= 255:
        return None
    return (
        record["partition_id"],
        record["record_offset"],
        normalize_uuid(message["eventId"]),
        *(message[key] for key in ENGAGEMENT_STRING_FIELDS[1:6]),
        normalize_uuid(message["relatedGameEventId"]),
        message["gameMinute"],
        *(message[key] for key in ENGAGEMENT_STRING_FIELDS[7:11]),
        message["metadata"],
        _resolve_stored_timestamp(message, record),
    )


def parse_headers(record):
    """Parse an exported record's headers into (name, bytes) pairs, or return None if null."""
    if record["headers"] is None:
        return None
    return [
        (
            header["key"],
            None if header["value"] is None else base64.b64decode(header["value"]),
        )
        for header in json.loads(record["headers"])
    ]


def _has_type(value, expected_type):
    return type(value) is expected_type and (
        expected_type is not int or -(2**63) <= value < 2**63
    )


def _resolve_stored_timestamp(message, record):
    ts = parse_timestamp(message["timestamp"]) or record["ts"]
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)
