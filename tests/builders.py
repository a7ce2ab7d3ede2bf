"""Builders for small test tables. All ids, names and messages are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.operators.messages import to_camel_case
from touchline.plans import EXPORT_TIME as NOW
from touchline.sources.schemas import BY_TABLE

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_TYPE_DEFAULTS = {"string": "", "int": 0, "bigint": 0, "timestamp": NOW}


def at(seconds):
    """Return ``NOW`` offset by the given number of seconds."""
    return NOW + timedelta(seconds=seconds)


def make_uuid(number):
    """Return a canonical UUID that sorts by ``number`` and contains hex letters."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


_COLUMN_DEFAULTS = {
    "event_id": make_uuid(0),
    "match_id": "m",
    "event_type": "pass",
    "team_id": 1,
    "metadata": "{}",
    "user_id": "a",
    "session_id": "s",
    "engagement_type": "reaction",
    "related_game_event_id": None,
    "device_type": "mobile",
    "left_at": None,
    "endpoint": "/api/events",
    "method": "POST",
    "status_code": 202,
    "extra": "{}",
    "topic": "events",
    "headers": None,
    "outcome": "success",
    "labels": "{}",
}


def make_arrow_table(table_name, rows):
    """Build an input table in Arrow format from dicts, filling omitted columns with defaults."""
    columns = [column.split() for column in BY_TABLE[table_name].split(",")]
    defaults = {
        column: _COLUMN_DEFAULTS.get(column, _TYPE_DEFAULTS.get(dtype))
        for column, dtype in columns
    }
    rows = list(rows)
    assert all(row.keys() <= defaults.keys() for row in rows)
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def make_dataframe(spark, table_name, columns, *values):
    """Build an input DataFrame from space-separated column names and a tuple of values per row."""
    names = columns.split()
    rows = (
        dict(zip(names, row if len(names) > 1 else [row], strict=True))
        for row in values
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_input_file(data_dir, table_name, rows):
    """Append rows to a table in ``data_dir`` as one new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    temp_path = table_dir / "_draft"
    pq.write_table(table, temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet")


def match_message(number=0, **changes):
    """Build a valid match message as a dict; fields set to ``...`` are omitted."""
    message = {
        "eventId": make_uuid(number),
        "matchId": "m",
        "eventType": "goal",
        "timestamp": "2025-05-31T20:00:00Z",
        "teamId": 1,
        "playerId": "player_1_9",
        "metadata": {"minute": 10},
    }
    return {
        name: value for name, value in (message | changes).items() if value is not ...
    }


def make_engagement_payload(number=0, **changes):
    """Build a valid engagement dict for a batch request; fields set to ``...`` are omitted."""
    payload = {
        "event_id": make_uuid(number),
        "match_id": "m",
        "user_id": "a",
        "session_id": "s",
        "engagement_type": "reaction",
        "engagement_subtype": "cheer",
        "game_minute": 45,
        "device_type": "mobile",
        "timestamp": "2025-05-31T20:00:00Z",
    }
    return {
        name: value for name, value in (payload | changes).items() if value is not ...
    }


def record(offset, message, **columns):
    """Build a ``topic_records`` row, serializing the message as JSON unless it is bytes or None."""
    value = (
        message if isinstance(message, bytes | None) else json.dumps(message).encode()
    )
    return {"record_offset": offset, "record_value": value, **columns}


def action_record(offset, **changes):
    """Build a ``topic_records`` row containing a valid engagement event."""
    payload = make_engagement_payload(offset, **changes)
    message = {to_camel_case(name): value for name, value in payload.items()}
    return record(offset, message, topic="engagements")
