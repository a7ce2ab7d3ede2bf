"""UTC time arithmetic based on epoch offsets, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    left,
    length,
    lit,
    month,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    year,
)
from pyspark.sql.types import TimestampType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_RFC3339_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected as they depend on the host time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return lit(dt)


def shift_time(ts: Column | str, span: timedelta) -> Column:
    """Add the duration ``span`` to ``ts``."""
    return timestamp_micros(unix_micros(ts) + to_micros(span))


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``step`` since the epoch."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, to_micros(step)))


def floor_tick(ts: Column | str, step: timedelta) -> Column:
    """Return the number of ``step`` intervals from the epoch to ``ts``, rounded down."""
    micros = unix_micros(ts)
    return call_function(
        "div", micros - pmod(micros, to_micros(step)), lit(to_micros(step))
    )


def ceil_tick(ts: Column | str, step: timedelta) -> Column:
    """Return the number of ``step`` intervals from the epoch to ``ts``, rounded up."""
    micros = unix_micros(ts)
    return call_function(
        "div", micros + pmod(-micros, to_micros(step)), lit(to_micros(step))
    )


def tick_to_timestamp(tick: Column, step: timedelta) -> Column:
    """Convert a tick index from :func:`floor_tick` or :func:`ceil_tick` to a timestamp."""
    return timestamp_micros(tick * to_micros(step))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, truncating both to whole milliseconds first."""
    return unix_millis(end) - unix_millis(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return date_from_unix_date(floor_tick(ts, DAY).cast("int"))


def month_key(ts: Column | str) -> Column:
    """Return the UTC month of ``ts`` as a yyyyMM integer."""
    date = utc_date(ts)
    return year(date) * 100 + month(date)


def day_key(ts: Column | str) -> Column:
    """Return the UTC day of ``ts`` as a yyyyMMdd integer."""
    return month_key(ts) * 100 + dayofmonth(utc_date(ts))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds; return null for invalid input.

    A plain cast would accept date-only and padded strings, and reject offsets beyond 18 hours.
    """
    wall_clock = concat(left(text, length(text) - 6), lit("Z")).try_cast(
        TimestampType()
    )
    hours, minutes = (
        substring(text, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    offset_minutes = (hours * 60 + minutes) * when(
        substring(text, -6, 1) == "+", 1
    ).otherwise(-1)
    parsed = when(text.endswith("Z"), text.try_cast(TimestampType())).otherwise(
        timestamp_micros(unix_micros(wall_clock) - offset_minutes * to_micros(MINUTE))
    )
    return when(text.rlike(_RFC3339_PATTERN), parsed)


def format_rfc3339(ts: Column | str) -> Column:
    """Format ``ts`` as an RFC 3339 string in UTC, with no trailing zeros in fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    wall_clock = timestamp_add("MICROSECOND", unix_micros(ts), epoch).cast("string")
    return concat(replace(wall_clock, lit(" "), lit("T")), lit("Z"))
