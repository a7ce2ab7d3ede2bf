"""Partitioning and storage layout definitions, including those of the four stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string

from touchline.functions.times import day_key, month_key
from touchline.sources import schemas
from touchline.sources.versions import SESSION_KEY, latest_sessions


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the UTC day or month of a timestamp column, e.g. ``ts_day=20250531``."""

    source: str
    monthly: bool = False

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"{self.source}_{'month' if self.monthly else 'day'}"

    def key(self, ts: Column | None = None) -> Column:
        """Return the partition key expression for ``ts``, defaulting to the source column."""
        if ts is None:
            return _cached_partition_key(self)
        return month_key(ts) if self.monthly else day_key(ts)

    def key_text(self) -> Column:
        """Format the partition column as a yyyyMMdd or yyyyMM string."""
        return format_string("%06d" if self.monthly else "%08d", self.name)

    def key_at(self, ts: datetime) -> int:
        """Return the partition key for a datetime."""
        return int(ts.astimezone(UTC).strftime("%Y%m" if self.monthly else "%Y%m%d"))


@cache
def _cached_partition_key(partitioning: Partitioning) -> Column:
    """Return the partition key expression, cached because every write in every batch uses it."""
    return partitioning.key(col(partitioning.source))


def by_day(source_col: str) -> Partitioning:
    """Partition by the UTC day of a timestamp column."""
    return Partitioning(source_col)


def by_month(source_col: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning(source_col, monthly=True)


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and physical layout.

    ``order`` is the sort order within each file, so filters on its leading columns skip row groups.
    ``lookups`` columns get Bloom filters. ``optional`` columns are null if a writer omits them.

    If ``merge`` is set, batches append partial rows instead of rewriting partitions. The function
    merges them into one row per key during compaction and on read.
    """

    name: str
    schema: str
    partitioning: Partitioning | None = None
    order: tuple[str, ...] = ()
    lookups: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    time_to_live: timedelta | None = None
    file_format: str = "parquet"
    merge: Callable[[DataFrame], DataFrame] | None = None


MATCH_EVENTS = Layout(
    "match_events",
    f"partition_id bigint, record_offset bigint, {schemas.MATCH_EVENTS}",
    by_day("ts"),
    order=("match_id", "ts", "event_type"),
    optional=("partition_id", "record_offset"),
    time_to_live=timedelta(days=90),
)

ENGAGEMENT_EVENTS = Layout(
    "engagement_events",
    f"partition_id bigint, record_offset bigint, {schemas.ENGAGEMENT_EVENTS}",
    by_day("ts"),
    order=("match_id", "engagement_type", "ts", "user_id"),
    lookups=("user_id", "session_id", "related_game_event_id"),
    optional=("partition_id", "record_offset"),
    time_to_live=timedelta(days=30),
)

ACTIVE_SESSIONS = Layout(
    "active_sessions",
    schemas.ACTIVE_SESSIONS,
    by_day("joined_at"),
    order=SESSION_KEY,
    time_to_live=timedelta(days=7),
    merge=latest_sessions,
)

# Session history: keeps every reported version as a separate row.
SESSION_VERSIONS = replace(ACTIVE_SESSIONS, name="active_session_versions", merge=None)

API_EVENTS = Layout(
    "api_events",
    f"line_id bigint, {schemas.API_EVENTS}",
    by_month("ts"),
    order=("ts", "endpoint", "method"),
    optional=("line_id",),
    time_to_live=timedelta(days=90),
)

FLUSH_LOG = Layout(
    "consumer_flushes",
    f"""{schemas.CONSUMER_FLUSHES}, flush_no bigint, stored bigint, quarantined bigint,
    offset_lag bigint""",
)

STORED_TABLES = {
    layout.name: layout
    for layout in (MATCH_EVENTS, ENGAGEMENT_EVENTS, ACTIVE_SESSIONS, API_EVENTS)
}
