"""Reports on viewing sessions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import sessions
from touchline.plans import EXPORT_TIME
from touchline.sources import versions
from touchline.sources.inputs import read_session_versions


def latest_sessions(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return the latest reported version of each session."""
    return versions.latest_sessions(read_session_versions(spark, data_dir, match_id))


def concurrent_viewers(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORT_TIME,
    match_id: str | None = None,
) -> DataFrame:
    """Count concurrent viewers per match as of ``now``, in total and by device."""
    return sessions.concurrent_viewers(
        read_session_versions(spark, data_dir, match_id), now
    )


def concurrent_viewers_timeline(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return a per-minute time series of concurrent viewers for each match."""
    return sessions.concurrent_viewers_timeline(
        read_session_versions(spark, data_dir, match_id)
    )


def watch_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers and watch time by device, platform and country."""
    return sessions.watch_time_breakdown(read_session_versions(spark, data_dir))
