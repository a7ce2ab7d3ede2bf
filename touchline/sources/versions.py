"""Deduplicate reported sessions to their latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from touchline.sources import schemas

SESSION_KEY = ("match_id", "user_id", "session_id")
SESSION_COLUMNS = schemas.column_names(schemas.ACTIVE_SESSIONS)
SESSION_DIMENSIONS = ("device_type", "platform", "country_code")

# Versions are compared by these columns in order; nulls sort lowest.
VERSION_ORDER = (
    "last_heartbeat",
    "left_at",
    "engagement_count",
    *SESSION_DIMENSIONS,
    "joined_at",
    "total_watch_time_seconds",
)


def latest_sessions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each session, with all of its columns.

    Versions are totally ordered, so the result does not depend on arrival order.
    """
    return get_latest_versions_by(versions, VERSION_ORDER).select(*SESSION_COLUMNS)


def get_latest_versions_by(
    versions: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    """Return each session's key and the ``order_columns`` of its latest version.

    ``order_columns`` must be a prefix of :data:`VERSION_ORDER`.
    """
    latest_df = versions.groupBy(*SESSION_KEY).agg(
        F.max(struct(*order_columns)).alias("newest")
    )
    return latest_df.select(*SESSION_KEY, "newest.*")
