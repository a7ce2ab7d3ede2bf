"""Audience turnover between game minutes, computed from the audience bitmaps alone.

Every metric is the cardinality of a bitmap union, or a difference of two such cardinalities. Bitmap
buckets hold disjoint sets of users, so each bucket (at most 256 minutes) is processed independently
and the counts are summed. No user IDs are read, so matches whose raw rows have expired can still
be queried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count, bitmap_or_agg, col, desc

from touchline.operators.bitmaps import merge_audiences

_BUCKET_KEY = ["match_id", "bucket"]
_MINUTE_KEY = ["match_id", "game_minute"]


def audience_turnover(audiences: DataFrame) -> DataFrame:
    """Compute an exact breakdown of ``active_users`` per game minute from ``MINUTE_AUDIENCES``.

    Each active user is ``first_seen`` in that minute, has ``stayed`` from the immediately preceding
    minute, or has ``returned`` after a gap. ``last_seen`` counts users in their last active minute.
    ``viewers_present`` also includes inactive users between their first and last minute, and
    ``reach`` is the cumulative distinct user count. Minutes without engagements are omitted.
    """
    bucket_window = Window.partitionBy(*_BUCKET_KEY)
    asc_window = bucket_window.orderBy("game_minute")
    desc_window = bucket_window.orderBy(desc("game_minute"))
    active_count = bitmap_count("users")
    prev_count, union_count = (
        _count_distinct_users(asc_window.rangeBetween(-1, end)) for end in (-1, 0)
    )
    counts = {
        "active_users": active_count,
        "first_seen": _count_new_users(asc_window),
        "stayed": active_count + prev_count - union_count,
        "last_seen": _count_new_users(desc_window),
    }
    minute_counts = (
        merge_audiences(audiences.repartition(*_BUCKET_KEY), [*_MINUTE_KEY, "bucket"])
        .withColumns(counts)
        .groupBy(*_MINUTE_KEY)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    match_window = Window.partitionBy("match_id").orderBy("game_minute")
    reach = F.sum("first_seen").over(match_window)
    churned_count = F.sum("last_seen").over(match_window) - col("last_seen")
    return minute_counts.select(
        *_MINUTE_KEY,
        "active_users",
        "first_seen",
        "stayed",
        (col("active_users") - col("first_seen") - col("stayed")).alias("returned"),
        "last_seen",
        (reach - churned_count).alias("viewers_present"),
        reach.alias("reach"),
    )


def _count_distinct_users(frame: WindowSpec) -> Column:
    return bitmap_count(bitmap_or_agg("users").over(frame))


def _count_new_users(window: WindowSpec) -> Column:
    """Count the users in the current row who appear in no preceding row of the window."""
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    return _count_distinct_users(cumulative) - _count_distinct_users(preceding)
