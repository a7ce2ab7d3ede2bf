"""Viewing sessions: sessionization of engagement events, concurrency and watch time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    count_if,
    floor,
    lead,
    lit,
    stack,
    struct,
    unix_micros,
    when,
)

from touchline.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    ceil_tick,
    tick_to_timestamp,
)
from touchline.operators.ordered import (
    FREQUENCY_COL,
    exact_percentiles,
    count_frequencies,
)
from touchline.operators.shaping import expand_range, filter_trailing_window
from touchline.sources.versions import (
    SESSION_DIMENSIONS,
    SESSION_COLUMNS,
    SESSION_KEY,
    VERSION_ORDER,
    latest_sessions,
    get_latest_versions_by,
)
from touchline.vocabulary import KNOWN_DEVICES

# A session expires after this long without a heartbeat.
HEARTBEAT_TIMEOUT = timedelta(minutes=5)


def concurrent_viewers(versions: DataFrame, now: datetime) -> DataFrame:
    """Count users with an active session per match. Device columns count sessions, not users."""
    # An active session's latest version is within the timeout, so older versions can be skipped.
    recent = filter_trailing_window(versions, "last_heartbeat", HEARTBEAT_TIMEOUT, now)
    active = get_latest_versions_by(recent, VERSION_ORDER[:4]).filter(
        F.col("left_at").isNull()
    )
    return active.groupBy("match_id").agg(
        count_distinct("user_id").alias("concurrent_viewers"),
        *(
            count_if(F.col("device_type") == d).alias(f"{d}_viewers")
            for d in KNOWN_DEVICES
        ),
    )


def concurrent_viewers_timeline(versions: DataFrame) -> DataFrame:
    """Count the users and sessions connected at the start of each clock minute, per match.

    Each session becomes a +1 and a -1 delta instead of one row per minute. Running sums per user
    detect when the user's first session opens and the last one closes; running sums per match give
    the timeline. Both windows process one row per minute with a delta, regardless of how many
    sessions a shared account has.
    """
    end_time = coalesce("left_at", F.col("last_heartbeat") + HEARTBEAT_TIMEOUT)
    start_tick = ceil_tick("joined_at", MINUTE)
    end_tick = ceil_tick(end_time, MINUTE)
    deltas = stack(lit(2), start_tick, lit(1), end_tick, lit(-1)).alias(
        "tick", "change"
    )
    num_open = F.sum("change").over(
        Window.partitionBy("match_id", "user_id").orderBy("tick")
    )
    match_deltas = (
        latest_sessions(versions)
        .filter(start_tick < end_tick)
        .select("match_id", "user_id", deltas)
        .groupBy("match_id", "user_id", "tick")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "arrivals",
            (num_open > 0).cast("int") - (num_open > F.col("change")).cast("int"),
        )
        .groupBy("match_id", "tick")
        .agg(F.sum("arrivals").alias("arrivals"), F.sum("change").alias("change"))
    )
    match_window = Window.partitionBy("match_id").orderBy("tick")
    intervals = match_deltas.withColumns(
        {
            "viewers": F.sum("arrivals").over(match_window),
            "open_sessions": F.sum("change").over(match_window),
            "until": lead("tick").over(match_window),
        }
    ).filter("open_sessions > 0")
    return expand_range(intervals, "minute", F.col("tick"), F.col("until") - 1).select(
        "match_id",
        tick_to_timestamp(F.col("minute"), MINUTE).alias("clock_minute"),
        "viewers",
        "open_sessions",
    )


def watch_time_breakdown(versions: DataFrame) -> DataFrame:
    """Aggregate sessions, users, watch time and engagements by dimension.

    The dimensions are device, platform and country, plus an overall total.
    """
    keys = ["dimension", "item"]
    seconds_col = "total_watch_time_seconds"
    dimensions = {
        "device": "device_type",
        "platform": "platform",
        "country": "country_code",
    }
    sessions = latest_sessions(versions).unpivot(
        ["user_id", seconds_col, "engagement_count"],
        [
            *(F.col(col).alias(name) for name, col in dimensions.items()),
            lit("").alias("all"),
        ],
        *keys,
    )
    totals = sessions.groupBy(*keys).agg(
        count_distinct("user_id").alias("viewers"),
        F.sum(seconds_col).alias("watch_seconds"),
        F.sum("engagement_count").alias("engagements"),
    )
    medians = exact_percentiles(
        count_frequencies(sessions, keys, seconds_col),
        keys,
        seconds_col,
        {"median_watch_seconds": 0.5},
        F.sum(FREQUENCY_COL).alias("session_count"),
    )
    return totals.join(medians, keys).select(
        *keys,
        "session_count",
        "viewers",
        "watch_seconds",
        "median_watch_seconds",
        "engagements",
    )


def session_signals() -> dict[str, Column]:
    """Map event time to ``last_leave_at`` for a leave, ``last_entry_at`` for a join/reconnect."""

    def ts_if_subtype(*subtypes: str) -> Column:
        is_session_event = F.col("engagement_type") == "session"
        return when(
            is_session_event & F.col("engagement_subtype").isin(*subtypes), F.col("ts")
        )

    return {
        "last_leave_at": ts_if_subtype("leave"),
        "last_entry_at": ts_if_subtype("join", "reconnect"),
    }


def track_sessions(engagements: DataFrame) -> DataFrame:
    """Aggregate engagement events into sessions; see :func:`merge_tracked_sessions`."""
    return merge_tracked_sessions(
        engagements.withColumns(
            {
                "joined_at": F.col("ts"),
                "last_heartbeat": F.col("ts"),
                "engagement_count": (F.col("engagement_type") != "session").cast(
                    "bigint"
                ),
                **session_signals(),
            }
        )
    )


def merge_tracked_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial session aggregates, in any order, into one row per session.

    A session spans its first to its last event and takes its device from the last. ``left_at`` is
    the time of its last 'leave', unless a 'join' or 'reconnect' came later. ``last_leave_at`` and
    ``last_entry_at`` are retained so that the result can be merged again.
    """
    merged = parts.groupBy(*SESSION_KEY).agg(
        F.max(struct("last_heartbeat", *SESSION_DIMENSIONS)).alias("latest"),
        F.min("joined_at").alias("joined_at"),
        F.max("last_leave_at").alias("last_leave_at"),
        F.max("last_entry_at").alias("last_entry_at"),
        F.sum("engagement_count").alias("engagement_count"),
    )
    has_rejoined = F.col("last_entry_at") > F.col("last_leave_at")
    left_at = when(has_rejoined, None).otherwise(F.col("last_leave_at"))
    watch_micros = unix_micros(coalesce(left_at, "last_heartbeat")) - unix_micros(
        "joined_at"
    )
    return (
        merged.select("*", "latest.*")
        .withColumn("left_at", left_at)
        .withColumn("total_watch_time_seconds", floor(watch_micros / to_micros(SECOND)))
        .select(*SESSION_COLUMNS, "last_leave_at", "last_entry_at")
    )
