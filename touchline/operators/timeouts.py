"""Timeout detection for sessions that become inactive without a leave event.

Events are bucketed into time slots as long as the timeout. A gap that exceeds the timeout cannot
fit within one slot, so only a session's first and last event per slot are needed, regardless of
how many events a shared account produces.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lead

from touchline.functions.times import timestamp_literal, floor_tick, shift_time
from touchline.operators.sessions import HEARTBEAT_TIMEOUT, session_signals
from touchline.sources.versions import SESSION_KEY


def activity_slots(
    engagements: DataFrame, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Return the first event, last event, last leave and last entry times per session and slot."""
    time_cols = {
        "first_seen_at": F.col("ts"),
        "last_seen_at": F.col("ts"),
        **session_signals(),
    }
    return merge_slots(engagements.withColumns(time_cols), timeout)


def merge_slots(slots: DataFrame, timeout: timedelta = HEARTBEAT_TIMEOUT) -> DataFrame:
    """Merge :func:`activity_slots` output across batches into one row per session and slot."""
    max_cols = ("last_seen_at", "last_leave_at", "last_entry_at")
    return (
        slots.groupBy(*SESSION_KEY, floor_tick("last_seen_at", timeout).alias("slot"))
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            *(F.max(col).alias(col) for col in max_cols),
        )
        .drop("slot")
    )


def session_timeouts(
    slots: DataFrame, now: datetime, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Return one row per inactivity gap that has timed out as of ``now``.

    ``slots`` must contain all the merged slots of each session. A session that has left cannot
    time out until a later join or reconnect. An event exactly at the deadline prevents the
    timeout. ``resumed_at`` is the time of the session's next event.
    """
    window = Window.partitionBy(*SESSION_KEY).orderBy("last_seen_at")
    left_at, entered_at = (
        F.max(col).over(window) for col in ("last_leave_at", "last_entry_at")
    )
    gaps = slots.select(
        *SESSION_KEY,
        "last_seen_at",
        shift_time("last_seen_at", timeout).alias("timed_out_at"),
        lead("first_seen_at").over(window).alias("resumed_at"),
        (left_at.isNull() | (entered_at > left_at)).alias("is_present"),
    )
    exceeds_timeout = isnull("resumed_at") | (
        F.col("resumed_at") > F.col("timed_out_at")
    )
    is_due = F.col("timed_out_at") <= timestamp_literal(now)
    return gaps.filter(F.col("is_present") & exceeds_timeout & is_due).drop(
        "is_present"
    )
