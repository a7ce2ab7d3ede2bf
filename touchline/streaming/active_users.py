"""Exact active user counts per match, over five-minute windows that slide every minute."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, sequence

from touchline.functions.times import MINUTE, floor_time, floor_tick, tick_to_timestamp
from touchline.operators.shaping import union_by_name
from touchline.sources import upkeep
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming.jobs import Job

WINDOW = timedelta(minutes=5)


def _merge_active_user_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("match_id", "window_start").agg(
        F.sum("engagements").alias("engagements"),
        F.sum("active_users").alias("active_users"),
    )


ACTIVE_USERS = Layout(
    "active_users",
    "match_id string, window_start timestamp, engagements bigint, active_users bigint",
    by_day("window_start"),
    order=("match_id", "window_start"),
    merge=_merge_active_user_counts,
)

_USER_ACTIVITY_MINUTES = Layout(
    "active_user_sightings",
    "match_id string, user_id string, minute timestamp",
    by_day("minute"),
    order=("minute", "match_id"),
)


def maintain_active_users(engagements: DataFrame, store: Store) -> Job:
    """Build a job that incrementally updates ``ACTIVE_USERS`` from a stream of viewer actions.

    Storing a set of users per window would put the entire audience in one state row. Instead, each
    user's active minutes are stored as rows, and a batch increments a window's user count only for
    users who are new to that window. Windows are never recomputed.
    """
    counts_table = store.table(ACTIVE_USERS)
    activity_table = store.table(_USER_ACTIVITY_MINUTES)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        by_user_minute = batch_df.groupBy(
            "match_id", "user_id", floor_time("ts", MINUTE).alias("minute")
        )
        with cached(by_user_minute.agg(count("*").alias("engagements"))) as activity_df:
            history_df = upkeep.read_by_keys_and_time(
                activity_table, activity_df, ["match_id", "user_id"], WINDOW
            )
            counts_table.append(
                _compute_window_increments(activity_df, history_df), batch
            )
            # Write the activity last, so that a retried batch still treats its users as new.
            activity_table.append(activity_df, batch)

    input_df = engagements.select("match_id", "user_id", "ts")
    return Job("follow_active_users", input_df, process_batch, store)


def _compute_window_increments(
    activity_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute each window's increments from new activity. History rows have no ``engagements``."""
    minute = floor_tick("minute", MINUTE)
    window_starts = explode(sequence(minute - (WINDOW // MINUTE - 1), minute))
    return _merge_active_user_counts(
        union_by_name(activity_df, history_df)
        .withColumn("start", window_starts)
        .groupBy(
            "match_id",
            tick_to_timestamp(col("start"), MINUTE).alias("window_start"),
            "user_id",
        )
        .agg(
            F.sum("engagements").alias("engagements"),
            bool_and(col("engagements").isNotNull())
            .cast("bigint")
            .alias("active_users"),
        )
        .filter(col("engagements").isNotNull())
    )
