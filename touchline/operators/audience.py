"""Audience metrics computed directly from the stored engagement rows.

Each operator aggregates before applying a window function, so a match's window partition holds
its game minutes or types, never its raw rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    lit,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
)

from touchline.functions.jsontext import TEXT, extract_member
from touchline.functions.sketches import estimate_distinct_count, build_hll_sketch
from touchline.functions.times import MINUTE, floor_time
from touchline.operators.shaping import percent_of_total, filter_trailing_window

RATE_WINDOW = timedelta(hours=2)
REGULATION_MINUTES = 90


def count_engagements_per_minute(engagements: DataFrame) -> DataFrame:
    """Count ``engagements`` per match and game minute."""
    return engagements.groupBy("match_id", "game_minute").agg(
        count("*").alias("engagements")
    )


def engagement_type_counts(engagements: DataFrame) -> DataFrame:
    """Count rows per match and engagement type."""
    by_type = engagements.groupBy("match_id", "engagement_type")
    return by_type.agg(count("*").alias("engagement_count"))


def engagement_clock_timeline(engagements: DataFrame) -> DataFrame:
    """Count rows per match and wall-clock minute, in time order; gaps are not filled."""
    return (
        engagements.groupBy("match_id", floor_time("ts", MINUTE).alias("clock_minute"))
        .agg(count("*").alias("engagement_count"))
        .orderBy("match_id", "clock_minute")
    )


def engagement_rate(engagements: DataFrame, now: datetime) -> DataFrame:
    """Compute each match's engagements in the last two hours: total, per user, per regulation minute."""
    total = count("*")
    user_count = count_distinct("user_id")
    return (
        filter_trailing_window(engagements, "ts", RATE_WINDOW, now)
        .groupBy("match_id")
        .agg(
            total.alias("total_engagements"),
            user_count.alias("unique_engaged_users"),
            (total / user_count).alias("engagements_per_user"),
            (total / REGULATION_MINUTES).alias("engagements_per_minute"),
        )
    )


def rank_minutes_by_count(count_col: str) -> Column:
    """Rank a match's game minutes from 1 by descending count, breaking ties by earliest minute."""
    return row_number().over(
        Window.partitionBy("match_id").orderBy(desc(count_col), "game_minute")
    )


def top_engagement_minute(engagements: DataFrame) -> DataFrame:
    """Return each match's peak game minute, with its engagement and distinct user counts."""
    minute_counts = engagements.groupBy("match_id", "game_minute").agg(
        count("*").alias("engagement_count"),
        count_distinct("user_id").alias("unique_users"),
    )
    ranked = minute_counts.withColumn(
        "place", rank_minutes_by_count("engagement_count")
    )
    return ranked.filter("place = 1").drop("place")


def viewer_retention(engagements: DataFrame) -> DataFrame:
    """Compute active users per game minute as a percentage of the match's first observed minute.

    This is not a cohort metric: the users can differ between minutes, and it can exceed 100.
    """
    retention = _compute_retention(engagements, count_distinct("user_id"))
    return retention.drop("first_minute").orderBy("match_id", "game_minute")


def approx_viewer_retention(engagements: DataFrame) -> DataFrame:
    """Approximate :func:`viewer_retention` with HLL sketches to avoid shuffling user ids."""
    return _compute_retention(
        engagements, estimate_distinct_count(build_hll_sketch("user_id"))
    )


def cohort_retention(engagements: DataFrame, period_minutes: int = 15) -> DataFrame:
    """Compute retention per period, grouping users into cohorts by their first period in a match.

    Periods are ``period_minutes`` game minutes long and labelled by their first minute. Unlike
    :func:`viewer_retention` this tracks the same users, so a curve starts at 100 and never rises.
    """
    period_start = col("game_minute") - col("game_minute") % period_minutes
    user_spans = engagements.groupBy("match_id", "user_id").agg(
        F.min(period_start).alias("cohort_minute"),
        F.max(period_start).alias("last_minute"),
    )
    cohort_keys = ["match_id", "cohort_minute"]
    periods = sequence("cohort_minute", "last_minute", lit(period_minutes))
    return (
        user_spans.groupBy(*cohort_keys, "last_minute")
        .count()
        .withColumn("game_minute", explode(periods))
        .groupBy(*cohort_keys, "game_minute")
        .agg(F.sum("count").alias("viewers"))
        .withColumn(
            "cohort_size", F.max("viewers").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retained_pct", col("viewers") * 100.0 / col("cohort_size"))
    )


def viewer_count_deltas(engagements: DataFrame) -> DataFrame:
    """Return ``viewers`` deltas: +1 at a user's first game minute in a match, -1 after the last."""
    user_spans = engagements.groupBy("match_id", "user_id").agg(
        F.min("game_minute").alias("arrives"), (F.max("game_minute") + 1).alias("gone")
    )
    deltas = stack(lit(2), "arrives", lit(1), "gone", lit(-1))
    return user_spans.select("match_id", deltas.alias("game_minute", "viewers"))


def audience_summary(engagements: DataFrame) -> DataFrame:
    """Return each match's total engagements, peak concurrent viewers, their ratio and peak minute."""
    window = Window.partitionBy("match_id").orderBy("game_minute")
    peak_viewers = (
        viewer_count_deltas(engagements)
        .groupBy("match_id", "game_minute")
        .agg(F.sum("viewers").alias("viewers"))
        .withColumn("viewers", F.sum("viewers").over(window))
        .groupBy("match_id")
        .agg(F.max("viewers").alias("peak_viewers"))
    )
    minute_sort_key = struct(-col("engagements"), "game_minute")
    totals = (
        count_engagements_per_minute(engagements)
        .groupBy("match_id")
        .agg(
            F.sum("engagements").alias("total_engagements"),
            min_by("game_minute", minute_sort_key).alias("peak_game_minute"),
            F.max("engagements").alias("peak_engagements"),
        )
    )
    return totals.join(peak_viewers, "match_id").select(
        "match_id",
        "total_engagements",
        "peak_viewers",
        (col("total_engagements") / col("peak_viewers")).alias(
            "engagements_per_viewer"
        ),
        "peak_game_minute",
        "peak_engagements",
    )


def persona_tag() -> Column:
    """Extract the persona tag set by the viewer's app from the metadata, or null if absent."""
    return extract_member(col("metadata"), "persona", TEXT)


def persona_mix(engagements: DataFrame) -> DataFrame:
    """Return the row count, user count and share of each engagement type per persona.

    Untagged rows are grouped under 'unknown'.
    """
    persona = coalesce(persona_tag(), lit("unknown")).alias("persona")
    return (
        engagements.groupBy(persona, "engagement_type")
        .agg(
            count("*").alias("engagements"),
            count_distinct("user_id").alias("unique_users"),
        )
        .withColumn("share_percent", percent_of_total("engagements", "persona"))
    )


def _compute_retention(engagements: DataFrame, user_count: Column) -> DataFrame:
    window = Window.partitionBy("match_id").orderBy("game_minute")
    initial_users = first("active_users").over(window)
    return (
        engagements.groupBy("match_id", "game_minute")
        .agg(user_count.alias("active_users"))
        .select(
            "match_id",
            "game_minute",
            first("game_minute").over(window).alias("first_minute"),
            "active_users",
            initial_users.alias("initial_users"),
            (col("active_users") * 100.0 / initial_users).alias("retention_pct"),
        )
    )
