"""The three engagement rollups and the reports derived from them.

Each rollup row holds a count and a bounded-size HLL sketch of its distinct users. Rows can be
merged in any order, across batches and to any coarser grain; merged user counts are estimates.
See :mod:`~touchline.operators.bitmaps` for exact audiences.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_union_agg,
    lit,
    unix_date,
    when,
)

from touchline.functions.sketches import estimate_distinct_count, build_hll_sketch
from touchline.functions.times import HOUR, MINUTE, floor_time, utc_date
from touchline.operators.audience import rank_minutes_by_count
from touchline.operators.shaping import percent_of_total
from touchline.sources.layouts import Layout, by_day
from touchline.sources.schemas import column_names

_COUNT_COL = "engagement_count"


@dataclass(frozen=True)
class Rollup:
    """An aggregation of engagements by match, two dimensions and a clock-time bucket."""

    name: str
    dimension_schema: str
    bucket: str
    step: timedelta

    @property
    def dimensions(self) -> list[str]:
        """The names of the two dimension columns."""
        return column_names(self.dimension_schema)

    @property
    def key(self) -> tuple[str, ...]:
        """The columns of the rollup's grouping key."""
        return ("match_id", *self.dimensions, self.bucket)

    @property
    def layout(self) -> Layout:
        """The layout of the rollup's table."""
        return Layout(
            f"engagement_{self.name}",
            f"match_id string, {self.dimension_schema}, {self.bucket} timestamp, "
            f"{_COUNT_COL} bigint, user_sketch binary, counted_users bigint",
            by_day(self.bucket),
            order=self.key,
            optional=("counted_users",),
        )

    def partials(self, engagements_df: DataFrame) -> DataFrame:
        """Aggregate a batch of engagements into partial rollup rows in a single shuffle."""
        return (
            self._bucketed(engagements_df)
            .groupBy(*self.key)
            .agg(
                count("*").alias(_COUNT_COL),
                build_hll_sketch("user_id").alias("user_sketch"),
                lit(None).cast("bigint").alias("counted_users"),
            )
        )

    def rebuilt(self, engagements_df: DataFrame) -> DataFrame:
        """Rebuild the rollup from all engagements, with both sketches and exact user counts."""
        per_user_df = (
            self._bucketed(engagements_df).groupBy(*self.key, "user_id").count()
        )
        return per_user_df.groupBy(*self.key).agg(
            F.sum("count").alias(_COUNT_COL),
            build_hll_sketch("user_id").alias("user_sketch"),
            count("*").alias("counted_users"),
        )

    def compacted(self, rollup_df: DataFrame) -> DataFrame:
        """Merge rollup rows that share a key."""
        return rollup_df.groupBy(*self.key).agg(
            F.sum(_COUNT_COL).alias(_COUNT_COL),
            hll_union_agg("user_sketch").alias("user_sketch"),
            _exact_users_if_unmerged().alias("counted_users"),
        )

    def totals(self, rollup_df: DataFrame, *group_cols: str) -> DataFrame:
        """Return ``engagement_count`` and ``unique_users`` by ``group_cols`` or the full key."""
        user_count = coalesce(
            _exact_users_if_unmerged(),
            estimate_distinct_count(hll_union_agg("user_sketch")),
        )
        grouped = rollup_df.groupBy(*(group_cols or self.key))
        return grouped.agg(
            F.sum(_COUNT_COL).alias(_COUNT_COL), user_count.alias("unique_users")
        )

    def _bucketed(self, engagements_df: DataFrame) -> DataFrame:
        return engagements_df.withColumn(self.bucket, floor_time("ts", self.step))


PER_MINUTE = Rollup(
    "per_minute", "game_minute int, engagement_type string", "window_start", MINUTE
)
BY_TYPE = Rollup(
    "by_type", "engagement_type string, engagement_subtype string", "hour_start", HOUR
)
BY_DEVICE = Rollup(
    "by_device", "device_type string, platform string", "hour_start", HOUR
)
ROLLUPS = (PER_MINUTE, BY_TYPE, BY_DEVICE)


def peak_engagement(minute_totals_df: DataFrame) -> DataFrame:
    """Rank each match's game minutes by engagement count, using per-minute rollup totals."""
    return (
        minute_totals_df.withColumnRenamed(_COUNT_COL, "total_engagements")
        .withColumn("busy_rank", rank_minutes_by_count("total_engagements"))
        .orderBy("match_id", "busy_rank")
    )


def reaction_breakdown(by_type_df: DataFrame) -> DataFrame:
    """Count each match's reactions from the by-type rollup, most frequent first."""
    return (
        by_type_df.filter(col("engagement_type") == "reaction")
        .groupBy("match_id", col("engagement_subtype").alias("reaction_type"))
        .agg(F.sum(_COUNT_COL).alias("reaction_count"))
        .orderBy("match_id", desc("reaction_count"), "reaction_type")
    )


def engagement_distribution(by_type_df: DataFrame) -> DataFrame:
    """Return each type's share of a match's engagements from the by-type rollup, largest first."""
    return (
        by_type_df.groupBy("match_id", "engagement_type")
        .agg(F.sum(_COUNT_COL).alias(_COUNT_COL))
        .withColumn("percentage", percent_of_total(_COUNT_COL, "match_id"))
        .orderBy("match_id", desc(_COUNT_COL), "engagement_type")
    )


def audience_reach(by_device_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users from the by-device sketches.

    The window functions process one sketch per calendar day, regardless of the input row count.
    """
    daily_df = by_device_df.groupBy(utc_date("hour_start").alias("event_date")).agg(
        F.sum(_COUNT_COL).alias("engagements"),
        hll_union_agg("user_sketch").alias("user_sketch"),
    )
    date_window = Window.orderBy(unix_date("event_date"))
    merged_sketch = hll_union_agg("user_sketch")
    return daily_df.select(
        "event_date",
        "engagements",
        estimate_distinct_count(col("user_sketch")).alias("daily_users"),
        estimate_distinct_count(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("weekly_users"),
        estimate_distinct_count(merged_sketch.over(date_window)).alias("users_to_date"),
    )


def _exact_users_if_unmerged() -> Column:
    """Return the exact user count for single-row groups, else null, as merging invalidates it."""
    return when(count("*") == 1, F.max("counted_users"))
