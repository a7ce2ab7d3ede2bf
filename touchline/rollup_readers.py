"""Read engagement rollups from a store, or compute them from an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from touchline.operators import bitmaps, rollups
from touchline.operators.rollups import BY_TYPE, Rollup
from touchline.operators.shaping import filter_by_match, union_by_name
from touchline.sources.inputs import read_table
from touchline.sources.store import Store


def read_rollup(
    spark: SparkSession, data_dir: str, rollup: Rollup, match_id: str | None = None
) -> DataFrame:
    """Read a rollup from ``data_dir``, or compute it from engagement events if not materialized."""
    table = Store(spark, data_dir).table(rollup.layout)
    if table.exists():
        return filter_by_match(table.read(), match_id)
    return rollup.partials(read_table(spark, data_dir, "engagement_events", match_id))


def read_audiences(
    spark: SparkSession, data_dir: str, match_id: str | None = None
) -> DataFrame:
    """Read per-minute audience bitmaps from ``data_dir``, or compute them if not materialized."""
    table = Store(spark, data_dir).table(bitmaps.MINUTE_AUDIENCES)
    if table.exists():
        return filter_by_match(table.read(), match_id)
    events_df = read_table(spark, data_dir, "engagement_events", match_id)
    return bitmaps.build_audience_bitmaps(bitmaps.aggregate_user_minutes(events_df))


def rollup_views(
    spark: SparkSession, data_dir: str, match_id: str | None = None
) -> dict[str, DataFrame]:
    """Return the three rollup-backed views by name, optionally filtered to ``match_id``."""
    by_type_df = read_rollup(spark, data_dir, BY_TYPE, match_id)
    minute_totals_df = bitmaps.audience_totals(
        read_audiences(spark, data_dir, match_id)
    )
    return {
        "v_peak_engagement": rollups.peak_engagement(minute_totals_df),
        "v_engagement_distribution": rollups.engagement_distribution(by_type_df),
        "v_reaction_breakdown": rollups.reaction_breakdown(by_type_df),
    }


def reconciled_views(
    spark: SparkSession, data_dir: str, match_id: str | None = None
) -> DataFrame:
    """Join each row of :func:`rollup_views` to its source event count, ``stored_rows``."""
    peaks_df, distribution_df, reactions_df = (
        df.withColumn("view_name", lit(name))
        for name, df in rollup_views(spark, data_dir, match_id).items()
    )
    minute = col("game_minute").cast("string")
    type_col = "engagement_type"
    count_col = "engagement_count"
    views_df = union_by_name(
        peaks_df.withColumn("item", minute).withColumnRenamed(
            "total_engagements", count_col
        ),
        distribution_df.withColumnRenamed(type_col, "item"),
        reactions_df.withColumnsRenamed(
            {"reaction_type": "item", "reaction_count": count_col}
        ),
    )
    reaction = when(col(type_col) == "reaction", col("engagement_subtype"))
    item_cols = [
        minute.alias("v_peak_engagement"),
        col(type_col).alias("v_engagement_distribution"),
        reaction.alias("v_reaction_breakdown"),
    ]
    join_keys = ["view_name", "match_id", "item"]
    events_df = read_table(spark, data_dir, "engagement_events", match_id)
    long_df = events_df.unpivot("match_id", item_cols, "view_name", "item").dropna(
        subset="item"
    )
    counts_df = long_df.groupBy(*join_keys).agg(count("*").alias("stored_rows"))
    joined_df = views_df.join(counts_df, join_keys, "full").fillna(
        0, [count_col, "stored_rows"]
    )
    return joined_df.select(
        *join_keys, count_col, "stored_rows", "unique_users", "percentage"
    )
