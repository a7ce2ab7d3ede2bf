"""Viewer engagement reports, and the jobs that rebuild their rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import audience, bitmaps, documents, rollups, turnover
from touchline.operators.bitmaps import MINUTE_AUDIENCES
from touchline.operators.rollups import BY_DEVICE, BY_TYPE, PER_MINUTE, Rollup
from touchline.plans import EXPORT_TIME
from touchline.rollup_readers import read_audiences, read_rollup
from touchline.sources.fanout import run_concurrently
from touchline.sources.inputs import is_exported, read_table, with_source_file
from touchline.sources.store import Store
from touchline.streaming import feeds, rebuilds
from touchline.streaming.jobs import CATCH_UP, TriggerConfig
from touchline.streaming.rollups import numbered_audiences


def engagement_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Rebuild the rollup by game minute, type and clock minute, and the exact audience bitmaps.

    An in-place rebuild that would drop expired days is rejected unless ``force`` is set.
    """
    return _rebuild_rollup(spark, data_dir, out_dir, PER_MINUTE, force)


def engagement_by_type(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Rebuild the hourly rollup by type and subtype from the stored rows.

    An in-place rebuild that would drop expired days is rejected unless ``force`` is set.
    """
    rebuilt = _rebuild_rollup(spark, data_dir, out_dir, BY_TYPE, force)
    return rebuilt.withColumnRenamed("engagement_count", "total_count")


def engagement_by_device(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Rebuild the hourly rollup by device and platform from the stored rows.

    An in-place rebuild that would drop expired days is rejected unless ``force`` is set.
    """
    return _rebuild_rollup(spark, data_dir, out_dir, BY_DEVICE, force)


def peak_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    match_id: str | None = None,
    estimate: bool = False,
) -> DataFrame:
    """Rank every game minute of each match by aggregating the per-minute rollup.

    Distinct users are counted exactly from bitmaps, or from sketches if ``estimate`` is set.
    """
    if estimate:
        sketches = read_rollup(spark, data_dir, PER_MINUTE, match_id)
        return rollups.peak_engagement(
            PER_MINUTE.totals(sketches, "match_id", "game_minute")
        )
    audiences = read_audiences(spark, data_dir, match_id)
    return rollups.peak_engagement(bitmaps.audience_totals(audiences))


def audience_turnover(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Count new, retained, returning and churned users per game minute from audience bitmaps."""
    return turnover.audience_turnover(read_audiences(spark, data_dir, match_id))


def reaction_breakdown(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """List each match's reactions, most frequent first, from the by-type rollup."""
    return rollups.reaction_breakdown(read_rollup(spark, data_dir, BY_TYPE, match_id))


def engagement_distribution(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Compute each engagement type's share of the match total, from the by-type rollup."""
    return rollups.engagement_distribution(
        read_rollup(spark, data_dir, BY_TYPE, match_id)
    )


def approx_audience_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Estimate daily, weekly and all-time distinct viewers using only the by-device rollup.

    If ``data_dir`` is a store, its rollup is read directly. If it is an export, new files are first
    loaded into the rollups in ``out_dir``, which retain days whose raw rows have been deleted.
    """
    if is_exported(spark, data_dir, "engagement_events"):
        store = Store(spark, out_dir)
        feeds.load(store, data_dir, feeds.ENGAGEMENT_ROLLUPS, pace=pace)
        data_dir = store.root
    return rollups.audience_reach(read_rollup(spark, data_dir, BY_DEVICE))


def engagement_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_id: str | None = None,
) -> DataFrame:
    """Write a JSON document per match to ``engagement_metrics``, and return the metric entries."""
    store = Store(spark, out_dir)
    entries = documents.engagement_metrics(_engagements(spark, data_dir, match_id))
    entries = store.save("engagement_metric_entries", entries)
    store.save("engagement_metrics", documents.engagement_documents(entries), "json")
    return entries


def engagement_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORT_TIME,
    match_id: str | None = None,
) -> DataFrame:
    """Compute engagements per user and per minute for each match in the last two hours."""
    return audience.engagement_rate(_engagements(spark, data_dir, match_id), now)


def top_engagement_minute(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Find the game minute with the most engagements in each match."""
    return audience.top_engagement_minute(_engagements(spark, data_dir, match_id))


def engagement_clock_timeline(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Aggregate each match's engagements by clock minute."""
    return audience.engagement_clock_timeline(_engagements(spark, data_dir, match_id))


def engagement_type_counts(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Count each match's stored engagements by type, to reconcile loads and rollups."""
    return audience.engagement_type_counts(_engagements(spark, data_dir, match_id))


def audience_summary(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return each match's peak audience, engagements per viewer and busiest minute."""
    return audience.audience_summary(_engagements(spark, data_dir, match_id))


def viewer_retention(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Compute each match's retention curve: active users per minute versus its first minute."""
    return audience.viewer_retention(_engagements(spark, data_dir, match_id))


def approx_viewer_retention(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Compute the retention curves from approximate distinct user counts."""
    return audience.approx_viewer_retention(_engagements(spark, data_dir, match_id))


def cohort_retention(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Compute retention for viewer cohorts, grouped by their first 15-minute period in a match."""
    return audience.cohort_retention(_engagements(spark, data_dir, match_id))


def persona_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the engagements of each persona tag."""
    return audience.persona_mix(_engagements(spark, data_dir))


def _engagements(
    spark: SparkSession, data_dir: str, match_id: str | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "engagement_events", match_id)


def _rebuild_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None, rollup: Rollup, force: bool
) -> DataFrame:
    """Overwrite and return a rollup table. ``PER_MINUTE`` also rebuilds the audience bitmaps."""
    store = Store(spark, out_dir)
    engagements = _engagements(spark, data_dir)
    exported = is_exported(spark, data_dir, "engagement_events")
    if store.lies_in(data_dir) and not (exported or force):
        rebuilds.check_rebuild_in_place(store, rollup.layout)
    # Track source files only for a persistent store, which may see the same files in a later run.
    source_files = with_source_file(engagements) if exported and out_dir else None

    def rebuild_sketches() -> None:
        rebuilds.replace_rollup(
            store, rollup.layout, rollup.rebuilt(engagements), source_files
        )

    def rebuild_bitmaps() -> None:
        with numbered_audiences(engagements, store) as audiences:
            rebuilds.replace_rollup(store, MINUTE_AUDIENCES, audiences, source_files)

    run_concurrently(
        spark,
        *(
            [rebuild_bitmaps, rebuild_sketches]
            if rollup == PER_MINUTE
            else [rebuild_sketches]
        ),
    )
    rebuilt = store.table(rollup.layout).read()
    return rebuilt.drop("user_sketch").withColumnRenamed(
        "counted_users", "unique_users"
    )
