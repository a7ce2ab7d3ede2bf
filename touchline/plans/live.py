"""Streaming jobs. Each job returns its output table once it has caught up or is stopped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.functions.times import timestamp_literal
from touchline.operators.rollups import ROLLUPS
from touchline.operators.shaping import union_by_name
from touchline.plans import EXPORT_TIME
from touchline.sources import layouts
from touchline.sources.inputs import is_exported, stream_table
from touchline.sources.store import Store
from touchline.sources.versions import SESSION_COLUMNS
from touchline.streaming import (
    active_users,
    feeds,
    impact,
    rates,
    rollups,
    scoreboard,
    sessions,
)
from touchline.streaming.alerts import AlertMonitor
from touchline.streaming.corrections import create_clock
from touchline.streaming.jobs import CATCH_UP, TriggerConfig, run
from touchline.streaming.timeouts import SessionTimeoutTracker


def maintain_engagement_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update and compact the three engagement rollups, and return their union.

    In a store loaded by consumers, the rollups are already updated on every insert. They are then
    returned as is, after compaction if that store is also the ``out_dir``.
    """
    existing_store = _find_existing_store(
        spark, data_dir, out_dir, layouts.ENGAGEMENT_EVENTS
    )
    store = existing_store or Store(spark, out_dir)
    if not existing_store:
        feeds.load(store, data_dir, feeds.ENGAGEMENT_ROLLUPS, pace=pace)
    if out_dir or not existing_store:
        rollups.compact_rollups(store)
    return union_by_name(
        *(
            rollup.totals(store.table(rollup.layout).read()).select(
                lit(rollup.name).alias("rollup_name"),
                "match_id",
                col(rollup.bucket).alias("bucket_start"),
                col(rollup.dimensions[0]).cast("string").alias("first_key"),
                col(rollup.dimensions[1]).alias("second_key"),
                "engagement_count",
                "unique_users",
            )
            for rollup in ROLLUPS
        )
    )


def maintain_api_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update the hourly request rollup, with exact means and percentiles.

    A store that ingests the request log updates the rollup on every insert, so it is read as is.
    """
    if existing_store := _find_existing_store(
        spark, data_dir, out_dir, layouts.API_EVENTS
    ):
        return existing_store.table(rollups.API_HOURLY).read()
    store = Store(spark, out_dir)
    feeds.load(store, data_dir, feeds.HOURLY_REQUESTS, pace=pace)
    return store.table(rollups.API_HOURLY).read()


def upsert_active_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Upsert the latest version of each reported session into the active sessions table."""
    store = Store(spark, out_dir)
    feeds.load(store, data_dir, feeds.LATEST_SESSIONS, pace=pace)
    return store.table(layouts.ACTIVE_SESSIONS).read()


def track_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain a table of sessions derived from engagement events."""
    store = Store(spark, out_dir)
    feeds.load(store, data_dir, feeds.DERIVED_SESSIONS, pace=pace)
    return store.table(sessions.TRACKED_SESSIONS).read().select(*SESSION_COLUMNS)


def stream_dedupe_engagements(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Deduplicate and store engagement events, regardless of how late duplicates arrive."""
    store = Store(spark, out_dir)
    feeds.load(store, data_dir, feeds.DISTINCT_ENGAGEMENTS, pace=pace)
    return (
        store.table(layouts.ENGAGEMENT_EVENTS)
        .read()
        .drop(*layouts.ENGAGEMENT_EVENTS.optional)
    )


def stream_scoreboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain a scoreboard for each match, deduplicating resent goals and cards."""
    store = Store(spark, out_dir)
    events = stream_table(spark, data_dir, "match_events", pace.batch_size)
    run(scoreboard.maintain_scoreboard(events, store), pace=pace)
    return store.table(scoreboard.SCOREBOARD).read()


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Count active users per match over five-minute windows that slide every minute."""
    store = Store(spark, out_dir)
    engagements = stream_table(spark, data_dir, "engagement_events", pace.batch_size)
    run(active_users.maintain_active_users(engagements, store), pace=pace)
    return store.table(active_users.ACTIVE_USERS).read()


def stream_game_event_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Correlate the match event and engagement streams to measure each key event's impact."""
    store = Store(spark, out_dir)
    events = stream_table(spark, data_dir, "match_events", pace.batch_size)
    engagements = stream_table(spark, data_dir, "engagement_events", pace.batch_size)
    run(impact.correlate_streams(events, engagements, store), pace=pace)
    return store.table(impact.EVENT_RESPONSES).read()


def stream_counter_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Update per-second event, engagement and message rates across instances as scrapes arrive."""
    store = Store(spark, out_dir)
    samples = stream_table(spark, data_dir, "metric_samples", pace.batch_size)
    run(rates.maintain_counter_rates(samples, store), pace=pace)
    current_rates = store.table(rates.COUNTER_RATES).read().drop("revision")
    return current_rates.filter(col("eval_at") <= timestamp_literal(now))


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Track each alert rule breach through the pending, firing and resolved states.

    After each batch the table is current as of the latest sample. Late samples merge, split or
    retract the affected alerts. Finally, the table is advanced to ``now``, which moves forward
    with wall-clock time if the stream runs continuously.
    """
    monitor = AlertMonitor(Store(spark, out_dir), create_clock(now, pace))
    run(
        monitor.job(stream_table(spark, data_dir, "metric_samples", pace.batch_size)),
        pace=pace,
    )
    monitor.advance()
    return monitor.read()


def stream_session_timeouts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Report sessions that are idle for five minutes without a leave event, and when they resume.

    A timeout is emitted once the clock reaches it, even if no more rows arrive. Late rows correct
    or retract it. The clock starts at ``now`` and advances with wall-clock time if the stream runs
    continuously.
    """
    tracker = SessionTimeoutTracker(Store(spark, out_dir), create_clock(now, pace))
    run(
        *tracker.jobs(
            stream_table(spark, data_dir, "engagement_events", pace.batch_size)
        ),
        pace=pace,
    )
    return tracker.read()


def _find_existing_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: layouts.Layout
) -> Store | None:
    """Return the store at ``data_dir`` if it manages the table and no other store is requested."""
    has_separate_output = (out_dir or data_dir).rstrip("/") != data_dir.rstrip("/")
    if has_separate_output or is_exported(spark, data_dir, layout.name):
        return None
    store = Store(spark, data_dir)
    return store if store.table(layout).exists() else None
