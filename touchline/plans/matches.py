"""Match reports: scores, timelines, rosters and the documents served for each match."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, map_entries, transform

from touchline.functions.times import parse_rfc3339
from touchline.operators import documents, matches, rosters
from touchline.operators.messages import to_camel_case
from touchline.operators.shaping import filter_by_match
from touchline.sources.fanout import cached, run_concurrently
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.store import Store


def match_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_id: str | None = None,
) -> DataFrame:
    """Write each match's metrics document to ``match_metrics`` as JSON and return it flattened."""
    events, api_events = read_tables(spark, data_dir, "match_events", "api_events")
    metrics = documents.match_metrics(filter_by_match(events, match_id), api_events)
    saved_docs = Store(spark, out_dir).save(
        "match_metrics", documents.match_documents(metrics), "json"
    )
    counts = transform(
        map_entries("eventsByType"),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    scalar_columns = ("match_id", "total_events", "goals", "yellow_cards", "red_cards")
    return saved_docs.select(
        *(col(to_camel_case(name)).alias(name) for name in scalar_columns),
        parse_rfc3339(col("firstEventAt")).alias("first_event_at"),
        parse_rfc3339(col("lastEventAt")).alias("last_event_at"),
        array_join(counts, ",").alias("events_by_type"),
        parse_rfc3339(col("peakMinute.minute")).alias("peak_minute"),
        col("peakMinute.eventCount").alias("peak_event_count"),
        *(
            col(f"responseTimePercentiles.{p}").alias(f"{p}_ms")
            for p in ("p50", "p95", "p99")
        ),
    )


def match_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_id: str | None = None,
) -> DataFrame:
    """Write each match's final report to ``match_reports`` as JSON and return its metrics."""
    table_names = ("match_events", "engagement_events", "sender_calls")
    tables = read_tables(spark, data_dir, *table_names, match_id=match_id)
    reports = Store(spark, out_dir).save(
        "match_reports", documents.match_report(*tables), "json"
    )
    return reports.drop("top_event_types", "engagement_shares")


def match_summary(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return each match's event, goal and card counts, with its first and last event times."""
    return matches.match_summary(read_table(spark, data_dir, "match_events", match_id))


def events_by_type(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Count and rank all event types of each match."""
    counts = matches.events_by_type(
        read_table(spark, data_dir, "match_events", match_id)
    )
    return counts.orderBy("match_id", "type_rank")


def top_event_types(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return the ten most frequent event types for each match."""
    return matches.top_event_types(
        read_table(spark, data_dir, "match_events", match_id)
    )


def events_per_minute(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Aggregate each match's events by wall-clock minute and event type."""
    return matches.events_per_minute(
        read_table(spark, data_dir, "match_events", match_id)
    )


def peak_minute(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Find the wall-clock minute with the most match events for each match."""
    return matches.peak_minute(read_table(spark, data_dir, "match_events", match_id))


def event_details(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Parse the free-form metadata of match events into typed columns."""
    return matches.event_details(read_table(spark, data_dir, "match_events", match_id))


def running_score(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return the running score of each match after every goal."""
    return matches.running_score(read_table(spark, data_dir, "match_events", match_id))


def match_progress(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return each match's score, audience and engagement every 15 game minutes."""
    tables = read_tables(
        spark, data_dir, "match_events", "engagement_events", match_id=match_id
    )
    return matches.match_progress(*tables)


def key_event_feed(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Return key events enriched with player names and audience engagement."""
    table_names = ("match_events", "roster_files", "engagement_events")
    tables = read_tables(spark, data_dir, *table_names, match_id=match_id)
    return matches.key_event_feed(*tables)


def read_rosters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load valid rosters into ``players`` and write invalid files to ``unsound_roster_files``."""
    store = Store(spark, out_dir)
    with cached(
        rosters.parse_roster_files(read_table(spark, data_dir, "roster_files"))
    ) as parsed:
        players, _ = run_concurrently(
            spark,
            partial(store.save, "players", rosters.get_roster_players(parsed)),
            partial(
                store.save, "unsound_roster_files", rosters.get_invalid_files(parsed)
            ),
        )
    return players
