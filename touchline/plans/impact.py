"""Reports that correlate match events with viewer engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import impact, links
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.store import Store


def game_event_impact(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Count engagements and users in the two minutes after a match event, by event type."""
    return impact.game_event_impact(
        *_read_events_and_engagements(spark, data_dir, match_id)
    )


def approx_game_event_impact(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Estimate the distinct viewers each event type reaches over a whole match, using sketches."""
    return impact.event_type_reach(
        *_read_events_and_engagements(spark, data_dir, match_id)
    )


def event_type_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's engagement lift as a multiple of the baseline."""
    return impact.event_type_lift(*_read_events_and_engagements(spark, data_dir))


def engagement_spikes(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Detect minutes with an engagement spike, and the most likely cause of each."""
    return impact.engagement_spikes(
        *_read_events_and_engagements(spark, data_dir, match_id)
    )


def attribute_unlinked_engagements(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Attribute each engagement with no related event ID to the latest preceding notable event."""
    return impact.attribute_unlinked_engagements(
        *_read_events_and_engagements(spark, data_dir, match_id)
    )


def attributed_engagement(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Count the engagements and users, from any match, that reference each match event."""
    events = read_table(spark, data_dir, "match_events", match_id)
    return links.attributed_engagement(
        events, read_table(spark, data_dir, "engagement_events")
    )


def reaction_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure viewer reaction delay by event type and engagement type."""
    return links.reaction_delay(*_read_events_and_engagements(spark, data_dir))


def player_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_id: str | None = None,
) -> DataFrame:
    """Rank each match's players by the engagements, from any match, linked to their events."""
    events, rosters = read_tables(
        spark, data_dir, "match_events", "roster_files", match_id=match_id
    )
    engagements = read_table(spark, data_dir, "engagement_events")
    return links.player_engagement(
        events, engagements, rosters, Store(spark, out_dir).save
    )


def _read_events_and_engagements(
    spark: SparkSession, data_dir: str, match_id: str | None = None
) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "match_events", "engagement_events", match_id=match_id
    )
