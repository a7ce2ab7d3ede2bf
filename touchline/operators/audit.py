"""Data quality checks on stored data, as consumers validate less strictly than the ingestion API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from touchline.operators.ordered import weighted_count_if, count_frequencies
from touchline.sources import schemas
from touchline.vocabulary import DEVICE_TYPES, ENGAGEMENT_TYPES, LAST_GAME_MINUTE


def stored_data_audit(engagements: DataFrame, events: DataFrame) -> DataFrame:
    """Count duplicate and conflicting ids, values the API would reject, and broken links per match."""
    matches_with_events = events.select(
        "match_id", lit(True).alias("has_match_events")
    ).distinct()
    return (
        _count_row_violations(engagements)
        .join(_count_broken_links(engagements, events), "match_id", "left")
        .join(matches_with_events, "match_id", "left")
        .fillna({"dangling_links": 0, "foreign_links": 0, "has_match_events": False})
    )


def _count_row_violations(engagements: DataFrame) -> DataFrame:
    """Count duplicate rows, conflicting ids and invalid values per match.

    Rows are compared by a 64-bit hash to avoid shuffling comment text. Only rows with the same id
    are compared, so the probability of missing a conflict is 1 in 2^64 regardless of table size.
    """
    violations = {
        "unlisted_types": ~col("engagement_type").isin(*ENGAGEMENT_TYPES),
        "unlisted_devices": ~col("device_type").isin(*DEVICE_TYPES),
        "minutes_over_120": col("game_minute") > LAST_GAME_MINUTE,
        "empty_sessions": col("session_id") == "",
    }
    row_hash = xxhash64(*schemas.column_names(schemas.ENGAGEMENT_EVENTS))
    counts_by_id = engagements.groupBy("match_id", "event_id").agg(
        count("*").alias("rows"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicts"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return counts_by_id.groupBy("match_id").agg(
        F.sum("rows").alias("total_rows"),
        (F.sum("rows") - count("*")).alias("surplus_rows"),
        count_if("conflicts").alias("conflicting_ids"),
        *(F.sum(name).alias(name) for name in violations),
    )


def _count_broken_links(engagements: DataFrame, events: DataFrame) -> DataFrame:
    related_id = col("related_game_event_id")
    link_counts = count_frequencies(
        engagements.filter(related_id.isNotNull()),
        ["match_id"],
        related_id.alias("event_id"),
    )
    match_event_ids = events.select(
        "match_id", "event_id", lit(True).alias("in_own_match")
    ).distinct()
    all_event_ids = events.select("event_id", lit(True).alias("known")).distinct()
    event_exists = col("known").isNotNull()
    return (
        link_counts.join(match_event_ids, ["match_id", "event_id"], "left")
        .join(all_event_ids, "event_id", "left")
        .groupBy("match_id")
        .agg(
            weighted_count_if(~event_exists).alias("dangling_links"),
            weighted_count_if(event_exists & col("in_own_match").isNull()).alias(
                "foreign_links"
            ),
        )
    )
