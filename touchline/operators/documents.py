"""Build nested documents, one row per match: metrics, engagement and the end-of-match report.

Arrays and maps are collected from aggregates, so they have an entry per game minute and per distinct
type, subtype, platform or country. Those fields are free text, so a sender that submits
high-cardinality values can make a match's document arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    inline,
    lit,
    map_from_entries,
    min_by,
    reverse,
    sort_array,
    struct,
    when,
)

from touchline.functions.times import MINUTE, floor_time, format_rfc3339
from touchline.operators import audience, matches
from touchline.operators.delivery import delivery_report
from touchline.operators.messages import to_camel_case
from touchline.operators.requests import ingest_latency
from touchline.operators.shaping import percent_of_total, union_by_name
from touchline.vocabulary import AWAY, HOME

# Flat count maps in the engagement document, as (section, grouping column, output field).
_BREAKDOWNS = (
    ("type", "engagement_type", "engagementsByType"),
    ("device", "device_type", "deviceBreakdown"),
    ("platform", "platform", "platformBreakdown"),
    ("country", "country_code", "countryBreakdown"),
)


def match_metrics(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the summary, counts by event type and peak minute for each match.

    ``latency`` describes the service's recent ingest calls and is the same in every row.
    """
    event_type = col("event_type")
    minute = col("minute")
    count = col("events")
    # Grouping sets count by type and by minute in one pass; each row has one set and the other null.
    counts = (
        events.withColumn("minute", floor_time("ts", MINUTE))
        .groupingSets(
            [["match_id", event_type], ["match_id", minute]],
            "match_id",
            event_type,
            minute,
        )
        .agg(
            F.count("*").alias("events"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    metrics = counts.groupBy("match_id").agg(
        count_events_if(event_type.isNotNull()).alias("total_events"),
        *(
            count_events_if(event_type == name).alias(f"{name}s")
            for name in ("goal", "yellow_card", "red_card")
        ),
        F.min("first").alias("first_event_at"),
        F.max("last").alias("last_event_at"),
        _collect_sorted_map(event_type, "events").alias("events_by_type"),
        min_by(minute, struct(minute.isNull(), -count, minute)).alias("peak_minute"),
        F.max(when(minute.isNotNull(), count)).alias("peak_event_count"),
    )
    percentiles = [col(f"{name}_ms").alias(name) for name in ("p50", "p95", "p99")]
    latency = ingest_latency(requests).select(struct(*percentiles))
    return metrics.withColumn("latency", latency.scalar())


def match_documents(metrics: DataFrame) -> DataFrame:
    """Convert :func:`match_metrics` output to the client-facing schema."""
    passthrough_columns = (
        "match_id",
        "total_events",
        "events_by_type",
        "goals",
        "yellow_cards",
        "red_cards",
    )
    peak = struct(
        format_rfc3339("peak_minute").alias("minute"),
        col("peak_event_count").alias("eventCount"),
    )
    return metrics.select(
        *(col(name).alias(to_camel_case(name)) for name in passthrough_columns),
        format_rfc3339("first_event_at").alias("firstEventAt"),
        format_rfc3339("last_event_at").alias("lastEventAt"),
        peak.alias("peakMinute"),
        col("latency").alias("responseTimePercentiles"),
    )


def engagement_metrics(engagements: DataFrame) -> DataFrame:
    """Compute long-format engagement metrics per match, ``section``, ``item`` and ``sub_item``.

    Only the sections 'total', 'timeline' and 'peak' have ``unique_users``.
    """

    def build_entry(
        section: str, item: Column | str, sub_item: str | None = None
    ) -> Column:
        return struct(
            lit(section).alias("section"),
            concat_ws("", item).alias("item"),
            (col(sub_item) if sub_item else lit("")).alias("sub_item"),
        )

    # Pre-aggregate on all five columns to reduce the row count before exploding each row into five.
    columns = [column for _, column, _ in _BREAKDOWNS]
    entries = [build_entry(section, column) for section, column, _ in _BREAKDOWNS]
    entries.append(build_entry("subtype", "engagement_type", "engagement_subtype"))
    breakdowns = (
        engagements.groupBy("match_id", "engagement_subtype", *columns)
        .count()
        .select("match_id", "count", inline(array(*entries)))
        .groupBy("match_id", "section", "item", "sub_item")
        .agg(F.sum("count").alias("engagements"))
    )
    # The match total has a null game minute and ranks first, so the peak minute has rank 2.
    minute = col("game_minute")
    sections = (
        when(minute.isNull(), array(build_entry("total", minute)))
        .when(
            col("place") == 2,
            array(build_entry("timeline", minute), build_entry("peak", minute)),
        )
        .otherwise(array(build_entry("timeline", minute)))
    )
    timeline = (
        engagements.groupingSets(
            [["match_id", minute], ["match_id"]], "match_id", minute
        )
        .agg(
            F.count("*").alias("engagements"),
            count_distinct("user_id").alias("unique_users"),
        )
        .withColumn("place", audience.rank_minutes_by_count("engagements"))
        .select("match_id", inline(sections), "engagements", "unique_users")
    )
    return union_by_name(breakdowns, timeline)


def engagement_documents(metrics: DataFrame) -> DataFrame:
    """Nest :func:`engagement_metrics` output into one row per match, in the client-facing schema."""

    def when_section(section: str, value: Column) -> Column:
        return when(col("section") == section, value)

    def build_timeline_point(count_name: str) -> Column:
        return struct(
            col("item").try_cast("int").alias("gameMinute"),
            col("engagements").alias(count_name),
            col("unique_users").alias("uniqueUsers"),
        )

    items = metrics.groupBy("match_id", "section", "item").agg(
        F.sum("engagements").alias("engagements"),
        F.max("unique_users").alias("unique_users"),
        _collect_sorted_map(col("sub_item"), "engagements").alias("by_sub_item"),
    )
    item = col("item")
    return items.groupBy(col("match_id").alias("matchId")).agg(
        F.max(when_section("total", col("engagements"))).alias("totalEngagements"),
        F.max(when_section("total", col("unique_users"))).alias("uniqueUsers"),
        *(
            _collect_sorted_map(when_section(section, item), "engagements").alias(name)
            for section, _, name in _BREAKDOWNS
        ),
        _collect_sorted_map(when_section("subtype", item), "by_sub_item").alias(
            "engagementsBySubtype"
        ),
        F.max(when_section("peak", build_timeline_point("engagementCount"))).alias(
            "peakEngagement"
        ),
        _collect_sorted_list(
            when_section("timeline", build_timeline_point("engagements"))
        ).alias("engagementTimeline"),
    )


def match_report(
    events: DataFrame, engagements: DataFrame, calls: DataFrame
) -> DataFrame:
    """Report the score, volumes, audience and upload errors per match with events or engagements.

    The array columns ``top_event_types`` and ``engagement_shares`` come last.
    """
    event_totals = events.groupBy("match_id").agg(
        count_if(matches.is_goal_for(HOME)).alias("home_score"),
        count_if(matches.is_goal_for(AWAY)).alias("away_score"),
        F.count("*").alias("total_events"),
    )
    top_types = (
        matches.top_event_types(events)
        .groupBy("match_id")
        .agg(
            _collect_sorted_list(
                struct("type_rank", "event_type", "event_count")
            ).alias("top_event_types")
        )
    )
    share = struct("engagement_count", "engagement_type", "percentage")
    shares = (
        audience.engagement_type_counts(engagements)
        .withColumn("percentage", percent_of_total("engagement_count", "match_id"))
        .groupBy("match_id")
        .agg(reverse(_collect_sorted_list(share)).alias("engagement_shares"))
    )
    delivery_stats = delivery_report(calls).select(
        "match_id", "api_calls", "api_errors"
    )
    report = (
        event_totals.join(audience.audience_summary(engagements), "match_id", "full")
        .join(delivery_stats, "match_id", "left")
        .join(top_types, "match_id", "left")
        .join(shares, "match_id", "left")
    )
    array_columns = ("top_event_types", "engagement_shares")
    nullable_columns = (
        "match_id",
        "peak_game_minute",
        "peak_engagements",
        *array_columns,
    )
    report = report.fillna(
        0, [name for name in report.columns if name not in nullable_columns]
    )
    return report.withColumns({name: coalesce(name, array()) for name in array_columns})


def _collect_sorted_list(value: Column) -> Column:
    """Collect non-null values into an array sorted in ascending order."""
    return sort_array(collect_list(value))


def _collect_sorted_map(key: Column, value: str) -> Column:
    """Collect rows with a non-null key into a map sorted by key."""
    entries = collect_list(when(key.isNotNull(), struct(key.alias("key"), value)))

    def compare_keys(left: Column, right: Column) -> Column:
        return (left["key"] > right["key"]).cast("int") - (
            left["key"] < right["key"]
        ).cast("int")

    return map_from_entries(array_sort(entries, compare_keys))
