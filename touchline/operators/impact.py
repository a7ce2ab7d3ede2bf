"""Measure audience response to match events.

An engagement *responds* to a match event if it belongs to the same match, falls in the event's game
minute or the next, and occurs strictly within two minutes after it.

A large match has thousands of events and millions of engagements, so pairs are counted without being
materialized. Time is bucketed into slots the length of the response window. Each window then spans
the end of one slot and the start of the next, so slots can be processed independently.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_union_agg,
    last,
    lit,
    median,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from touchline import sql
from touchline.functions.sketches import estimate_distinct_count, build_hll_sketch
from touchline.functions.times import floor_tick, to_micros, millis_between
from touchline.operators.audience import count_engagements_per_minute
from touchline.operators.matches import filter_notable_events, strongest_events
from touchline.operators.ordered import FREQUENCY_COL
from touchline.operators.shaping import union_by_name

RESPONSE_WINDOW = timedelta(minutes=2)

# Maximum number of events per game minute that fit in a bigint bitmask.
FLAGGED_EVENTS = 64

SPIKE_BASELINE_MINUTES = 5
SPIKE_FACTOR = 3

_MINUTE_KEY = ["match_id", "game_minute"]
_EVENT_GROUP_KEY = ["match_id", "event_type", "game_minute"]

# Sweep-line tie-break order for equal timestamps. It makes both window bounds exclusive.
_OPENS, _ENGAGES, _CLOSES = 0, 1, 2

# Two game minutes times two slots.
_PARTS_PER_EVENT = 4

_SLOT_KEY = [*_MINUTE_KEY, "slot"]


def count_by_timestamp(engagements: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``engagements`` and ``reactions`` per match, game minute and timestamp."""
    return engagements.groupBy(*_MINUTE_KEY, "ts", *extra_keys).agg(
        F.count("*").alias("engagements"),
        count_if(col("engagement_type") == "reaction").alias("reactions"),
    )


def response_parts(events: DataFrame, engagement_counts: DataFrame) -> DataFrame:
    """Return four partial aggregates of each event's response, one per game minute and slot.

    Each row has the event's columns plus ``engagement_triggered``, ``reactions`` and
    ``first_engagement_at``. Window start and end markers are sorted together with each slot's
    engagement counts (at most one row per millisecond), and running sums are read at the markers.
    """
    bounds = stack(lit(2), "ts", lit(_OPENS), _window_end("ts"), lit(_CLOSES))
    markers = events.select(
        struct(*events.columns).alias("event"),
        "match_id",
        "ts",
        _explode_response_minutes(),
    ).select("event", *_MINUTE_KEY, bounds.alias("ts", "role"))
    timeline = union_by_name(
        markers, engagement_counts.withColumn("role", lit(_ENGAGES))
    )
    slot_window = Window.partitionBy(*_MINUTE_KEY, "slot").orderBy(desc("ts"), "role")
    later_frame = slot_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_start = col("role") == _OPENS

    def sum_in_window(column: str) -> Column:
        total = F.sum(coalesce(column, lit(0)))
        return when(is_start, total.over(later_frame)).otherwise(
            total.over(full_frame) - total.over(later_frame)
        )

    earliest = F.min(when(col("role") == _ENGAGES, col("ts")))
    first_engagement_at = when(is_start, earliest.over(later_frame)).when(
        earliest.over(full_frame) < col("ts"), earliest.over(full_frame)
    )
    parts = timeline.withColumn("slot", _slot("ts")).select(
        "event",
        "role",
        sum_in_window("engagements").alias("engagement_triggered"),
        sum_in_window("reactions").alias("reactions"),
        first_engagement_at.alias("first_engagement_at"),
    )
    return parts.filter(col("role") != _ENGAGES).select(
        "event.*", "engagement_triggered", "reactions", "first_engagement_at"
    )


def estimate_responding_users(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Estimate the distinct ``users`` who responded to each event type, per match.

    Window boundaries split each slot into segments with one HLL sketch each. A start boundary unions
    the segments after it and an end boundary those before it, so user ids are never shuffled.
    """
    sketches = engagements.groupBy(*_MINUTE_KEY, "ts").agg(
        build_hll_sketch("user_id").alias("sketch")
    )
    boundaries = _window_boundaries(_spans(events), "event_type")
    tie_breaker = coalesce(col("opens").cast("int") * 2, lit(1))
    slot_window = Window.partitionBy(*_SLOT_KEY).orderBy("ts", tie_breaker)
    segment_id = F.count("opens").over(
        slot_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = (
        union_by_name(boundaries, sketches.withColumn("slot", _slot("ts")))
        .withColumn("stretch", segment_id)
        .groupBy(*_SLOT_KEY, "stretch")
        .agg(
            *(F.max(name).alias(name) for name in ("event_type", "opens")),
            when(F.count("sketch") > 0, hll_union_agg("sketch")).alias("sketch"),
        )
    )

    def union_sketches(order: Column, frame_end: int) -> Column:
        frame = Window.partitionBy(*_SLOT_KEY).orderBy(order)
        frame = frame.rowsBetween(Window.unboundedPreceding, frame_end)
        return when(
            F.count("sketch").over(frame) > 0, hll_union_agg("sketch").over(frame)
        )

    window_sketch = when(col("opens"), union_sketches(desc("stretch"), 0))
    return (
        segments.withColumn(
            "sketch", window_sketch.otherwise(union_sketches(asc("stretch"), -1))
        )
        .dropna(subset=["event_type", "sketch"])
        .groupBy("match_id", "event_type")
        .agg(estimate_distinct_count(hll_union_agg("sketch")).alias("users"))
    )


def _spans(events: DataFrame) -> DataFrame:
    """Merge response windows into one span per match, event type, game minute and slot."""
    return events.groupBy(*_EVENT_GROUP_KEY, _slot("ts").alias("slot")).agg(
        F.min("ts").alias("after"), _window_end(F.max("ts")).alias("before")
    )


def _window_boundaries(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each span into a start boundary (``opens``) in its slot and an end boundary in the next."""
    bounds = stack(lit(2), "after", lit(True), "before", lit(False)).alias(
        "ts", "opens"
    )
    return spans.select(*_MINUTE_KEY, *extra_columns, bounds).select(
        "match_id",
        col("game_minute").alias("event_minute"),
        *extra_columns,
        "ts",
        "opens",
        _slot("ts").alias("slot"),
        _explode_response_minutes(),
    )


def game_event_impact(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Count responses and responding users per match, event type and game minute, largest first.

    Responses are counted as pairs: an engagement after three passes in one minute counts three times.

    User counts are exact but avoid joining users to event types. In a game minute with at most
    ``FLAGGED_EVENTS`` events, each event is assigned a bit. An engagement gets a bitmask of the events
    it follows, and the masks are ORed per user. Only the counts per distinct mask are joined to types.

    A minute with more events is *crowded* and uses a sweep line. A type's events and a user's
    engagements are each sessionized into *runs*, split at gaps as long as the response window. A user
    responds to an event run if one of their own runs overlaps its windows, and running sums count
    those overlaps. This double-counts a user whose gap lies within the type's run, or whose run spans
    the type's gap. Both cases are dominance counts over first and last engagements, also computed
    with running sums.

    Pairwise comparison is needed only when a type and a user both have multiple runs around one game
    minute; this is set intersection counting, for which no faster method is known. The query is
    written in SQL so it can be shared with the view of the same name.
    """
    return events.sparkSession.sql(
        sql.query("game_event_impact"),
        match_events=events.select(*_EVENT_GROUP_KEY, "ts"),
        engagement_events=engagements.select(*_MINUTE_KEY, "user_id", "ts"),
        window=to_micros(RESPONSE_WINDOW),
        flagged_events=FLAGGED_EVENTS,
    )


def event_type_reach(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Count events and responses, and estimate responding users, per match and event type."""
    keys = ["match_id", "event_type"]
    event_counts = events.groupBy(*_EVENT_GROUP_KEY, "ts").agg(
        F.count("*").alias(FREQUENCY_COL)
    )
    response_counts = (
        response_parts(event_counts, count_by_timestamp(engagements))
        .groupBy(*keys)
        .agg(
            call_function("div", F.sum(FREQUENCY_COL), lit(_PARTS_PER_EVENT)).alias(
                "event_count"
            ),
            F.sum(col("engagement_triggered") * col(FREQUENCY_COL)).alias(
                "engagement_triggered"
            ),
        )
    )
    return (
        response_counts.join(
            estimate_responding_users(events, engagements), keys, "left"
        )
        .fillna({"users": 0})
        .withColumnsRenamed({"event_type": "game_event_type", "users": "users_reached"})
    )


def attribute_unlinked_engagements(
    events: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Attribute each unlinked engagement to the latest notable event in the preceding two minutes.

    This as-of join scans the distinct timestamps of each match and slot, then joins the result back
    to the engagements. Ties between simultaneous events go to the greatest id, then type.
    """
    unlinked = engagements.filter(
        "related_game_event_id IS NULL AND engagement_type != 'session'"
    )
    unlinked = unlinked.select("event_id", "match_id", "ts")
    timestamps = (
        unlinked.select("match_id", "ts").distinct().withColumn("slot", _slot("ts"))
    )
    candidates = (
        filter_notable_events(events)
        .groupBy("match_id", "ts")
        .agg(F.max(struct("event_id", "event_type", "ts")).alias("event"))
        .withColumn("slot", explode(array(_slot("ts"), _slot("ts") + 1)))
    )
    is_event = col("event").isNotNull()
    asof_window = Window.partitionBy("match_id", "slot").orderBy("ts", is_event)
    asof_window = asof_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    attributions = (
        union_by_name(candidates, timestamps)
        .withColumn("cause", last("event", ignorenulls=True).over(asof_window))
        .filter(~is_event & (col("ts") < _window_end("cause.ts")))
        .select(
            "match_id",
            "ts",
            col("cause.event_id").alias("game_event_id"),
            col("cause.event_type").alias("game_event_type"),
            millis_between("cause.ts", "ts").alias("delay_ms"),
        )
    )
    return unlinked.join(attributions, ["match_id", "ts"], "left").select(
        *unlinked.columns, "game_event_id", "game_event_type", "delay_ms"
    )


def event_type_lift(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Compute lift per event type: engagement in its game minutes divided by the match median."""
    # Game minutes fit in a byte, so each match's median is computed over at most 256 counts.
    minute_counts = count_engagements_per_minute(engagements)
    baselines = minute_counts.groupBy("match_id").agg(
        median("engagements").alias("baseline")
    )
    count = coalesce("engagements", lit(0))
    lift = count / col("baseline")
    return (
        events.select(*_EVENT_GROUP_KEY)
        .distinct()
        .join(minute_counts, _MINUTE_KEY, "left")
        .join(baselines, "match_id")
        .groupBy("event_type")
        .agg(
            F.count("*").alias("minute_count"),
            count_distinct("match_id").alias("match_count"),
            avg(count).alias("avg_engagements"),
            avg(lift).alias("avg_lift"),
            F.max(lift).alias("max_lift"),
        )
    )


def engagement_spikes(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Find game minutes with at least three times the mean engagement of the previous five.

    ``cause`` is the highest-ranked major event in that minute or the previous one, if any.
    """
    count = col("engagements")
    trailing_sum = col("before")
    match_window = Window.partitionBy("match_id").orderBy("game_minute")
    spikes = (
        count_engagements_per_minute(engagements)
        .withColumn(
            "before",
            F.sum(count).over(match_window.rangeBetween(-SPIKE_BASELINE_MINUTES, -1)),
        )
        .filter(col("game_minute") >= SPIKE_BASELINE_MINUTES)
        .filter(count * SPIKE_BASELINE_MINUTES >= trailing_sum * SPIKE_FACTOR)
    )
    baseline = trailing_sum / SPIKE_BASELINE_MINUTES
    return spikes.join(strongest_events(events, lingers=1), _MINUTE_KEY, "left").select(
        *_MINUTE_KEY,
        "engagements",
        baseline.alias("baseline"),
        (count / baseline).alias("spike_ratio"),
        col("big_event").alias("cause"),
    )


def _explode_response_minutes() -> Column:
    minute = col("game_minute")
    return explode(array(minute, minute + 1)).alias("game_minute")


def _slot(ts: str) -> Column:
    return floor_tick(ts, RESPONSE_WINDOW)


def _window_end(ts: Column | str) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(RESPONSE_WINDOW))
