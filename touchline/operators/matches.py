"""Match event statistics. Own goals are excluded from both goal counts and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    unix_seconds,
    when,
)

from touchline.functions.jsontext import BOOLEAN, INTEGER, NUMBER, TEXT, members
from touchline.functions.times import MINUTE, floor_time
from touchline.operators.audience import (
    count_engagements_per_minute,
    viewer_count_deltas,
)
from touchline.operators.ordered import FREQUENCY_COL, with_running_totals
from touchline.operators.rosters import with_player_names
from touchline.operators.shaping import expand_range, look_up, union_by_name
from touchline.vocabulary import AWAY, MAJOR_EVENT_TYPES, HOME, NOTABLE_EVENT_TYPES

# The fields that producers include in event metadata, and their JSON types.
_DETAIL_FIELDS = {
    "minute": INTEGER,
    "score_home": INTEGER,
    "score_away": INTEGER,
    "assist": TEXT,
    "on_target": BOOLEAN,
    "distance_meters": NUMBER,
    "severity": TEXT,
    "reason": TEXT,
    "player_in": TEXT,
    "player_out": TEXT,
}


def is_goal_for(team_id: int) -> Column:
    """Return whether a match event is a goal for the given team."""
    return (col("event_type") == "goal") & (col("team_id") == team_id)


def match_summary(events: DataFrame) -> DataFrame:
    """Return event, goal and card counts per match, with the first and last event timestamps."""
    event_type = col("event_type")
    return events.groupBy("match_id").agg(
        count("*").alias("total_events"),
        count_if(event_type == "goal").alias("goals"),
        count_if(event_type == "yellow_card").alias("yellow_cards"),
        count_if(event_type == "red_card").alias("red_cards"),
        F.min("ts").alias("first_event_at"),
        F.max("ts").alias("last_event_at"),
    )


def events_by_type(events: DataFrame) -> DataFrame:
    """Count events per match and type, and rank the types from 1, breaking ties by name."""
    rank_window = Window.partitionBy("match_id").orderBy(
        desc("event_count"), "event_type"
    )
    counts = events.groupBy("match_id", "event_type").agg(
        count("*").alias("event_count")
    )
    return counts.withColumn("type_rank", row_number().over(rank_window))


def top_event_types(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most frequent event types per match."""
    return events_by_type(events).filter(col("type_rank") <= limit)


def events_per_minute(events: DataFrame) -> DataFrame:
    """Count events by match, clock minute and type, sorted in that order. Gaps are not filled."""
    minute = floor_time("ts", MINUTE).alias("clock_minute")
    counts = events.groupBy("match_id", minute, "event_type").agg(
        count("*").alias("event_count")
    )
    return counts.orderBy("match_id", "clock_minute", "event_type")


def peak_minute(events: DataFrame) -> DataFrame:
    """Return the clock minute with the most events per match, choosing the earliest on ties."""
    rank_window = Window.partitionBy("match_id").orderBy(
        desc("peak_event_count"), "peak_minute"
    )
    return (
        events.groupBy("match_id", floor_time("ts", MINUTE).alias("peak_minute"))
        .agg(count("*").alias("peak_event_count"))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def event_details(events: DataFrame) -> DataFrame:
    """Parse event metadata into typed columns. Fields with the wrong JSON type become null.

    Missing player names in a substitution default to 'Player'.
    """
    details = {name: col("details")[name] for name in _DETAIL_FIELDS}
    default_player_name = when(col("event_type") == "substitution", "Player")
    for name in ("player_in", "player_out"):
        details[name] = coalesce(details[name], default_player_name)
    return events.withColumn(
        "details", members(col("metadata"), _DETAIL_FIELDS)
    ).select(
        "event_id",
        "match_id",
        "event_type",
        "ts",
        details.pop("minute").alias("meta_minute"),
        *(value.alias(name) for name, value in details.items()),
    )


def running_score(events: DataFrame) -> DataFrame:
    """Compute the running score after each goal by event time. Duplicate rows count as separate goals."""
    order_cols = ["ts", "event_id", "team_id", "game_minute"]
    is_home = (col("team_id") == HOME).cast("int")
    goals = events.filter(is_goal_for(HOME) | is_goal_for(AWAY))
    totals = with_running_totals(
        goals.groupBy("match_id", *order_cols).agg(count("*").alias(FREQUENCY_COL)),
        ["match_id"],
        block=unix_seconds("ts"),
        order=order_cols,
        amounts={
            "goals": col(FREQUENCY_COL),
            "home_goals": col(FREQUENCY_COL) * is_home,
        },
    )
    last_goal_no = col("goals")
    goal_no = col("goal_no")
    home_score = col("home_goals") - (last_goal_no - goal_no) * is_home
    return expand_range(
        totals, "goal_no", last_goal_no - col(FREQUENCY_COL) + 1, last_goal_no
    ).select(
        "match_id",
        goal_no.cast("int").alias("goal_no"),
        "event_id",
        "ts",
        "game_minute",
        "team_id",
        home_score.alias("home_score"),
        (goal_no - home_score).alias("away_score"),
    )


def match_progress(
    events: DataFrame, engagements: DataFrame, interval: int = 15
) -> DataFrame:
    """Snapshot each match's score, concurrent viewers and engagements every ``interval`` game minutes.

    Inputs are pre-aggregated to deltas per game minute, so a window partition has at most 257 rows.
    """
    minute = col("game_minute")
    goals = events.groupBy("match_id", "game_minute").agg(
        count_if(is_goal_for(HOME)).alias("home_score"),
        count_if(is_goal_for(AWAY)).alias("away_score"),
    )
    minute_counts = union_by_name(
        goals, count_engagements_per_minute(engagements)
    ).withColumn("last_minute", minute)
    cumulative_cols = ("home_score", "away_score", "viewers")
    deltas = (
        union_by_name(minute_counts, viewer_count_deltas(engagements))
        .groupBy("match_id", "game_minute")
        .agg(
            F.max("last_minute").alias("last_minute"),
            *(
                coalesce(F.sum(c), lit(0)).alias(c)
                for c in (*cumulative_cols, "engagements")
            ),
        )
    )
    match_window = Window.partitionBy("match_id")
    ordered_window = match_window.orderBy("game_minute")
    states = deltas.withColumns(
        {
            **{name: F.sum(name).over(ordered_window) for name in cumulative_cols},
            "starts": when(row_number().over(ordered_window) == 1, 0).otherwise(minute),
            "ends": least(
                lead(minute).over(ordered_window) - 1,
                F.max("last_minute").over(match_window),
            ),
        }
    )
    # Forward-fill each state until the next change. The first also emits zeros for earlier minutes.
    first_snapshot = col("starts") + pmod(-col("starts"), interval)
    snapshot_minute = col("mark")
    return (
        states.filter(first_snapshot <= col("ends"))
        .withColumn("mark", explode(sequence(first_snapshot, "ends", lit(interval))))
        .select(
            "match_id",
            snapshot_minute.alias("game_minute"),
            *(
                when(snapshot_minute >= minute, col(name)).otherwise(0).alias(name)
                for name in cumulative_cols
            ),
            when(snapshot_minute == minute, col("engagements"))
            .otherwise(0)
            .alias("engagements"),
        )
    )


def key_event_feed(
    events: DataFrame, roster_files: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Enrich notable events with the player name and the engagement count for their game minute."""
    event_cols = (
        "event_id",
        "match_id",
        "ts",
        "game_minute",
        "event_type",
        "team_id",
        "player_id",
    )
    enriched_events = with_player_names(
        filter_notable_events(events).select(*event_cols), roster_files
    )
    return look_up(
        enriched_events,
        count_engagements_per_minute(engagements),
        ["match_id", "game_minute"],
        "left",
    ).select(
        *event_cols,
        "player_name",
        coalesce("engagements", lit(0)).alias("minute_engagements"),
    )


def filter_notable_events(events: DataFrame) -> DataFrame:
    """Keep events whose type is in ``NOTABLE_EVENT_TYPES``."""
    return events.filter(col("event_type").isin(*NOTABLE_EVENT_TYPES))


def strongest_events(events: DataFrame, lingers: int = 0) -> DataFrame:
    """Return the top-priority ``big_event`` per match and game minute, extending events by ``lingers`` minutes."""
    major_types = lit(list(MAJOR_EVENT_TYPES))
    minute = col("game_minute")
    priority = array_position(major_types, col("event_type")).cast("int")
    return (
        events.filter(col("event_type").isin(*MAJOR_EVENT_TYPES))
        .withColumn("game_minute", explode(sequence(minute, minute + lingers)))
        .groupBy("match_id", "game_minute")
        .agg(element_at(major_types, F.min(priority)).alias("big_event"))
    )
