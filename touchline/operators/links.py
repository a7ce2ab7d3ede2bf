"""Attribute engagements to the match events they reference.

The linked event ID is the only join key; the engagement's own match ID is ignored. The key is
skewed (a goal in a final gets a large share of all links), so engagements are aggregated before the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lpad,
    row_number,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.functions.times import MILLISECOND, millis_between
from touchline.operators.impact import RESPONSE_WINDOW
from touchline.operators.ordered import (
    FREQUENCY_COL,
    weighted_count_if,
    exact_percentiles,
    count_frequencies,
)
from touchline.operators.rosters import with_player_names
from touchline.operators.shaping import look_up, union_by_name

_PLAYER_KEY = ["match_id", "team_id", "player_id"]

# Maximum fan-out when joining an event ID's players to its users, unless both counts exceed it.
_FANOUT_THRESHOLD = 8


def attributed_engagement(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Count linked engagements and distinct users per match event, deduplicating resent events."""
    linked_counts = (
        _filter_linked_engagements(engagements)
        .groupBy("event_id")
        .agg(
            count("*").alias("linked_engagements"),
            count_distinct("user_id").alias("linked_users"),
        )
    )
    event_cols = ("match_id", "event_id", "event_type", "game_minute")
    return (
        events.select(*event_cols)
        .distinct()
        .transform(look_up, linked_counts, ["event_id"], "left")
        .select(*event_cols, "linked_engagements", "linked_users")
        .fillna(0, ["linked_engagements", "linked_users"])
    )


def reaction_delay(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Compute event-to-engagement delay percentiles per event type and engagement type.

    Delays are measured from an event's earliest record. Percentiles cover only ``timely`` delays,
    those within the response window; the rest are caused by clock skew and replays.
    """
    earliest_events = events.groupBy("event_id").agg(
        F.min(struct("ts", "event_type")).alias("event")
    )
    engagement_counts = count_frequencies(
        _filter_linked_engagements(engagements), ["event_id", "engagement_type"], "ts"
    )
    delay = millis_between("event.ts", "ts")
    timely_delay = when((delay > 0) & (delay < RESPONSE_WINDOW // MILLISECOND), delay)
    delay_frequencies = (
        look_up(engagement_counts, earliest_events, ["event_id"], "inner")
        .groupBy(
            col("event.event_type").alias("game_event_type"),
            "engagement_type",
            timely_delay.alias("delay_ms"),
        )
        .agg(F.sum(FREQUENCY_COL).alias(FREQUENCY_COL))
    )
    return exact_percentiles(
        delay_frequencies,
        ["game_event_type", "engagement_type"],
        "delay_ms",
        {"p50_delay_ms": 0.5, "p95_delay_ms": 0.95},
        F.sum(FREQUENCY_COL).alias("linked"),
        weighted_count_if(col("delay_ms").isNotNull()).alias("timely"),
    )


def player_engagement(
    events: DataFrame,
    engagements: DataFrame,
    roster_files: DataFrame,
    materialize: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> DataFrame:
    """Rank the players in each match by the number of engagements linked to their plays.

    Reused intermediate results are passed through ``materialize``, e.g. to save them to a store.
    """
    plays = materialize(
        "plays",
        events.filter(col("player_id") != "")
        .groupBy(*_PLAYER_KEY, "event_id")
        .agg(bool_or(col("event_type") == "goal").alias("scored")),
    )
    event_users = materialize(
        "fans",
        count_frequencies(
            _filter_linked_engagements(engagements), ["event_id"], "user_id"
        ),
    )
    counts = (
        union_by_name(plays, _attribute_to_players(plays, event_users, materialize))
        .groupBy(*_PLAYER_KEY)
        .agg(
            count("event_id").alias("plays"),
            count_if("scored").alias("goals"),
            zeroifnull(F.sum("actions")).alias("linked_engagements"),
            zeroifnull(F.sum("users")).alias("linked_users"),
        )
    )
    rank_window = Window.partitionBy("match_id").orderBy(
        desc("linked_engagements"), "team_id", "player_id"
    )
    return (
        with_player_names(counts, roster_files)
        .select(*_PLAYER_KEY, "player_name", *counts.columns[len(_PLAYER_KEY) :])
        .withColumn("player_rank", row_number().over(rank_window))
    )


def _attribute_to_players(
    plays: DataFrame, event_users: DataFrame, materialize: Callable
) -> DataFrame:
    """Return partial ``actions`` and ``users`` counts that sum to each player's totals.

    A faulty producer may reuse an event ID across many players, and a direct join would duplicate
    its users for each player. To avoid this fan-out, IDs are assigned to nodes of a prefix tree, in
    which players share nodes for as long as they share IDs, and each node is joined to its users once.
    To avoid double counting, a user is counted at a node only if no ancestor (path prefix) has them.
    """
    play_paths = materialize(
        "play_paths",
        _with_player_set_paths(
            plays,
            materialize("crowded_plays", _find_high_fanout_plays(plays, event_users)),
        ),
    )
    path = col("path")
    path_window = Window.partitionBy(substring_index(path, "/", 1), "user_id").orderBy(
        path
    )
    subtree_upper_bound = F.max(concat(path, lit("~")))
    seen_in_ancestor = (
        subtree_upper_bound.over(path_window.rowsBetween(Window.unboundedPreceding, -1))
        > path
    )
    node_counts = (
        look_up(
            event_users,
            play_paths.select("path", "event_id").distinct(),
            ["event_id"],
            "inner",
        )
        .groupBy("path", "user_id")
        .agg(F.sum(FREQUENCY_COL).alias(FREQUENCY_COL))
        .withColumn("is_below", seen_in_ancestor.eqNullSafe(True))
        .groupBy("path")
        .agg(
            F.sum(FREQUENCY_COL).alias("actions"),
            count_if(~col("is_below")).alias("users"),
        )
    )
    return look_up(
        play_paths.select(*_PLAYER_KEY, "path").distinct(),
        node_counts,
        ["path"],
        "inner",
    ).drop("path")


def _find_high_fanout_plays(plays: DataFrame, event_users: DataFrame) -> DataFrame:
    """Return plays whose event ID has many ``players`` and users, with the player set's hash as ``cast``."""
    player_sets = plays.groupBy("event_id").agg(
        count("*").alias("players"), _player_set_digest(bit_xor).alias("cast")
    )
    popular_events = (
        event_users.groupBy("event_id").count().filter(col("count") > _FANOUT_THRESHOLD)
    )
    high_fanout_events = player_sets.filter(col("players") > _FANOUT_THRESHOLD).join(
        popular_events, "event_id", "semi"
    )
    return look_up(plays.drop("scored"), high_fanout_events, ["event_id"], "inner")


def _with_player_set_paths(plays: DataFrame, high_fanout_plays: DataFrame) -> DataFrame:
    """Build each play's ``path`` from its player's set hashes, from the largest set to the play's own.

    A player's remaining plays share one extra leaf node that is unique to that player.
    """
    set_size_window = Window.partitionBy(*_PLAYER_KEY).orderBy(desc("players"), "cast")
    path = array_join(collect_list("cast").over(set_size_window), "/")
    set_paths = high_fanout_plays.drop("event_id").distinct().withColumn("path", path)
    deepest_paths = set_paths.groupBy(*_PLAYER_KEY).agg(F.max("path").alias("path"))
    low_fanout_plays = plays.join(high_fanout_plays, [*_PLAYER_KEY, "event_id"], "anti")
    leaf_plays = look_up(low_fanout_plays, deepest_paths, _PLAYER_KEY, "left")
    return union_by_name(
        high_fanout_plays.join(set_paths.drop("players"), [*_PLAYER_KEY, "cast"]),
        leaf_plays.withColumn(
            "path", concat_ws("/", "path", _player_set_digest(lambda x: x))
        ),
    ).select(*_PLAYER_KEY, "event_id", "path")


def _player_set_digest(combine: Callable[[Column], Column]) -> Column:
    """Return a 128-bit hash of a set of players as a fixed-length hex string."""
    hashes = (combine(xxhash64(lit(seed), *_PLAYER_KEY)) for seed in (0, 1))
    return concat(*(lpad(F.hex(hash64), 16, "0") for hash64 in hashes))


def _filter_linked_engagements(engagements: DataFrame) -> DataFrame:
    """Keep engagements that reference a match event, setting ``event_id`` to that event's ID."""
    linked_event_id = col("related_game_event_id")
    return engagements.filter(linked_event_id.isNotNull()).withColumn(
        "event_id", linked_event_id
    )
