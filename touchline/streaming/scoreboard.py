"""A live scoreboard that tolerates duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, get, lit, when

from touchline.operators.matches import is_goal_for
from touchline.operators.shaping import union_by_name
from touchline.sources import upkeep
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_month
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming.jobs import Job
from touchline.vocabulary import AWAY, HOME, PHASES

_COUNT_COLUMNS = ("home_score", "away_score", "yellow_cards", "red_cards")
_DEDUP_KEY = ["match_id", "tally", "event_id"]


def _merge_scoreboards(parts: DataFrame) -> DataFrame:
    phases = lit(list(PHASES))
    latest_phase_position = F.max(array_position(phases, col("phase"))).cast("int")
    return parts.groupBy("match_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
        get(phases, latest_phase_position - 1).alias("phase"),
        F.max("last_event_at").alias("last_event_at"),
        F.max("latest_game_minute").alias("latest_game_minute"),
    )


SCOREBOARD = Layout(
    "scoreboard",
    """match_id string, home_score bigint, away_score bigint, yellow_cards bigint,
    red_cards bigint, phase string, last_event_at timestamp, latest_game_minute int""",
    by_month("last_event_at"),
    order=("match_id",),
    merge=_merge_scoreboards,
)

_COUNTED_EVENTS = Layout(
    "scoreboard_counted_events",
    "match_id string, tally string, event_id string, ts timestamp",
    by_month("ts"),
    order=("match_id",),
)


def maintain_scoreboard(events: DataFrame, store: Store) -> Job:
    """Maintain ``SCOREBOARD`` from a stream of match events.

    Goals and cards are deduplicated against a state table of previously counted event IDs.
    """
    scoreboard_table = store.table(SCOREBOARD)
    counted_table = store.table(_COUNTED_EVENTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            counted_events = upkeep.read_matches(counted_table, batch_df)
            new_events = _extract_goals_and_cards(batch_df).join(
                counted_events, _DEDUP_KEY, "left_anti"
            )
            scoreboard_table.append(
                _merge_scoreboards(
                    union_by_name(
                        _to_match_status(batch_df), _to_count_increments(new_events)
                    )
                ),
                batch,
            )
            # Write the event IDs last so a retried batch does not drop its events as duplicates.
            counted_table.append(new_events, batch)

    return Job(
        "keep_scoreboard", events.drop("player_id", "metadata"), process_batch, store
    )


def _extract_goals_and_cards(events: DataFrame) -> DataFrame:
    tally = (
        when(is_goal_for(HOME), "home_score")
        .when(is_goal_for(AWAY), "away_score")
        .when(col("event_type") == "yellow_card", "yellow_cards")
        .when(col("event_type") == "red_card", "red_cards")
    )
    goals_and_cards = events.withColumn("tally", tally).filter(col("tally").isNotNull())
    return goals_and_cards.groupBy(*_DEDUP_KEY).agg(F.min("ts").alias("ts"))


def _to_count_increments(goals_and_cards: DataFrame) -> DataFrame:
    increments = [
        (col("tally") == name).cast("bigint").alias(name) for name in _COUNT_COLUMNS
    ]
    return goals_and_cards.select("match_id", *increments)


def _to_match_status(events: DataFrame) -> DataFrame:
    return events.select(
        "match_id",
        col("event_type").alias("phase"),
        col("ts").alias("last_event_at"),
        col("game_minute").alias("latest_game_minute"),
    )
