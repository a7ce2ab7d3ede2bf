"""Measure audience response to notable events from the match event and engagement streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.operators.impact import (
    RESPONSE_WINDOW,
    count_by_timestamp,
    response_parts,
)
from touchline.operators.matches import filter_notable_events
from touchline.operators.shaping import union_by_name
from touchline.sources import upkeep
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch, Table
from touchline.streaming.jobs import Job

_EVENT_KEY = ["match_id", "event_id", "event_type", "game_minute", "ts"]


def _merge_event_responses(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_EVENT_KEY).agg(
        F.sum("engagement_triggered").alias("engagement_triggered"),
        F.sum("reactions").alias("reactions"),
        F.min("first_engagement_at").alias("first_engagement_at"),
    )


EVENT_RESPONSES = Layout(
    "event_responses",
    """match_id string, event_id string, event_type string, game_minute int, ts timestamp,
    engagement_triggered bigint, reactions bigint, first_engagement_at timestamp""",
    by_day("ts"),
    order=("match_id", "ts"),
    merge=_merge_event_responses,
)

_RESPONSE_COUNTS = Layout(
    "event_response_tallies",
    "match_id string, game_minute int, ts timestamp, engagements bigint, reactions bigint",
    by_day("ts"),
    order=("ts",),
)


def correlate_streams(events: DataFrame, engagements: DataFrame, store: Store) -> Job:
    """Incrementally update ``EVENT_RESPONSES`` from the match event and engagement streams.

    A stream-stream join would need a watermark, which drops late rows and delays the newest events.
    Here either side may arrive first, with any delay: each batch joins its new events to previously
    stored engagement counts, and its new engagement counts to all events.
    """
    responses_table = store.table(EVENT_RESPONSES)
    counts_table = store.table(_RESPONSE_COUNTS)
    is_event = col("event_id").isNotNull()

    def read_within_window(table: Table, df: DataFrame) -> DataFrame:
        return upkeep.read_by_keys_and_time(table, df, ["match_id"], RESPONSE_WINDOW)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A single aggregation counts engagements and deduplicates resent events.
        with cached(
            count_by_timestamp(batch_df, "event_id", "event_type")
        ) as aggregated_df:
            batch_events = aggregated_df.filter(is_event).select(*_EVENT_KEY)
            new_counts = aggregated_df.filter(~is_event).drop("event_id", "event_type")
            existing_events = read_within_window(responses_table, aggregated_df).select(
                *_EVENT_KEY
            )
            new_events = batch_events.join(existing_events, _EVENT_KEY, "left_anti")
            partial_responses = union_by_name(
                response_parts(
                    new_events, read_within_window(counts_table, batch_events)
                ),
                response_parts(union_by_name(new_events, existing_events), new_counts),
            )
            responses_table.append(_merge_event_responses(partial_responses), batch)
            # Write the counts last so that a replayed batch does not double-count its engagements.
            counts_table.append(new_counts, batch)

    combined_df = union_by_name(
        filter_notable_events(events).select(*_EVENT_KEY),
        engagements.select("match_id", "game_minute", "ts", "engagement_type"),
    )
    return Job("correlate_streams", combined_df, process_batch, store)
