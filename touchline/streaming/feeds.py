"""Incrementally ingest a data folder into a store, loading each file once per target table.

For each input, a table has one owning stream, whose checkpoint tracks the files already processed.
Every job that needs the table runs that same stream. Jobs can therefore share a store and run in
any order, and a second writer for the same input and table is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.functions.times import timestamp_literal
from touchline.sources.inputs import is_exported, stream_table, with_source_file
from touchline.sources.layouts import (
    ACTIVE_SESSIONS,
    ENGAGEMENT_EVENTS,
    STORED_TABLES,
    Layout,
)
from touchline.sources.store import Store
from touchline.streaming import dedupe, rollups, sessions
from touchline.streaming.jobs import (
    CATCH_UP,
    Flow,
    Job,
    TriggerConfig,
    run_concurrently,
)
from touchline.streaming.loading import make_insert_handler, get_target_layouts


class Feed(NamedTuple):
    """Defines the ``job`` that ingests the input table ``source`` into the target ``tables``.

    The tables are claimed under the job's name, unless several jobs share the input under one
    ``owner``.
    """

    source: str
    tables: Sequence[Layout]
    job: Callable[[DataFrame, Store], Job]
    owner: str | None = None


def create_copy_feed(source: str, layout: Layout) -> Feed:
    """Create a feed that copies input rows unchanged. Rollups are maintained by separate feeds."""

    def create_job(df: DataFrame, store: Store) -> Job:
        return Job(f"import_{layout.name}", df, store.table(layout).append, store)

    return Feed(source, [layout], create_job)


ENGAGEMENT_ROWS = create_copy_feed("engagement_events", ENGAGEMENT_EVENTS)
ENGAGEMENT_ROLLUPS = Feed(
    "engagement_events",
    rollups.ROLLUP_TABLES,
    lambda df, store: rollups.maintain_engagement_rollups(with_source_file(df), store),
)
DISTINCT_ENGAGEMENTS = Feed(
    "engagement_events",
    get_target_layouts(ENGAGEMENT_EVENTS),
    dedupe.dedupe_engagements,
)
DERIVED_SESSIONS = Feed(
    "engagement_events", [sessions.TRACKED_SESSIONS], sessions.track_sessions
)
LATEST_SESSIONS = Feed(
    "active_sessions", [ACTIVE_SESSIONS], sessions.upsert_active_sessions
)
HOURLY_REQUESTS = Feed("api_events", [rollups.API_HOURLY], rollups.maintain_api_hourly)


def load(
    store: Store, data_dir: str, *feeds: Feed, pace: TriggerConfig = CATCH_UP
) -> None:
    """Run the feeds concurrently, each over the files it has not yet processed.

    If ``data_dir`` is the store's own folder, there is nothing to ingest. For any other folder, a
    missing input raises an error.
    """
    flows = []
    for feed in feeds:
        if is_exported(store.spark, data_dir, feed.source) or not store.lies_in(
            data_dir
        ):
            job = feed.job(
                stream_table(store.spark, data_dir, feed.source, pace.batch_size), store
            )
            store.claim(feed.source, feed.tables, feed.owner or job.name)
            flows.append(Flow([job], pace))
    run_concurrently(*flows)


def split_feeds_at(cutoff: datetime) -> tuple[list[Feed], list[Feed]]:
    """Return feeds for the four stored tables and their rollups: through ``cutoff``, and after it.

    Together the two sets ingest each row exactly once, so they share one owner.
    """
    owner = f"load_split_at_{cutoff.astimezone(UTC):%Y%m%dT%H%M%S%f}"

    def create_feed(layout: Layout, is_early: bool) -> Feed:
        def create_job(df: DataFrame, store: Store) -> Job:
            event_time = col("last_heartbeat" if layout == ACTIVE_SESSIONS else "ts")
            filtered_df = df.filter(
                event_time <= timestamp_literal(cutoff)
                if is_early
                else event_time > timestamp_literal(cutoff)
            )
            name = f"load_{'early' if is_early else 'late'}_{layout.name}"
            return Job(name, filtered_df, make_insert_handler(layout, store), store)

        return Feed(layout.name, get_target_layouts(layout), create_job, owner)

    return tuple(
        [create_feed(layout, is_early) for layout in STORED_TABLES.values()]
        for is_early in (True, False)
    )
