"""Session tables with append-only writes, so write cost scales with batch size.

Each batch is reduced to one row per session. Rows from different batches are compacted as they
accumulate and the remainder are merged on read, so readers always see one row per session.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from touchline.operators import sessions
from touchline.sources.layouts import ACTIVE_SESSIONS
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.sources.versions import latest_sessions
from touchline.streaming.jobs import Job

TRACKED_SESSIONS = replace(
    ACTIVE_SESSIONS,
    name="tracked_sessions",
    schema=f"{ACTIVE_SESSIONS.schema}, last_leave_at timestamp, last_entry_at timestamp",
    merge=sessions.merge_tracked_sessions,
)


def upsert_active_sessions(versions: DataFrame, store: Store) -> Job:
    """Upsert the latest version of each session, even if its versions have different join dates."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        store.table(ACTIVE_SESSIONS).append(latest_sessions(batch_df), batch)

    return Job("upsert_active_sessions", versions, process_batch, store)


def track_sessions(engagements: DataFrame, store: Store) -> Job:
    """Derive ``TRACKED_SESSIONS`` from a stream of engagements."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        store.table(TRACKED_SESSIONS).append(sessions.track_sessions(batch_df), batch)

    unused_cols = (
        "event_id",
        "related_game_event_id",
        "game_minute",
        "content",
        "metadata",
    )
    return Job("track_sessions", engagements.drop(*unused_cols), process_batch, store)
