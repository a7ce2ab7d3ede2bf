"""Detect session timeouts and resumptions in real time.

Spark's event-time timers require a watermark, which would drop late rows. Instead, state is stored
in a session activity table, partitioned and sorted by time so it doubles as a timer index: when
the clock advances, only sessions last seen one timeout interval earlier are looked up.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.functions.times import EPOCH, MICROSECOND, timestamp_literal, to_micros
from touchline.operators import timeouts
from touchline.operators.sessions import HEARTBEAT_TIMEOUT
from touchline.operators.shaping import union_by_name, filter_trailing_window
from touchline.sources import upkeep
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch, Table
from touchline.sources.versions import SESSION_KEY
from touchline.streaming import corrections
from touchline.streaming.corrections import Clock
from touchline.streaming.jobs import Job

_SESSION_KEY_SCHEMA = "match_id string, user_id string, session_id string"

SESSION_TIMEOUTS = corrections.changelog_layout(
    "session_timeouts",
    f"{_SESSION_KEY_SCHEMA}, last_seen_at timestamp, timed_out_at timestamp, resumed_at timestamp",
    "last_seen_at",
    order=SESSION_KEY,
)

_ACTIVITY = Layout(
    "session_activity",
    f"""{_SESSION_KEY_SCHEMA}, first_seen_at timestamp, last_seen_at timestamp, last_leave_at timestamp,
    last_entry_at timestamp""",
    by_day("last_seen_at"),
    order=("match_id", "last_seen_at"),
)


class SessionTimeoutTracker:
    """Updates ``SESSION_TIMEOUTS`` as engagements arrive and the clock advances.

    Evaluation time is monotonic: clock values before the table's high-water mark are ignored.
    """

    def __init__(self, store: Store, clock: Clock):
        self._store = store
        self._clock = clock
        self._activity = store.table(_ACTIVITY)
        self._timeouts = store.table(SESSION_TIMEOUTS)
        self._correcting = threading.Lock()

    def jobs(self, engagements: DataFrame) -> tuple[Job, Job]:
        """Return the ingestion job and a timer job that emits timeouts while the input is idle."""
        activity = engagements.select(
            *SESSION_KEY, "ts", "engagement_type", "engagement_subtype"
        )
        return (
            Job("follow_session_timeouts", activity, self.take, self._store),
            corrections.on_every_trigger(
                "time_session_timeouts", self.tick, self._store
            ),
        )

    def take(self, engagements: DataFrame, batch: Batch) -> None:
        """Ingest a batch of engagements, including late ones, and re-evaluate their sessions."""
        with cached(
            timeouts.activity_slots(engagements)
        ) as new_activity, self._correcting:
            self._activity.append(new_activity, batch, timeouts.merge_slots)
            self._judge([new_activity])

    def tick(self) -> None:
        """Record the sessions that have timed out since the last evaluation."""
        with self._correcting:
            self._judge([])

    def read(self) -> DataFrame:
        """Return the current timeouts, excluding retracted ones."""
        return corrections.read_current_state(self._timeouts)

    def _judge(self, affected_dfs: list[DataFrame]) -> None:
        high_water_mark = (
            EPOCH + corrections.get_high_water_mark(self._timeouts) * MICROSECOND
        )
        now = max(self._clock(), high_water_mark)
        if now > high_water_mark:
            affected_dfs = [*affected_dfs, self._due(high_water_mark, now)]
        if not affected_dfs:
            return
        with cached(
            union_by_name(*(df.select(*SESSION_KEY) for df in affected_dfs)).distinct()
        ) as session_keys:

            def read_affected_rows(table: Table) -> DataFrame:
                return upkeep.read_matches(table, session_keys).join(
                    session_keys, session_keys.columns, "semi"
                )

            recomputed = timeouts.session_timeouts(
                timeouts.merge_slots(read_affected_rows(self._activity)), now
            )
            corrections.apply_corrections(
                self._timeouts,
                read_affected_rows(self._timeouts),
                recomputed,
                to_micros(now - EPOCH),
            )

    def _due(self, high_water_mark: datetime, now: datetime) -> DataFrame:
        candidates = filter_trailing_window(
            self._activity.scan(), "last_seen_at", HEARTBEAT_TIMEOUT, high_water_mark
        )
        return candidates.filter(
            col("last_seen_at") <= timestamp_literal(now - HEARTBEAT_TIMEOUT)
        )
