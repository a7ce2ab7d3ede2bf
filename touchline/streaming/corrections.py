"""Changelog tables and clocks for results that late data or elapsed time can invalidate.

A row with ``change`` 1 inserts a result, and the same row with -1 retracts it. Readers see the net
state. A correction is the difference between the current and target state, so corrections are
idempotent.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch, Table
from touchline.streaming.jobs import Job, TriggerConfig

Clock = Callable[[], datetime]

_CHANGE_COL = "change"
_CLOCK_KEY = "clock"


def changelog_layout(
    name: str, schema: str, time_column: str, order: tuple[str, ...]
) -> Layout:
    """Build the layout of a changelog table, partitioned by day on ``time_column``."""
    return Layout(
        name,
        f"{schema}, {_CHANGE_COL} bigint",
        by_day(time_column),
        order,
        merge=_net_changes,
    )


def read_current_state(table: Table) -> DataFrame:
    """Return the rows that have not been retracted."""
    return table.read().drop(_CHANGE_COL)


def get_high_water_mark(table: Table) -> int:
    """Return the highest ``clock`` value committed by a correction, or -1 if there is none."""
    return table.last_batch(_CLOCK_KEY)


def apply_corrections(
    table: Table, current_df: DataFrame, target_df: DataFrame, clock: int = -1
) -> None:
    """Replace the table's ``current_df`` rows with ``target_df``, writing only the difference.

    If ``clock`` (an integer in any time unit) has advanced, it is saved in the same commit.
    """
    columns = [name for name in table.schema.names if name != _CHANGE_COL]
    changes = target_df.select(*columns, lit(1).alias(_CHANGE_COL))
    changes = changes.union(current_df.select(*columns, lit(-1)))
    table.append(
        _net_changes(changes),
        Batch(_CLOCK_KEY, clock) if clock > get_high_water_mark(table) else None,
    )


def create_clock(now: datetime, pace: TriggerConfig) -> Clock:
    """Create a clock starting at ``now``: fixed in catch-up mode, advancing for a live stream."""
    started_at = time.monotonic()
    if pace.flush_interval is None:
        return lambda: now
    return lambda: now + timedelta(seconds=time.monotonic() - started_at)


def on_every_trigger(name: str, callback: Callable[[], None], store: Store) -> Job:
    """Create a timer job that calls ``callback`` every flush interval, or once in catch-up mode."""
    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return Job(name, ticks, lambda batch_df, batch: callback(), store)


def _net_changes(changes: DataFrame) -> DataFrame:
    grouped = changes.groupBy(
        *(name for name in changes.columns if name != _CHANGE_COL)
    )
    return grouped.agg(F.sum(_CHANGE_COL).alias(_CHANGE_COL)).filter(
        col(_CHANGE_COL) != 0
    )
