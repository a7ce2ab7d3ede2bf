"""Rebuild a rollup that a stream also writes to, without losing history or double-counting files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.operators.shaping import union_by_name
from touchline.sources.inputs import SOURCE_FILE_COL
from touchline.sources.layouts import ENGAGEMENT_EVENTS, Layout
from touchline.sources.store import Store
from touchline.sources.tables import Batch

REBUILDS = "rebuilds"

_REBUILT_FILES = Layout(
    "rebuilt_files", f"table_name string, rebuild bigint, {SOURCE_FILE_COL} string"
)


class UnsafeRebuildError(RuntimeError):
    """A rollup cannot be safely rebuilt from the stored events. Nothing was changed."""


def replace_rollup(
    store: Store, layout: Layout, rollup_df: DataFrame, source_files: DataFrame | None
) -> None:
    """Overwrite a rollup with ``rollup_df`` and record the ``source_files`` it covers, if any.

    The files are recorded first, under a rebuild ID that only takes effect when the rows commit.
    """
    table = store.table(layout)
    rebuild_id = max(time.time_ns(), table.last_batch(REBUILDS) + 1)
    if source_files is not None:
        rebuild_cols = {"table_name": lit(layout.name), "rebuild": lit(rebuild_id)}
        store.table(_REBUILT_FILES).append(
            source_files.select(SOURCE_FILE_COL).distinct().withColumns(rebuild_cols)
        )
    table.replace(
        rollup_df, None if source_files is None else Batch(REBUILDS, rebuild_id)
    )


def exclude_rebuilt_files(
    engagements: DataFrame, store: Store, layout: Layout
) -> DataFrame:
    """Filter out rows from source files already covered by the rollup's latest rebuild."""
    rebuild_id = store.table(layout).last_batch(REBUILDS)
    if rebuild_id < 0 or SOURCE_FILE_COL not in engagements.columns:
        return engagements
    is_latest = (col("table_name") == layout.name) & (col("rebuild") == rebuild_id)
    return engagements.join(
        store.table(_REBUILT_FILES).read().filter(is_latest),
        SOURCE_FILE_COL,
        "left_anti",
    )


def check_rebuild_in_place(store: Store, layout: Layout) -> None:
    """Raise ``UnsafeRebuildError`` if rebuilding from the stored events would corrupt the rollup.

    A rebuild would drop days whose events have expired. Events imported ahead of the rollup would
    be double-counted once the rollup's own stream processed their files.
    """
    rollup_table, events_table = (
        store.table(target) for target in (layout, ENGAGEMENT_EVENTS)
    )
    signed_counts = union_by_name(
        rollup_table.scan()
        .select(layout.partitioning.name, "engagement_count")
        .toDF("day", "rows"),
        events_table.scan()
        .select(events_table.layout.partitioning.name, lit(-1))
        .toDF("day", "rows"),
    )
    daily_diffs = signed_counts.groupBy("day").agg(F.sum("rows").alias("rows"))
    days_ahead, days_behind = daily_diffs.selectExpr(
        "count_if(rows > 0)", "count_if(rows < 0)"
    ).first()
    if days_ahead:
        raise UnsafeRebuildError(
            f"{layout.name} has {days_ahead} days whose rows are no longer all stored"
        )
    rollup_stream, events_stream = (
        store.feeder(ENGAGEMENT_EVENTS.name, target)
        for target in (layout, ENGAGEMENT_EVENTS)
    )
    if days_behind and events_stream not in (None, rollup_stream):
        raise UnsafeRebuildError(
            f"{layout.name} is behind the imported rows; bring it up to date first"
        )
