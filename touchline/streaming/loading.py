"""Insert into the four stored tables and keep their rollups in sync."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from touchline.sources.fanout import run_concurrently
from touchline.sources.layouts import API_EVENTS, ENGAGEMENT_EVENTS, Layout
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming.jobs import Handler
from touchline.streaming.rollups import (
    API_HOURLY,
    ROLLUP_TABLES,
    make_hourly_writer,
    make_rollup_writers,
)


def get_target_layouts(layout: Layout) -> tuple[Layout, ...]:
    """Return the layouts of a stored table and its rollups."""
    return layout, *{ENGAGEMENT_EVENTS: ROLLUP_TABLES, API_EVENTS: [API_HOURLY]}.get(
        layout, ()
    )


def make_insert_handler(layout: Layout, store: Store) -> Handler:
    """Create a handler that appends a batch to a stored table and its rollups.

    Each table commits the batch independently, so a replay completes any interrupted writes.
    """
    writers = [store.table(layout).append]
    if layout == ENGAGEMENT_EVENTS:
        writers += make_rollup_writers(store).values()
    if layout == API_EVENTS:
        writers.append(make_hourly_writer(store))

    def insert(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            store.spark, *(partial(write, batch_df, batch) for write in writers)
        )

    return insert
