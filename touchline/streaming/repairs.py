"""Audit a store's engagement rollups and recompute drifted days from the raw events.

Unlike a rebuild, a repair reads and overwrites only those days, preserving history whose events
have expired. Each rollup also retains its stream progress, so no batch is double-counted.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from touchline.operators.drift import DRIFTED, rollup_drift
from touchline.operators.rollups import ROLLUPS
from touchline.sources import upkeep
from touchline.sources.fanout import run_concurrently
from touchline.sources.inputs import is_exported
from touchline.sources.layouts import ENGAGEMENT_EVENTS, Layout
from touchline.sources.store import Store
from touchline.streaming import feeds
from touchline.streaming.loading import get_target_layouts
from touchline.streaming.rebuilds import REBUILDS, UnsafeRebuildError
from touchline.streaming.rollups import ROLLUP_TABLES, numbered_audiences

REPAIRED = "repaired"

# Maximum number of loads before giving up on an input that keeps receiving data.
_MAX_LOAD_ATTEMPTS = 4

_ROLLUPS_BY_LAYOUT = {rollup.layout: rollup for rollup in ROLLUPS}

# Last committed batch per stream, for the events table and each rollup.
_Progress = list[dict[str, int]]


def audit_rollups(store: Store, data_dir: str) -> DataFrame:
    """Ingest any new engagements from ``data_dir`` and return the rollup drift per day.

    A day may briefly appear drifted while a running stream is writing to it.
    """
    _ingest_engagements(store, data_dir)
    return _detect_drift(store)


def repair_rollups(store: Store, data_dir: str) -> DataFrame:
    """Like :func:`audit_rollups`, but recompute drifted days and mark them as 'repaired'.

    The report shows pre-repair values. The repair fails unless the events table and rollups have
    processed the same input and stay in sync. Each rollup is repaired atomically.
    """
    progress = _sync_streams(store, data_dir)
    findings = store.save("rollup_findings", _detect_drift(store))
    drifted_by_rollup = findings.filter(col("verdict") == DRIFTED).groupBy(
        "rollup_name"
    )
    # Safe to collect: at most one key per table partition.
    days_by_rollup = dict(drifted_by_rollup.agg(collect_list("day_key")).collect())
    run_concurrently(
        store.spark,
        *(
            partial(
                _recompute_rollup_days,
                store,
                layout,
                days_by_rollup[layout.name],
                progress,
            )
            for layout in ROLLUP_TABLES
            if layout.name in days_by_rollup
        ),
    )
    return findings.replace(DRIFTED, REPAIRED, "verdict")


def _ingest_engagements(store: Store, data_dir: str) -> None:
    feeds.load(store, data_dir, feeds.ENGAGEMENT_ROWS, feeds.ENGAGEMENT_ROLLUPS)
    if not store.table(ENGAGEMENT_EVENTS).exists():
        raise FileNotFoundError(
            f"{store.root} keeps no engagements to compare its rollups with"
        )


def _detect_drift(store: Store) -> DataFrame:
    events_table = store.table(ENGAGEMENT_EVENTS)
    rollups = {layout.name: store.table(layout).read() for layout in ROLLUP_TABLES}
    return rollup_drift(
        rollups, events_table.read(), upkeep.get_last_expired_partition(events_table)
    )


def _get_progress(store: Store) -> _Progress:
    return [
        store.table(layout).last_batches()
        for layout in get_target_layouts(ENGAGEMENT_EVENTS)
    ]


def _sync_streams(store: Store, data_dir: str) -> _Progress:
    """Ingest until the events table and rollups are in sync, and return the stream progress.

    An export is loaded by two streams, which are in sync once neither finds a new file. Any other
    stream writes each batch to every table, but may have stopped between two writes.
    """
    for _ in range(_MAX_LOAD_ATTEMPTS):
        progress = _get_progress(store)
        _ingest_engagements(store, data_dir)
        if _get_progress(store) == progress:
            break
    else:
        raise UnsafeRebuildError(
            f"engagements keep arriving in {store.root}; repair it in a pause"
        )
    source = ENGAGEMENT_EVENTS.name
    ingest_streams = {
        store.feeder(source, layout) for layout in get_target_layouts(ENGAGEMENT_EVENTS)
    }
    independent_streams = ingest_streams if len(ingest_streams) > 1 else set()
    if independent_streams and not is_exported(store.spark, data_dir, source):
        raise UnsafeRebuildError(
            "rows and rollups are imported apart; give the folder they come from"
        )
    exempt_streams = {REBUILDS, upkeep.EXPIRY, *independent_streams}
    for stream in {stream for last_batches in progress for stream in last_batches}:
        batch_ids = {last_batches.get(stream) for last_batches in progress}
        if len(batch_ids) > 1 and stream.partition("-")[0] not in exempt_streams:
            raise UnsafeRebuildError(
                f"{stream} has stopped within a batch; run it again first"
            )
    return progress


def _recompute_rollup_days(
    store: Store, layout: Layout, days: Collection[int], progress: _Progress
) -> None:
    engagements = store.table(ENGAGEMENT_EVENTS).read(days)
    rollup = _ROLLUPS_BY_LAYOUT.get(layout)
    with (
        nullcontext(rollup.rebuilt(engagements))
        if rollup
        else numbered_audiences(engagements, store)
    ) as recomputed:

        def get_replacement_rows(_: DataFrame) -> DataFrame:
            # Both tables' file lists are fixed by now. Later batches only append and are preserved.
            if _get_progress(store) != progress:
                raise UnsafeRebuildError(
                    f"{layout.name} was fed or aged during its repair; run again"
                )
            return recomputed

        store.table(layout).rewrite(days, get_replacement_rows)
