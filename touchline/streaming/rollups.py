"""Incrementally maintain the engagement rollups and the hourly request rollup."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from touchline.operators import bitmaps, requests
from touchline.operators.bitmaps import MINUTE_AUDIENCES, USER_NUMBERS
from touchline.operators.rollups import ROLLUPS, Rollup
from touchline.operators.shaping import last_revision
from touchline.sources import upkeep
from touchline.sources.fanout import cached, run_concurrently
from touchline.sources.layouts import Layout, by_day, by_month
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming.jobs import Handler, Job
from touchline.streaming.rebuilds import exclude_rebuilt_files

# A store's rollup tables: the sketches, plus the bitmaps used for exact peak counts.
ROLLUP_TABLES = (*(rollup.layout for rollup in ROLLUPS), MINUTE_AUDIENCES)

_NUMBERING = "numbering"
_HOURLY_KEY = "hour_start timestamp, endpoint string, method string"
_BYTE_TOTALS_SCHEMA = "total_request_bytes bigint, total_response_bytes bigint"

API_HOURLY = Layout(
    "api_hourly",
    f"""{_HOURLY_KEY}, request_count bigint, error_count bigint, avg_response_time double,
    p50_response_time double, p95_response_time double, p99_response_time double,
    max_response_time bigint, {_BYTE_TOTALS_SCHEMA}""",
    by_month("hour_start"),
    order=requests.HOURLY_KEY,
    # The request count increases with every revision of a key, so it serves as the version.
    merge=partial(last_revision, key=requests.HOURLY_KEY, revision="request_count"),
)

_LATENCY_COUNTS = Layout(
    "api_hourly_latency_counts",
    f"{_HOURLY_KEY}, response_time_ms bigint, copies bigint, error_count bigint, {_BYTE_TOTALS_SCHEMA}",
    by_day("hour_start"),
    order=requests.HOURLY_KEY,
)


def make_rollup_writers(store: Store) -> dict[Layout, Handler]:
    """Return a handler per engagement rollup that appends a batch's partial aggregates.

    Earlier engagements are never re-read, even for late data. Partial aggregates are compacted as
    they accumulate, and the remainder are merged on read.
    """

    def append_sketches(rollup: Rollup, engagements: DataFrame, batch: Batch) -> None:
        store.table(rollup.layout).append(
            rollup.partials(engagements), batch, rollup.compacted
        )

    def append_bitmaps(engagements: DataFrame, batch: Batch) -> None:
        if not store.table(MINUTE_AUDIENCES).holds(batch):
            with numbered_audiences(engagements, store) as audiences:
                store.table(MINUTE_AUDIENCES).append(
                    audiences, batch, bitmaps.merge_audiences
                )

    writers = {rollup.layout: partial(append_sketches, rollup) for rollup in ROLLUPS}
    return {MINUTE_AUDIENCES: append_bitmaps} | writers


@contextmanager
def numbered_audiences(engagements: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Persist a user number for each new user, then yield the ``MINUTE_AUDIENCES`` rows.

    Only user numbers for the input's matches are read. Appends use optimistic concurrency: if two
    streams append with the same batch number, one is rejected and re-reads the user numbers.
    """
    user_numbers_table = store.table(USER_NUMBERS)
    while True:
        next_batch = Batch(_NUMBERING, user_numbers_table.last_batch(_NUMBERING) + 1)
        known_users = (
            upkeep.read_matches(user_numbers_table, engagements)
            if next_batch.number
            else None
        )
        with cached(
            bitmaps.aggregate_user_minutes(engagements, known_users), at_once=False
        ) as user_minutes:
            all_users_known = (
                known_users is not None and user_minutes.filter("is_new").isEmpty()
            )
            if all_users_known or user_numbers_table.append(
                bitmaps.get_new_user_numbers(user_minutes), next_batch
            ):
                yield bitmaps.build_audience_bitmaps(user_minutes)
                return


def compact_rollups(store: Store) -> None:
    """Compact each rollup to one row per key."""
    for rollup in ROLLUPS:
        store.table(rollup.layout).compact(rollup.compacted)
    store.table(MINUTE_AUDIENCES).compact(bitmaps.merge_audiences)


def maintain_engagement_rollups(engagements: DataFrame, store: Store) -> Job:
    """Maintain the rollup tables from a stream of engagements.

    If the input has a source file column, each rollup skips the files it was rebuilt from.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Reading these few columns once per rollup is cheaper than caching them.
        run_concurrently(
            store.spark,
            *(
                partial(writer, exclude_rebuilt_files(batch_df, store, layout), batch)
                for layout, writer in make_rollup_writers(store).items()
            ),
        )

    unused_cols = (
        "event_id",
        "session_id",
        "related_game_event_id",
        "country_code",
        "content",
    )
    return Job(
        "maintain_engagement_rollups",
        engagements.drop(*unused_cols, "metadata"),
        process_batch,
        store,
    )


def make_hourly_writer(store: Store) -> Handler:
    """Return a handler that updates the hourly aggregates affected by a batch of requests.

    Percentiles are not additive, so each batch appends to a latency histogram table. The affected
    keys are recomputed from that histogram and appended as a new revision.
    """
    counts_table = store.table(_LATENCY_COUNTS)
    hourly_table = store.table(API_HOURLY)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(requests.hourly_latency_counts(batch_df)) as new_counts:
            existing_counts = upkeep.read_by_keys_and_time(
                counts_table, new_counts, ["endpoint", "method"]
            )
            hourly_table.append(
                requests.api_hourly(existing_counts.unionByName(new_counts)), batch
            )
            # Write the counts last so a retried batch is not included in the existing counts.
            counts_table.append(new_counts, batch, requests.merge_latency_counts)

    return write_batch


def maintain_api_hourly(api_events: DataFrame, store: Store) -> Job:
    """Maintain ``API_HOURLY`` from a stream of requests."""
    required_cols = ("ts", "endpoint", "method", "status_code", "response_time_ms")
    requests_df = api_events.select(
        *required_cols, "request_size_bytes", "response_size_bytes"
    )
    return Job("maintain_api_hourly", requests_df, make_hourly_writer(store), store)
