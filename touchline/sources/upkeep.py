"""Table maintenance: pruned reads for incremental updates, and TTL-based expiry."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from touchline.functions.fence import pushdown_barrier
from touchline.functions.times import (
    SECOND,
    floor_time,
    timestamp_literal,
    floor_tick,
    to_micros,
)
from touchline.sources.tables import Batch, Table

# Stream name under which expiry records the last day it has reached, as a batch number.
EXPIRY = "expiry"

# Maximum number of match IDs and time ranges to push down as scan filters.
_MAX_PUSHDOWN_MATCHES = 1000
_MAX_PUSHDOWN_RANGES = 32


def read_by_keys_and_time(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta = timedelta(0),
) -> DataFrame:
    """Read a superset of the rows that match a batch row on ``keys``, within a time ``tolerance``.

    Times come from the column the table is partitioned by, and ``tolerance`` must be under half a
    day. Only the partitions and row groups around those times are read, so the cost scales with
    the batch rather than the table's history. ``batch_df`` should be cached.
    """
    time_column = table.layout.partitioning.source
    time_ranges = _collect_partition_time_ranges(table, batch_df, tolerance)
    stored_df = table.read(time_ranges)
    if not time_ranges:
        return stored_df
    if len(time_ranges) <= _MAX_PUSHDOWN_RANGES:
        bounds = [
            [timestamp_micros(lit(bound)) for bound in span]
            for span in time_ranges.values()
        ]
        stored_df = stored_df.filter(
            reduce(operator.or_, (col(time_column).between(*b) for b in bounds))
        )
    bucket = floor_tick(time_column, tolerance or SECOND)
    lookup_df = batch_df.select(
        *keys, explode(sequence(bucket - 1, bucket + 1)).alias("_slot")
    ).distinct()
    # The barrier forces a new shuffle on both sides, which lets Spark split a skewed time bucket.
    lookup_df = lookup_df.select(pushdown_barrier(*lookup_df.columns))
    return (
        stored_df.withColumn("_slot", bucket)
        .join(lookup_df, lookup_df.columns, "left_semi")
        .drop("_slot")
    )


def read_matches(table: Table, batch_df: DataFrame) -> DataFrame:
    """Read a superset of the stored rows for the match IDs in ``batch_df``.

    A live batch contains few matches, so their IDs are pushed down as a scan filter. Files are
    sorted by match, which lets the scan skip finished matches. A batch with too many matches
    falls back to a full table scan.
    """
    if not table.partitions():
        return table.read()
    matches = (
        batch_df.select("match_id")
        .distinct()
        .limit(_MAX_PUSHDOWN_MATCHES + 1)
        .collect()
    )
    if len(matches) > _MAX_PUSHDOWN_MATCHES:
        return table.read()
    return table.read().filter(col("match_id").isin([row.match_id for row in matches]))


def expire(table: Table, now: datetime) -> None:
    """Delete rows whose timestamp, truncated to seconds, plus the TTL is at or before ``now``.

    Older partitions are dropped without being read, newer ones are untouched, and the boundary
    partition is rewritten if it has expired rows. The drop and the rewrite are each atomic.
    """
    partitioning = table.layout.partitioning
    cutoff = now - table.layout.time_to_live
    within_ttl = floor_time(partitioning.source, SECOND) > timestamp_literal(cutoff)
    boundary = partitioning.key_at(cutoff)
    expired_partitions = {key for key in table.partitions() if key < boundary}
    needs_rewrite = not table.read([boundary]).filter(~within_ttl).isEmpty()
    if expired_partitions or needs_rewrite:
        # Commit the marker first, so a partition with deleted rows is never treated as complete.
        expiry_marker = Batch(
            EXPIRY, boundary if needs_rewrite else max(expired_partitions)
        )
        table.rewrite([], lambda df: df, expiry_marker)
    table.drop(expired_partitions)
    if needs_rewrite:
        table.rewrite([boundary], lambda df: df.filter(within_ttl))


def get_last_expired_partition(table: Table) -> int:
    """Return the last partition :func:`expire` deleted rows from, or -1. Later ones are complete."""
    return table.last_batch(EXPIRY)


def expire_merged(table: Table, now: datetime, key: Sequence[str]) -> None:
    """Like :func:`expire`, for a table whose layout merges partial rows into one row per key.

    A key expires based on its merged row, and all of its partial rows are then deleted across
    partitions. Only the affected partitions are rewritten, in a single atomic commit.
    """
    partitioning = table.layout.partitioning
    cutoff = now - table.layout.time_to_live
    within_ttl = floor_time(partitioning.source, SECOND) > timestamp_literal(cutoff)
    candidates_df = table.read(
        [day for day in table.partitions() if day <= partitioning.key_at(cutoff)]
    )
    expired_df = table.scan().join(
        candidates_df.filter(~within_ttl), list(key), "left_semi"
    )
    if affected_partitions := {
        day for (day,) in expired_df.select(partitioning.name).distinct().collect()
    }:
        table.rewrite(
            affected_partitions, lambda df: table.layout.merge(df).filter(within_ttl)
        )


def _collect_partition_time_ranges(
    table: Table, batch_df: DataFrame, tolerance: timedelta
) -> dict[int, list[int]]:
    """Return the inclusive time range to read from each stored partition near the batch's rows.

    Bounds are in epoch microseconds. At most one row per stored partition is collected to the
    driver, regardless of batch size.
    """
    partitions = table.partitions()
    if not partitions:
        return {}
    time_column = table.layout.partitioning.source
    start = unix_micros(time_column) - to_micros(tolerance)
    end = unix_micros(time_column) + to_micros(tolerance)
    partition_keys = [
        table.layout.partitioning.key(timestamp_micros(bound)) for bound in (start, end)
    ]
    ranges_df = (
        batch_df.select(time_column, explode(array(*partition_keys)).alias("key"))
        .groupBy("key")
        .agg(array(F.min(start), F.max(end)))
        .filter(col("key").isin(*partitions))
    )
    return dict(ranges_df.collect())
