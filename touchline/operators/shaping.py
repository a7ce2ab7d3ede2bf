"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from touchline.functions.fence import pushdown_barrier
from touchline.functions.times import timestamp_literal
from touchline.sources.layouts import by_day, by_month

_RANGE_CHUNK_SIZE = 4096


def filter_trailing_window(
    rows: DataFrame, time_col: str, span: timedelta, now: datetime
) -> DataFrame:
    """Keep rows strictly after ``now - span``, including future timestamps from clock skew.

    If the table is partitioned by ``time_col``, older partitions are pruned.
    """
    start = now - span
    for partitioning in (by_day(time_col), by_month(time_col)):
        if partitioning.name in rows.columns:
            rows = rows.filter(col(partitioning.name) >= partitioning.key_at(start))
    return rows.filter(col(time_col) > timestamp_literal(start))


def filter_by_match(rows: DataFrame, match_id: str | None) -> DataFrame:
    """Filter to one match, or return all rows for None. Raise ValueError for an empty ID."""
    if match_id == "":
        raise ValueError("match id must not be empty")
    return rows if match_id is None else rows.filter(col("match_id") == match_id)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def last_revision(rows: DataFrame, key: Sequence[str], revision: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest value in the ``revision`` column."""
    latest = max_by(struct(*rows.columns), revision).alias("last")
    return rows.groupBy(*key).agg(latest).select("last.*")


def percent_of_total(value_col: str, *keys: str) -> Column:
    """Return an aggregated value as a percentage of its total per key; null if the total is 0."""
    return try_divide(
        col(value_col) * 100.0, F.sum(value_col).over(Window.partitionBy(*keys))
    )


def expand_range(
    rows: DataFrame, out_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    The range is split into chunks first, so a very long range is never materialized as one array.
    """
    chunks = rows.withColumn(
        out_col, explode(sequence(start, end, lit(_RANGE_CHUNK_SIZE)))
    )
    chunk_end = least(col(out_col) + (_RANGE_CHUNK_SIZE - 1), end)
    return chunks.withColumn(out_col, explode(sequence(out_col, chunk_end)))


def look_up(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing AQE skew join optimization.

    AQE splits a skewed key across tasks only if both sides come directly from a shuffle. A plain
    join would reuse the aggregate's partitioning; a pushdown barrier hides it from the planner, at
    the cost of one extra shuffle of the small side.
    """
    return rows.join(
        aggregate.select(pushdown_barrier(*aggregate.columns)), list(keys), how
    )
