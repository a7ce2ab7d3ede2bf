"""Exact distinct users per game minute, stored as mergeable bitmaps.

Each user is assigned a small integer once per match, which sets one bit in every minute they are
active. A rollup row covers 32,768 user numbers in at most 4 KB, so a million users in a minute
take about thirty rows. Rows from different batches merge by bitwise OR, provided they share the
same user numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    count,
    dense_rank,
    isnull,
    length,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
    zeroifnull,
)

from touchline.functions.times import DAY, floor_time
from touchline.sources.layouts import Layout, by_day

# A match's users are numbered in this many shards, each in its own task. Numbers are interleaved
# across shards, which fill evenly, so the numbering stays dense.
NUM_SHARDS = 256

_COUNT_COLUMN = "engagement_count"
_USER_KEY = ["match_id", "user_id"]
_SHARD_KEY = ["match_id", "lane"]
_MINUTE_KEY = ["match_id", "game_minute"]
_BITMAP_KEY = [*_MINUTE_KEY, "day_start", "bucket"]

USER_NUMBERS = Layout(
    "engagement_user_numbers",
    "match_id string, user_id string, user_number bigint",
    order=tuple(_USER_KEY),
)

MINUTE_AUDIENCES = Layout(
    "engagement_minute_audiences",
    f"""match_id string, game_minute int, day_start timestamp, bucket bigint, {_COUNT_COLUMN} bigint,
    users binary""",
    by_day("day_start"),
    order=tuple(_BITMAP_KEY),
)


def aggregate_user_minutes(
    engagements: DataFrame, existing_users: DataFrame | None = None
) -> DataFrame:
    """Count each user's engagements per game minute and day, and assign a 1-based ``user_number``.

    Users in ``existing_users`` keep their number. All others are flagged with ``is_new``.
    """
    day = floor_time("ts", DAY).alias("day_start")
    df = engagements.groupBy(*_MINUTE_KEY, day, "user_id").agg(
        count("*").alias(_COUNT_COLUMN)
    )
    df = df.withColumn("lane", pmod(xxhash64("user_id"), NUM_SHARDS))
    if existing_users is None:
        df = df.withColumns(
            dict.fromkeys(("user_number", "count"), lit(None).cast("bigint"))
        )
    else:
        by_shard = existing_users.groupBy(
            "match_id", ((col("user_number") - 1) % NUM_SHARDS).alias("lane")
        )
        df = df.join(existing_users, _USER_KEY, "left").join(
            by_shard.count(), _SHARD_KEY, "left"
        )
    new_users_first = Window.partitionBy(*_SHARD_KEY).orderBy("user_number", "user_id")
    index_in_shard = zeroifnull("count") + dense_rank().over(new_users_first) - 1
    return df.withColumns(
        {
            "is_new": isnull("user_number"),
            "user_number": coalesce(
                "user_number", index_in_shard * NUM_SHARDS + col("lane") + 1
            ),
        }
    ).drop("lane", "count")


def get_new_user_numbers(user_minutes: DataFrame) -> DataFrame:
    """Return the new ``USER_NUMBERS`` rows assigned by :func:`aggregate_user_minutes`."""
    return user_minutes.filter("is_new").select(*_USER_KEY, "user_number").distinct()


def build_audience_bitmaps(user_minutes: DataFrame) -> DataFrame:
    """Build ``MINUTE_AUDIENCES`` rows from the output of :func:`aggregate_user_minutes`.

    Rows are first repartitioned by match and bucket, so each bitmap is built once, in one task.
    """
    position = bitmap_bit_position("user_number")
    user_bitmap = _trim_bitmap(
        bitmap_construct_agg(position), shiftright(F.max(position), 3) + 1
    )
    return (
        user_minutes.withColumn("bucket", bitmap_bucket_number("user_number"))
        .repartition("match_id", "bucket")
        .groupBy(*_BITMAP_KEY)
        .agg(F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN), user_bitmap)
    )


def merge_audiences(rows: DataFrame, key: list[str] = _BITMAP_KEY) -> DataFrame:
    """Merge ``MINUTE_AUDIENCES`` rows by ``key``, summing the counts and ORing the bitmaps."""
    user_bitmap = _trim_bitmap(bitmap_or_agg("users"), F.max(length("users")))
    return rows.groupBy(*key).agg(
        F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN), user_bitmap
    )


def audience_totals(rows: DataFrame) -> DataFrame:
    """Return ``engagement_count`` and exact ``unique_users`` per match and game minute."""
    return (
        merge_audiences(rows, [*_MINUTE_KEY, "bucket"])
        .groupBy(*_MINUTE_KEY)
        .agg(
            F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN),
            F.sum(bitmap_count("users")).alias("unique_users"),
        )
    )


def _trim_bitmap(bitmap: Column, used_bytes: Column) -> Column:
    return substring(bitmap, 1, used_bytes.cast("int")).alias("users")
