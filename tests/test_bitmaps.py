"""Tests for exact distinct user counts using bitmaps of user numbers."""

from functools import partial
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit

from tests.builders import at, make_dataframe
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
    collect_tuples,
)
from touchline.catalog import JOBS
from touchline.operators import bitmaps, rollups
from touchline.operators.bitmaps import MINUTE_AUDIENCES, USER_NUMBERS
from touchline.plans.sql import load_statement
from touchline.sources.fanout import run_concurrently
from touchline.sources.tables import Batch
from touchline.streaming.rollups import make_rollup_writers


def make_viewer_events_df(spark, start, end, actions_each=1):
    return spark.range(start * actions_each, end * actions_each).selectExpr(
        "'m' AS match_id",
        "7 AS game_minute",
        "timestamp_seconds(0) AS ts",
        f"concat('viewer-', id div {actions_each}) AS user_id",
    )


def totals(store):
    return collect_tuples(bitmaps.audience_totals(store.table(MINUTE_AUDIENCES).read()))


def test_counts_distinct_users_across_batches_types_and_days(spark):
    def make_batch_df(*engagements):
        return make_dataframe(
            spark, "engagement_events", "user_id engagement_type ts", *engagements
        )

    first_agg_df = bitmaps.aggregate_user_minutes(
        make_batch_df(("a", "reaction", at(0)), ("a", "comment", at(-90_000)))
    )
    second_batch_df = make_batch_df(("a", "reaction", at(0)), ("", "reaction", at(0)))
    second_agg_df = bitmaps.aggregate_user_minutes(
        second_batch_df, bitmaps.get_new_user_numbers(first_agg_df)
    )
    assert collect_tuples(bitmaps.get_new_user_numbers(second_agg_df), "user_id") == [
        ("",)
    ]
    merged_df = bitmaps.build_audience_bitmaps(first_agg_df).unionByName(
        bitmaps.build_audience_bitmaps(second_agg_df)
    )
    for stored_df in (merged_df, bitmaps.merge_audiences(merged_df)):
        assert_rows_equal(
            rollups.peak_engagement(bitmaps.audience_totals(stored_df)),
            [("m", 0, 4, 2, 1)],
        )


def test_dense_bitmaps_use_about_one_bit_per_user(spark, store):
    write_batch = make_rollup_writers(store)[MINUTE_AUDIENCES]
    for batch_id, user_range in enumerate(
        [(0, 90_000), (60_000, 150_000), (0, 200_000)]
    ):
        write_batch(
            make_viewer_events_df(spark, *user_range, actions_each=3),
            Batch("stream", batch_id),
        )
    table = store.table(MINUTE_AUDIENCES)
    table.compact(bitmaps.merge_audiences)
    assert totals(store) == [("m", 7, 1_140_000, 200_000)]
    row_count, size_bytes = table.read().agg(count("*"), F.sum(length("users"))).first()
    assert row_count <= 8 and size_bytes < 1.2 * 200_000 / 8
    assert store.table(USER_NUMBERS).read().count() == 200_000


def test_concurrent_streams_assign_unique_user_numbers(spark, store):
    write_batch = make_rollup_writers(store)[MINUTE_AUDIENCES]
    run_concurrently(
        spark,
        *(
            partial(
                write_batch,
                make_viewer_events_df(spark, start, start + 2000),
                Batch(f"stream-{start}", 0),
            )
            for start in (0, 1000, 2000)
        ),
    )
    users_by_number = dict(
        collect_tuples(store.table(USER_NUMBERS).read(), "user_number", "user_id")
    )
    assert len(users_by_number) == len(set(users_by_number.values())) == 4000
    assert totals(store) == [("m", 7, 6000, 4000)]


def test_rollups_give_exact_peaks_with_a_fraction_of_raw_storage(
    spark, data_root, store
):
    data_dir = data_root / "sf0.1"
    JOBS["maintain_engagement_rollups"](spark, str(data_dir), out_dir=store.root)
    peaks_df = JOBS["peak_engagement"](spark, store.root)
    assert_tables_equal(
        peaks_df, run_duckdb_query(data_dir, load_statement("peak_engagement"))
    )
    state_tables = [store.table(layout) for layout in (MINUTE_AUDIENCES, USER_NUMBERS)]
    (raw_row_count,) = peaks_df.agg(F.sum("total_engagements")).first()
    assert sum(table.read().count() for table in state_tables) < raw_row_count / 10
    files = [
        file
        for t in state_tables
        for file in Path(store.root, t.layout.name).rglob("*.parquet")
    ]
    raw_bytes = (data_dir / "engagement_events.parquet").stat().st_size
    assert sum(file.stat().st_size for file in files) < raw_bytes / 10


def test_turnover_aggregates_across_buckets_and_batches_without_raw_events(
    spark, store
):
    def make_minute_df(minute, start, end):
        return make_viewer_events_df(spark, start, end).withColumn(
            "game_minute", lit(minute)
        )

    write_batch = make_rollup_writers(store)[MINUTE_AUDIENCES]
    write_batch(
        make_minute_df(1, 40_000, 70_000).union(make_minute_df(4, 0, 45_000)),
        Batch("stream", 0),
    )
    late_events_df = (
        make_minute_df(0, 0, 50_000)
        .union(make_minute_df(1, 60_000, 80_000))
        .union(make_minute_df(2, 39_999, 40_001))
    )
    write_batch(late_events_df, Batch("stream", 1))
    assert_rows_equal(
        JOBS["audience_turnover"](spark, store.root, match_id="m").drop("match_id"),
        [
            (0, 50_000, 50_000, 0, 0, 0, 50_000, 50_000),
            (1, 40_000, 30_000, 10_000, 0, 35_000, 80_000, 80_000),
            (2, 2, 0, 1, 1, 0, 45_000, 80_000),
            (4, 45_000, 0, 0, 45_000, 45_000, 45_000, 80_000),
        ],
    )
