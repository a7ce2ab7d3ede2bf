"""Test running totals, percentiles, latest rows and offset coverage against brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, unix_seconds

from tests.builders import at, make_dataframe, make_uuid
from tests.compare import assert_rows_equal, collect_tuples
from touchline.operators import requests
from touchline.operators.coverage import find_earliest_flushes
from touchline.operators.ordered import (
    exact_percentiles,
    count_frequencies,
    get_latest_n_per_key,
    with_running_totals,
)
from touchline.operators.shaping import expand_range


def test_running_totals_carry_across_blocks(spark):
    numbers = spark.range(100).withColumn("key", col("id") % 2)
    totals = with_running_totals(
        numbers, ["key"], floor(col("id") / 7), ["id"], {"sum": col("id")}
    )
    assert_rows_equal(
        totals.select("id", "sum", "sum_total"),
        [
            (n, sum(range(n % 2, n + 1, 2)), sum(range(n % 2, 100, 2)))
            for n in range(100)
        ],
    )


def test_percentiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        "one": [50],
        "two": [10, 20],
        "tied": [7] * 90 + [8],
        "wide": [rng.randint(-(10**9), 10**9) for _ in range(500)],
        "gappy": [None, 3, None, 200_000, -1],
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k string, v bigint"
    )
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.99, "most": 1.0}
    assert_rows_equal(
        exact_percentiles(count_frequencies(df, ["k"], "v"), ["k"], "v", quantiles),
        [
            (
                key,
                *np.quantile(
                    [v for v in group if v is not None], list(quantiles.values())
                ).tolist(),
            )
            for key, group in groups.items()
        ],
    )


@pytest.mark.parametrize("count", [1, 25, 1000])
def test_latest_n_handles_cutoff_within_minutes_ties_and_duplicates(spark, count):
    rng = random.Random(count)
    events = [
        (
            rng.choice("aab"),
            at(-rng.choice([0, 1, 3600, 9000])),
            make_uuid(rng.randrange(6)),
        )
        for _ in range(300)
    ]
    events += [("rare", at(-(10**6)), make_uuid(0))]
    expected_counts = Counter(
        event
        for endpoint in ("a", "b", "rare")
        for event in sorted((e for e in events if e[0] == endpoint), reverse=True)[
            :count
        ]
    )
    df = make_dataframe(spark, "api_events", "endpoint ts event_id", *events)
    assert_rows_equal(
        get_latest_n_per_key(df, ["endpoint"], "ts", ["event_id"], count),
        [(*event, occurrences) for event, occurrences in expected_counts.items()],
    )


def test_latest_n_is_exact_for_keys_without_broadcast_cutoff(spark):
    df = spark.range(4500).selectExpr("id % 1500 AS key", "timestamp_seconds(id) AS ts")
    latest = get_latest_n_per_key(df, ["key"], "ts", [], count=1).select(
        unix_seconds("ts")
    )
    assert_rows_equal(latest, [(second,) for second in range(3000, 4500)])


def test_recent_percentiles_exclude_older_requests(spark):
    api_events = make_dataframe(
        spark,
        "api_events",
        "ts response_time_ms",
        *((at(n), n) for n in range(-50, 101)),
    )
    assert_rows_equal(
        requests.recent_latency_percentiles(api_events, samples=100),
        [("/api/events", 100, at(1), 50.5, 95.05, 99.01)],
    )


def test_long_ranges_are_fully_expanded(spark):
    expanded = expand_range(spark.range(1), "n", lit(-3), lit(10_000))
    assert collect_tuples(expanded, "n") == [(n,) for n in range(-3, 10_001)]


def test_coverage_with_huge_and_overlapping_ranges(spark):
    rng = random.Random(9)
    starts = [rng.randrange(10 ** rng.randint(1, 15)) for _ in range(60)]
    ranges = [
        (start, start + rng.randrange(10 ** rng.randint(0, 14))) for start in starts
    ]
    ranges += [(5, 4), (64, 127), (4096, 8191), (-70, -3), (2**62, 2**63 - 1)]
    flushes = [(first, last, at(rng.randrange(1000))) for first, last in ranges]
    offsets = {
        min(offset, 2**63 - 1)
        for first, last in ranges
        for offset in (first - 1, first, (first + last) // 2, last, last + 1)
    }
    flush_times = {
        n: [flushed_at for first, last, flushed_at in flushes if first <= n <= last]
        for n in offsets
    }
    earliest_flushes = find_earliest_flushes(
        make_dataframe(spark, "topic_records", "record_offset", *offsets),
        make_dataframe(
            spark, "consumer_flushes", "first_offset last_offset flushed_at", *flushes
        ),
    )
    assert_rows_equal(
        earliest_flushes,
        [("events", 0, n, min(times)) for n, times in flush_times.items() if times],
    )
