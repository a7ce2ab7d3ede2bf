"""Derive cumulative counter and histogram time series from rows by simulating metric scrapes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    length,
    lit,
    map_from_arrays,
    sequence,
)

from touchline.functions.times import (
    HOUR,
    timestamp_literal,
    floor_tick,
    ceil_tick,
    tick_to_timestamp,
)
from touchline.operators.series import SCRAPE_INTERVAL
from touchline.operators.shaping import union_by_name
from touchline.sources.topics import DEAD, ENGAGEMENTS, EVENTS, RETRY

# Bucket upper bounds for the service's histograms. Each also has an implicit '+Inf' bucket.
REQUEST_SECONDS_BUCKETS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1",
    "2.5",
    "5",
    "10",
)
FLUSH_SECONDS_BUCKETS = ("0.01", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10")
MESSAGE_BYTES_BUCKETS = ("100", "500", "1000", "5000", "10000", "50000", "100000")
BATCH_ROWS_BUCKETS = ("1", "10", "50", "100", "500", "1000", "5000", "10000")


@dataclass(frozen=True)
class ScrapeSchedule:
    """Scrape times at every multiple of ``interval`` in the range ``(now - span, now]``."""

    now: datetime
    span: timedelta = HOUR
    interval: timedelta = SCRAPE_INTERVAL


def counter_series(
    df: DataFrame,
    labels: Sequence[str],
    schedule: ScrapeSchedule,
    counters: Mapping[str, Column],
) -> DataFrame:
    """Compute cumulative counters per label set and scrape over rows with ``ts <= scrape_at``.

    ``counters`` must be additive aggregates. A series is emitted at every scrape from its first row
    on. Earlier history is aggregated into the first scrape, so windows hold at most one row per scrape.
    """
    interval = schedule.interval
    first_tick = (
        floor_tick(timestamp_literal(schedule.now - schedule.span), interval) + 1
    )
    last_tick = floor_tick(timestamp_literal(schedule.now), interval)
    series_window = Window.partitionBy(*labels).orderBy("tick")
    return (
        df.filter(col("ts") <= tick_to_timestamp(last_tick, interval))
        .groupBy(*labels, greatest(ceil_tick("ts", interval), first_tick).alias("tick"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in counters.items()))
        .withColumns({name: F.sum(name).over(series_window) for name in counters})
        .withColumn("until", coalesce(lead("tick").over(series_window) - 1, last_tick))
        .withColumn("tick", explode(sequence("tick", "until")))
        .select(
            *labels,
            tick_to_timestamp(col("tick"), interval).alias("scrape_at"),
            *counters,
        )
    )


def histogram_series(
    df: DataFrame,
    labels: Sequence[str],
    schedule: ScrapeSchedule,
    value: Column,
    bounds: Sequence[str],
    per_unit: int = 1,
) -> DataFrame:
    """Compute the cumulative ``bucket_count`` per label set, scrape and upper bound ``le``.

    ``observations`` and ``total`` are repeated on every bucket row. ``per_unit`` scales the bounds
    to the unit of the integer ``value``, e.g. 1000 for bounds in seconds and values in milliseconds.
    """
    scaled_bounds = [int(Decimal(bound) * per_unit) for bound in bounds]
    buckets = {
        f"up_to_{index}": count_if(value <= bound)
        for index, bound in enumerate(scaled_bounds)
    }
    counters = {
        **buckets,
        "observations": count("*"),
        "total": F.sum(value.cast("double")),
    }
    counts_by_bound = map_from_arrays(
        lit([*bounds, "+Inf"]), array(*buckets, "observations")
    )
    return counter_series(df, labels, schedule, counters).select(
        *labels,
        "scrape_at",
        explode(counts_by_bound).alias("le", "bucket_count"),
        "observations",
        (col("total") / per_unit).alias("total"),
    )


def consumer_counters(flushes: DataFrame, schedule: ScrapeSchedule) -> DataFrame:
    """Compute consumer counters for flushed batches and records, by topic and outcome."""
    counters = {"batches_total": count("*"), "records_total": F.sum(_batch_row_count())}
    flushes_with_ts = flushes.withColumnRenamed("flushed_at", "ts")
    return counter_series(flushes_with_ts, ["topic", "outcome"], schedule, counters)


def flow_counters(
    events: DataFrame,
    engagements: DataFrame,
    records: DataFrame,
    schedule: ScrapeSchedule,
) -> DataFrame:
    """Compute the pipeline's cumulative ``total`` per ``metric``, ``label_value`` and scrape.

    Valid ingested events and engagements are counted by type, and again as messages by topic.
    Retries and dead letters are counted from their topic records. The dead-letter counter is
    initialized to zero so that an alert on its increase also fires for the first dead letter.
    """

    def to_increments(
        df: DataFrame, ts: Column | str, amount: int = 1, **labels: Column
    ) -> DataFrame:
        label_by_metric = map_from_arrays(lit(list(labels)), array(*labels.values()))
        exploded = df.select(ts, lit(amount), explode(label_by_metric))
        return exploded.toDF("ts", "amount", "metric", "label_value")

    def to_ingest_increments(df: DataFrame, topic: str, type_col: str) -> DataFrame:
        labels = {
            f"{topic}_ingested_total": col(type_col),
            "messages_produced_total": lit(topic),
        }
        return to_increments(df, "received_at", **labels)

    retries, dead_letters = (
        records.filter(col("topic") == topic) for topic in (RETRY, DEAD)
    )
    start = timestamp_literal(schedule.now - schedule.span)
    empty_label = lit("")
    increments = union_by_name(
        to_ingest_increments(events, EVENTS, "event_type"),
        to_ingest_increments(engagements, ENGAGEMENTS, "engagement_type"),
        to_increments(retries, "arrived_at", retry_events_total=empty_label),
        to_increments(dead_letters, "arrived_at", dead_letter_events_total=empty_label),
        to_increments(
            records.sparkSession.range(1),
            start,
            0,
            dead_letter_events_total=empty_label,
        ),
    )
    return counter_series(
        increments, ["metric", "label_value"], schedule, {"total": F.sum("amount")}
    )


def topic_histograms(
    records: DataFrame, flushes: DataFrame, schedule: ScrapeSchedule
) -> DataFrame:
    """Compute per-topic histograms of message size, rows per flush and flush duration."""
    records = records.withColumnRenamed("arrived_at", "ts")
    flushes = flushes.withColumnRenamed("flushed_at", "ts")
    histograms = {
        "message_size_bytes": (
            records,
            coalesce(length("value"), lit(0)),
            MESSAGE_BYTES_BUCKETS,
            1,
        ),
        "batch_rows": (flushes, _batch_row_count(), BATCH_ROWS_BUCKETS, 1),
        "flush_duration_seconds": (
            flushes,
            col("duration_ms"),
            FLUSH_SECONDS_BUCKETS,
            1000,
        ),
    }
    histogram_dfs = []
    for name, (df, value, bounds, per_unit) in histograms.items():
        series = histogram_series(df, ["topic"], schedule, value, bounds, per_unit)
        histogram_dfs.append(series.select(lit(name).alias("histogram"), "*"))
    return union_by_name(*histogram_dfs)


def _batch_row_count() -> Column:
    return greatest(col("last_offset") - col("first_offset") + 1, lit(0))
