"""Jobs that derive and query metric series, compute dashboards and evaluate alerts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchline.functions.times import MINUTE
from touchline.operators import alerts, instruments, monitoring, validation
from touchline.operators.dashboards import DASHBOARDS
from touchline.operators.instruments import ScrapeSchedule
from touchline.operators.panels import (
    compute_panels,
    parse_dashboards,
    filter_dashboard_samples,
)
from touchline.operators.shaping import union_by_name
from touchline.plans import EXPORT_TIME
from touchline.sources.fanout import (
    cached,
    run_concurrently,
    repartition_for_parallelism,
)
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.store import Store
from touchline.sources.topics import records_from_export


def counter_series(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Build request counters from the request table for each scrape in the last hour."""
    return instruments.counter_series(
        read_table(spark, data_dir, "api_events"),
        ["method", "endpoint", "status_code"],
        ScrapeSchedule(now),
        {"requests_total": count("*")},
    )


def histogram_series(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Build cumulative request latency histograms for each minute of the last hour."""
    return instruments.histogram_series(
        read_table(spark, data_dir, "api_events"),
        ["method", "endpoint"],
        ScrapeSchedule(now, interval=MINUTE),
        col("response_time_ms"),
        instruments.REQUEST_SECONDS_BUCKETS,
        per_unit=1000,
    ).withColumnsRenamed({"observations": "request_count", "total": "sum_seconds"})


def consumer_counter_series(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Build batch and record counters from consumer flushes for the last hour."""
    flushes = read_table(spark, data_dir, "consumer_flushes")
    return instruments.consumer_counters(flushes, ScrapeSchedule(now))


def ingest_counter_series(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Rebuild the last hour's ingested, produced, retried and dead-lettered message counters."""
    tables = ("match_requests", "engagement_requests", "topic_records")
    events, batches, export = read_tables(spark, data_dir, *tables)
    events = validation.validate_match_events(
        validation.parse_match_requests(repartition_for_parallelism(events))
    )
    engagements = validation.validate_engagements(
        validation.parse_engagement_batches(repartition_for_parallelism(batches))
    )
    accepted = validation.filter_valid(events), validation.filter_valid(engagements)
    return instruments.flow_counters(
        *accepted, records_from_export(export), ScrapeSchedule(now)
    )


def topic_histogram_series(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Build message size, batch size and flush duration histograms for the last hour."""
    export, flushes = read_tables(spark, data_dir, "topic_records", "consumer_flushes")
    schedule = ScrapeSchedule(now, interval=MINUTE)
    return instruments.topic_histograms(records_from_export(export), flushes, schedule)


def latest_values(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the current value of every series, with health gauges as UP or DOWN."""
    return monitoring.latest_values(_samples(spark, data_dir), now)


def metric_totals(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Sum current values across instances, overall or by label, with shares of the total."""
    return monitoring.metric_totals(_samples(spark, data_dir), now)


def total_errors(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Sum producer errors, query errors and server error responses into a single total."""
    return monitoring.total_errors(_samples(spark, data_dir), now)


def days_to_expiry(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the days until each TLS certificate expires, with a colour-coded status."""
    return monitoring.days_to_expiry(_samples(spark, data_dir), now)


def counter_rate(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute requests per second by API path over time, adjusted for counter resets."""
    return monitoring.counter_rate(_samples(spark, data_dir), now)


def histogram_quantile(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Estimate latency percentiles by API path over time from histogram buckets."""
    return monitoring.histogram_quantile(_samples(spark, data_dir), now)


def histogram_mean(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute mean latency by path and mean message size by topic over time."""
    return monitoring.histogram_mean(_samples(spark, data_dir), now)


def error_ratio(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute server errors and producer errors as a percentage of traffic over time."""
    return monitoring.error_ratio(_samples(spark, data_dir), now)


def bucket_increase(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute the per-minute distribution of message sizes."""
    return monitoring.bucket_increase(_samples(spark, data_dir), now)


def sustained_alerts(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Evaluate the alert rules over the metric history and return the alerts that fired."""
    return alerts.sustained_alerts(_samples(spark, data_dir), now)


def refresh_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Compute all panels of the five dashboards, and write each to ``dashboard_<name>``."""
    store = Store(spark, out_dir)
    with cached(compute_panels(_samples(spark, data_dir), DASHBOARDS, now)) as panels:
        return union_by_name(
            *run_concurrently(
                spark,
                *(
                    partial(
                        store.save,
                        f"dashboard_{name}",
                        panels.filter(col("dashboard") == name),
                    )
                    for name in DASHBOARDS
                ),
            )
        )


def configured_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Compute the dashboards defined in ``dashboard_queries`` over metric and service samples.

    Queries that contribute to the same series are summed. The history is scanned once, and the
    samples that the panels need are materialised as ``dashboard_samples``.
    """
    samples = union_by_name(
        *read_tables(spark, data_dir, "metric_samples", "service_samples")
    )
    dashboards = parse_dashboards(read_table(spark, data_dir, "dashboard_queries"))
    panel_samples = filter_dashboard_samples(samples, dashboards, now)
    series = compute_panels(
        Store(spark, out_dir).save("dashboard_samples", panel_samples), dashboards, now
    )
    return series.groupBy(*series.drop("value").columns).agg(
        F.sum("value").alias("value")
    )


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
