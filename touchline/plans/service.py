"""Reports on the ingest service, from its request table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import requests
from touchline.plans import EXPORT_TIME
from touchline.sources.inputs import read_table, read_tables


def request_rate(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each endpoint's requests per second over the last hour."""
    return requests.request_rate(read_table(spark, data_dir, "api_events"), now)


def error_rate(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each endpoint's error rate over the last hour."""
    return requests.error_rate(read_table(spark, data_dir, "api_events"), now)


def response_times(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each endpoint's mean, percentile and maximum latency over the last hour."""
    return requests.response_times(read_table(spark, data_dir, "api_events"), now)


def api_health(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return a single-row summary of service health over the last hour."""
    return requests.api_health(read_table(spark, data_dir, "api_events"), now)


def slow_endpoints(
    spark: SparkSession, data_dir: str, *, now: datetime = EXPORT_TIME
) -> DataFrame:
    """List the ten slowest endpoint and method pairs of the last hour."""
    return requests.slow_endpoints(read_table(spark, data_dir, "api_events"), now)


def recent_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency percentiles over each endpoint's latest 10,000 successful requests."""
    return requests.recent_latency_percentiles(
        read_table(spark, data_dir, "api_events")
    )


def approx_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for every endpoint and method over all history."""
    return requests.approx_response_times(read_table(spark, data_dir, "api_events"))


def api_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored requests by hour, endpoint and method in a single batch."""
    counts = requests.hourly_latency_counts(read_table(spark, data_dir, "api_events"))
    return requests.api_hourly(counts)


def load_versus_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare goals and audience load with service latency and errors per minute."""
    tables = read_tables(
        spark, data_dir, "engagement_events", "match_events", "api_events"
    )
    return requests.load_versus_latency(*tables)
