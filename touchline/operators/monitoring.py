"""Predefined monitoring queries over the service's metric history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from touchline.functions.labels import (
    bucket_bound,
    in_status_class,
    get_label,
    format_labels,
)
from touchline.functions.times import DAY, MINUTE, timestamp_literal
from touchline.operators.series import (
    bucket_quantiles,
    get_latest_samples,
    compute_counter_increases,
    get_covered_eval_times,
    select_series,
)
from touchline.operators.shaping import percent_of_total, union_by_name

REQUESTS_METRIC = "http_requests_total"
REQUEST_DURATION_METRIC = "http_request_duration_seconds"
EVENTS_INGESTED_METRIC = "events_ingested_total"
ENGAGEMENTS_INGESTED_METRIC = "engagements_ingested_total"
MESSAGES_PRODUCED_METRIC = "messages_produced_total"
MESSAGE_SIZE_METRIC = "message_size_bytes"
PRODUCE_ERRORS_METRIC = "produce_errors_total"
QUERY_ERRORS_METRIC = "store_query_errors_total"
OPEN_CONNECTIONS_METRIC = "proxy_open_connections"
CERTIFICATE_EXPIRY_METRIC = "proxy_tls_certs_not_after"
HEALTH_GAUGES = ("up", "proxy_server_up")

SHORT_SPAN = timedelta(minutes=1)
LONG_SPAN = timedelta(minutes=5)

API_PATH_PREFIX = "/api/"

# Days-to-expiry thresholds below which a certificate's status is red or yellow.
_RED_DAYS, _YELLOW_DAYS = 14, 30

# Bucket increases below this threshold are treated as floating-point noise.
_EPSILON = 1e-6


def latest_values(samples: DataFrame, now: datetime) -> DataFrame:
    """Return the latest value of each series, mapping health gauges to UP or DOWN."""
    value = col("sample_value")
    health = when(value == 1, "UP").when(value == 0, "DOWN")
    return get_latest_samples(samples, now).select(
        "metric",
        format_labels().alias("label_text"),
        "sampled_at",
        "sample_value",
        when(col("metric").isin(*HEALTH_GAUGES), health).alias("health"),
    )


def metric_totals(samples: DataFrame, now: datetime) -> DataFrame:
    """Sum the latest values across instances by one label per metric, with each label value's share.

    Only 4xx and 5xx requests are counted. The producer and query error counters always have a row.
    """
    label_by_metric = {
        EVENTS_INGESTED_METRIC: "event_type",
        ENGAGEMENTS_INGESTED_METRIC: "engagement_type",
        OPEN_CONNECTIONS_METRIC: "entrypoint",
        REQUESTS_METRIC: "status",
    }
    error_metrics = [PRODUCE_ERRORS_METRIC, QUERY_ERRORS_METRIC]
    metric = col("metric")
    label_value = coalesce(
        *(
            when(metric == name, get_label(label))
            for name, label in label_by_metric.items()
        )
    )
    values = (
        get_latest_samples(samples, now, [*label_by_metric, *error_metrics])
        .filter(
            (metric != REQUESTS_METRIC) | in_status_class(get_label("status"), "4", "5")
        )
        .select("metric", label_value.alias("label_value"), "sample_value")
    )
    default_rows = samples.sparkSession.range(1).select(
        explode(lit(error_metrics)).alias("metric")
    )
    return (
        union_by_name(values, default_rows)
        .fillna({"label_value": "", "sample_value": 0.0})
        .groupBy("metric", "label_value")
        .agg(F.sum("sample_value").alias("total"))
        .withColumn("share_percent", percent_of_total("total", "metric"))
    )


def total_errors(samples: DataFrame, now: datetime) -> DataFrame:
    """Return producer, query and HTTP 5xx error counts and their sum. Missing counts default to 0."""
    metric = col("metric")
    error_conditions = {
        "producer_errors": metric == PRODUCE_ERRORS_METRIC,
        "query_errors": metric == QUERY_ERRORS_METRIC,
        "server_errors": (metric == REQUESTS_METRIC)
        & in_status_class(get_label("status"), "5"),
    }
    error_counts = get_latest_samples(
        samples, now, [PRODUCE_ERRORS_METRIC, QUERY_ERRORS_METRIC, REQUESTS_METRIC]
    ).agg(
        *(
            coalesce(F.sum(when(condition, col("sample_value"))), lit(0.0)).alias(name)
            for name, condition in error_conditions.items()
        )
    )
    return error_counts.withColumn("total_errors", expr(" + ".join(error_conditions)))


def days_to_expiry(samples: DataFrame, now: datetime) -> DataFrame:
    """Return the days until each TLS certificate expires (negative if expired) and a status color."""
    days_left = (col("sample_value") - now.timestamp()) / DAY.total_seconds()
    status = (
        when(days_left < _RED_DAYS, "red")
        .when(days_left < _YELLOW_DAYS, "yellow")
        .otherwise("green")
    )
    return get_latest_samples(samples, now, [CERTIFICATE_EXPIRY_METRIC]).select(
        format_labels().alias("label_text"),
        get_label("cn").alias("cn"),
        days_left.alias("days_left"),
        status.alias("light"),
    )


def sum_rates(rates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum per-series rates by ``group_cols`` and count the series in each group."""
    return rates.groupBy(*group_cols).agg(
        F.sum("rate").alias("per_second"), count("*").alias("series_count")
    )


def counter_rate(samples: DataFrame, now: datetime) -> DataFrame:
    """Compute requests per second by API path over one- and five-minute sliding windows."""
    rates = compute_counter_increases(
        _select_api_series(samples, REQUESTS_METRIC), [SHORT_SPAN, LONG_SPAN], now
    )
    return sum_rates(rates, ["span_seconds", "eval_at", "path"])


def histogram_quantile(samples: DataFrame, now: datetime) -> DataFrame:
    """Compute latency percentiles by API path over a one-minute sliding window, across instances."""
    series = _select_api_series(samples, f"{REQUEST_DURATION_METRIC}_bucket", "le")
    buckets = compute_counter_increases(series, [SHORT_SPAN], now).groupBy(
        "path", "eval_at", "le"
    )
    return bucket_quantiles(
        buckets.agg(F.sum("increase").alias("observed")),
        ["path", "eval_at"],
        {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99},
    )


def histogram_mean(samples: DataFrame, now: datetime) -> DataFrame:
    """Compute five-minute mean latency by path and message size by topic, as sum rate / count rate."""
    metrics = [
        f"{name}_{suffix}"
        for name in (REQUEST_DURATION_METRIC, MESSAGE_SIZE_METRIC)
        for suffix in ("sum", "count")
    ]
    metric = col("metric")
    is_latency = metric.startswith(REQUEST_DURATION_METRIC)
    series = select_series(samples, metrics, ["path", "topic"]).withColumns(
        {
            "histogram": when(is_latency, REQUEST_DURATION_METRIC).otherwise(
                MESSAGE_SIZE_METRIC
            ),
            "label_value": when(is_latency, col("path")).otherwise(col("topic")),
        }
    )
    count_rate = F.sum(when(metric.endswith("_count"), col("rate")))
    sum_rate = F.sum(when(metric.endswith("_sum"), col("rate")))
    return (
        compute_counter_increases(series, [LONG_SPAN], now)
        .groupBy("histogram", "label_value", "eval_at")
        .agg(
            count_rate.alias("count_per_second"),
            try_divide(sum_rate, count_rate).alias("mean_value"),
        )
        .filter(col("count_per_second").isNotNull())
    )


def error_ratio(samples: DataFrame, now: datetime) -> DataFrame:
    """Compute HTTP 5xx and producer errors as a percentage of traffic over a five-minute sliding window.

    Both ratios are emitted at every evaluation time with data. Missing errors or totals default to 0.
    """
    metric, rate = col("metric"), col("rate")
    is_http = metric == REQUESTS_METRIC
    is_error = (metric == PRODUCE_ERRORS_METRIC) | (
        is_http & in_status_class(col("status"), "5")
    )
    series = select_series(
        samples,
        [REQUESTS_METRIC, MESSAGES_PRODUCED_METRIC, PRODUCE_ERRORS_METRIC],
        ["status"],
    )
    rates = compute_counter_increases(series, [LONG_SPAN], now).select(
        when(is_http, "http").otherwise("producer").alias("ratio_name"),
        "eval_at",
        when(is_error, rate).alias("errors"),
        when(metric != PRODUCE_ERRORS_METRIC, rate).alias("total"),
    )
    default_rows = (
        get_covered_eval_times(samples, LONG_SPAN)
        .filter(col("eval_at") <= timestamp_literal(now))
        .withColumn("ratio_name", explode(lit(["http", "producer"])))
    )
    error_rate, total_rate = (
        coalesce(F.sum(name), lit(0.0)) for name in ("errors", "total")
    )
    return (
        union_by_name(rates, default_rows)
        .groupBy("ratio_name", "eval_at")
        .agg(
            error_rate.alias("errors_per_second"),
            total_rate.alias("total_per_second"),
            coalesce(try_divide(error_rate * 100, total_rate), lit(0.0)).alias(
                "error_percent"
            ),
        )
    )


def bucket_increase(samples: DataFrame, now: datetime) -> DataFrame:
    """Compute cumulative and non-cumulative messages per minute by size bucket, for a heat map."""
    bound = bucket_bound(col("le"))
    cumulative = col("cumulative_increase")
    series = select_series(samples, [f"{MESSAGE_SIZE_METRIC}_bucket"], ["le"])
    bucket_window = Window.partitionBy("eval_at").orderBy(bound, "le")
    per_bucket = cumulative - lag(cumulative, default=0.0).over(bucket_window)
    return (
        compute_counter_increases(series, [SHORT_SPAN], now, step=MINUTE)
        .groupBy("eval_at", "le")
        .agg(F.sum("increase").alias("cumulative_increase"))
        .filter(bound.isNotNull())
        .withColumn(
            "own_increase", when(per_bucket < _EPSILON, 0.0).otherwise(per_bucket)
        )
    )


def _select_api_series(samples: DataFrame, metric: str, *labels: str) -> DataFrame:
    series = select_series(samples, [metric], ["path", *labels])
    return series.filter(col("path").startswith(API_PATH_PREFIX))
