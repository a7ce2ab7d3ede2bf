"""Parse the service's request log and compute traffic, error and latency metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    percentile,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from touchline.functions.jsontext import INTEGER, TEXT, extract_fields, parse_messages
from touchline.functions.times import HOUR, MINUTE, SECOND, floor_time, parse_rfc3339
from touchline.functions.uuids import stable_uuid
from touchline.operators.ordered import (
    FREQUENCY_COL,
    weighted_count_if,
    exact_percentiles,
    count_frequencies,
    weighted_mean,
    get_latest_n_per_key,
)
from touchline.operators.shaping import filter_trailing_window
from touchline.vocabulary import ENGAGEMENTS_ENDPOINT, EVENTS_ENDPOINT

RECENT_SAMPLES = 10_000

_PERCENTILE_LEVELS = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_LATENCY_COL = "response_time_ms"
_LOG_LINE_FIELDS = {
    **dict.fromkeys(
        ("time", "msg", "method", "path", "remote_addr", "user_agent"), TEXT
    ),
    **dict.fromkeys(("status", "duration"), INTEGER),
}

HOURLY_KEY = ("hour_start", "endpoint", "method")


def parse_request_log(lines: DataFrame) -> DataFrame:
    """Parse JSON log lines into request rows, setting ``reason`` on lines that are rejected.

    The log records durations in nanoseconds and has no size or user information.
    """
    parsed_df = parse_messages(lines, "line", _LOG_LINE_FIELDS)
    fields = extract_fields(col("message"), _LOG_LINE_FIELDS)
    ts = floor_time(parse_rfc3339(fields["time"]), SECOND)
    rejection_reason = (
        when(~col("readable"), "unreadable")
        .when(fields["msg"] != "request completed", "other_message")
        .when(ts.isNull(), "bad_time")
        .when(~fields["status"].between(100, 999), "bad_status")
        .when(fields["duration"] < 0, "bad_duration")
    )
    return parsed_df.withColumns(
        {
            "reason": rejection_reason,
            "event_id": stable_uuid(col("line_id"), concat_ws(" ", "instance", "line")),
            "ts": ts,
            "endpoint": fields["path"],
            "method": fields["method"],
            "status_code": fields["status"].try_cast("int"),
            _LATENCY_COL: call_function("div", fields["duration"], lit(1_000_000)),
            "request_size_bytes": lit(0).cast("bigint"),
            "response_size_bytes": lit(0).cast("bigint"),
            "user_agent": fields["user_agent"],
            "ip_address": fields["remote_addr"],
            "user_id": lit(""),
            "session_id": lit(""),
            "extra": lit("{}"),
        }
    ).drop("readable", "message")


def request_rate(requests_df: DataFrame, now: datetime) -> DataFrame:
    """Return requests per second by endpoint over the last hour, highest first."""
    return (
        _filter_last_hour(requests_df, now)
        .groupBy("endpoint")
        .agg(count("*").alias("total_requests"))
        .withColumn("requests_per_second", col("total_requests") / HOUR.total_seconds())
        .orderBy(desc("requests_per_second"), "endpoint")
    )


def error_rate(requests_df: DataFrame, now: datetime) -> DataFrame:
    """Return the percentage of failed requests by endpoint over the last hour, highest first."""
    return (
        _filter_last_hour(requests_df, now)
        .groupBy("endpoint")
        .agg(
            count("*").alias("total_requests"),
            count_if(_is_error()).alias("error_count"),
        )
        .withColumn(
            "error_rate_percent", col("error_count") * 100.0 / col("total_requests")
        )
        .orderBy(desc("error_rate_percent"), "endpoint")
    )


def response_times(requests_df: DataFrame, now: datetime) -> DataFrame:
    """Return the mean, exact percentiles and maximum of latency by endpoint over the last hour."""
    frequencies_df = count_frequencies(
        _filter_last_hour(requests_df, now), ["endpoint"], _LATENCY_COL
    )
    summary_df = exact_percentiles(
        frequencies_df,
        ["endpoint"],
        _LATENCY_COL,
        _PERCENTILE_LEVELS,
        F.sum(FREQUENCY_COL).alias("total_requests"),
        weighted_mean(_LATENCY_COL).alias("avg_ms"),
        F.max(_LATENCY_COL).alias("max_ms"),
    )
    summary_df = summary_df.select(
        "endpoint", "total_requests", "avg_ms", *_PERCENTILE_LEVELS, "max_ms"
    )
    return summary_df.orderBy(desc("avg_ms"), "endpoint")


def api_health(requests_df: DataFrame, now: datetime) -> DataFrame:
    """Summarize the last hour in one row. With no requests, counts are 0 and other metrics null."""
    status = col("status_code")
    total = weighted_count_if(lit(True))
    return exact_percentiles(
        count_frequencies(
            _filter_last_hour(requests_df, now), ["status_code"], _LATENCY_COL
        ),
        [],
        _LATENCY_COL,
        {"p95_response_ms": 0.95},
        total.alias("total_requests"),
        weighted_count_if(status.between(200, 299)).alias("success_2xx"),
        weighted_count_if(status.between(300, 399)).alias("redirect_3xx"),
        weighted_count_if(status.between(400, 499)).alias("client_error_4xx"),
        weighted_count_if(status >= 500).alias("server_error_5xx"),
        try_divide(weighted_count_if(_is_error()) * 100.0, total).alias(
            "error_rate_percent"
        ),
        weighted_mean(_LATENCY_COL).alias("avg_response_ms"),
    )


def slow_endpoints(requests_df: DataFrame, now: datetime, limit: int = 10) -> DataFrame:
    """Return the endpoint and method pairs with the highest mean latency over the last hour."""
    slowest_first = (desc("avg_ms"), "endpoint", "method")
    return (
        _filter_last_hour(requests_df, now)
        .groupBy("endpoint", "method")
        .agg(*_latency_aggregates())
        .orderBy(*slowest_first)
        .limit(limit)
        .withColumn("slow_rank", row_number().over(Window.orderBy(*slowest_first)))
    )


def approx_response_times(requests_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Summarize latency by endpoint and method over all history, in one pass and bounded memory.

    Percentiles have a relative rank error of at most ``1 / accuracy``; other metrics are exact.
    """
    percentiles = percentile_approx(
        _LATENCY_COL, list(_PERCENTILE_LEVELS.values()), accuracy
    )
    return requests_df.groupBy("endpoint", "method").agg(
        *_latency_aggregates(),
        *(
            percentiles[i].cast("double").alias(name)
            for i, name in enumerate(_PERCENTILE_LEVELS)
        ),
    )


def recent_latency_percentiles(
    requests_df: DataFrame, samples: int = RECENT_SAMPLES
) -> DataFrame:
    """Return latency percentiles of each endpoint's latest successful requests, to two decimals."""
    successful_df = requests_df.filter(col("status_code").between(200, 299))
    latest_df = get_latest_n_per_key(
        successful_df, ["endpoint"], "ts", ["event_id", _LATENCY_COL], samples
    )
    # At most `samples` rows per endpoint remain, so the exact percentile fits in memory.
    percentiles = percentile(
        _LATENCY_COL, list(_PERCENTILE_LEVELS.values()), col(FREQUENCY_COL)
    )
    return latest_df.groupBy("endpoint").agg(
        F.sum(FREQUENCY_COL).alias("sample_count"),
        F.min("ts").alias("oldest_sample_at"),
        *(
            F.round(percentiles[i], 2).alias(name)
            for i, name in enumerate(_PERCENTILE_LEVELS)
        ),
    )


def ingest_latency(requests_df: DataFrame, samples: int = RECENT_SAMPLES) -> DataFrame:
    """Return :func:`recent_latency_percentiles` for accepted match events (at most one row)."""
    is_accepted = _is_post_to(EVENTS_ENDPOINT) & (col("status_code") == 202)
    return recent_latency_percentiles(requests_df.filter(is_accepted), samples)


def hourly_latency_counts(requests_df: DataFrame) -> DataFrame:
    """Count requests, errors and bytes by hour, endpoint, method and latency.

    Unlike means and percentiles, these counts are additive, so they can be stored incrementally.
    """
    hour = floor_time("ts", HOUR).alias("hour_start")
    return requests_df.groupBy(hour, "endpoint", "method", _LATENCY_COL).agg(
        count("*").alias(FREQUENCY_COL),
        count_if(_is_error()).alias("error_count"),
        F.sum("request_size_bytes").alias("total_request_bytes"),
        F.sum("response_size_bytes").alias("total_response_bytes"),
    )


def merge_latency_counts(latency_counts: DataFrame) -> DataFrame:
    """Merge batches of :func:`hourly_latency_counts` into one row per key and latency."""
    keys = [*HOURLY_KEY, _LATENCY_COL]
    sums = [
        F.sum(name).alias(name) for name in latency_counts.columns if name not in keys
    ]
    return latency_counts.groupBy(*keys).agg(*sums)


def api_hourly(latency_counts: DataFrame) -> DataFrame:
    """Build the exact hourly request rollup from batches of :func:`hourly_latency_counts`."""
    levels = {
        name.replace("_ms", "_response_time"): level
        for name, level in _PERCENTILE_LEVELS.items()
    }
    size_cols = ("total_request_bytes", "total_response_bytes")
    return exact_percentiles(
        latency_counts,
        HOURLY_KEY,
        _LATENCY_COL,
        levels,
        F.sum(FREQUENCY_COL).alias("request_count"),
        weighted_mean(_LATENCY_COL).alias("avg_response_time"),
        F.max(_LATENCY_COL).alias("max_response_time"),
        *(F.sum(name).alias(name) for name in ("error_count", *size_cols)),
    ).select(
        *HOURLY_KEY,
        "request_count",
        "error_count",
        "avg_response_time",
        *levels,
        "max_response_time",
        *size_cols,
    )


def load_versus_latency(
    engagements_df: DataFrame, events_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Join audience load and goals with ingest endpoint errors and p95 latency by clock minute."""
    minute = floor_time("ts", MINUTE).alias("clock_minute")
    load_df = engagements_df.groupBy(minute).agg(
        count("*").alias("engagements"),
        count_distinct("match_id").alias("active_matches"),
    )
    goals_df = (
        events_df.filter("event_type = 'goal'")
        .groupBy(minute)
        .agg(count("*").alias("goals"))
    )
    ingest_df = requests_df.filter(_is_post_to(EVENTS_ENDPOINT, ENGAGEMENTS_ENDPOINT))
    ingest_stats_df = exact_percentiles(
        count_frequencies(
            ingest_df,
            [minute, (col("status_code") >= 500).alias("broke")],
            _LATENCY_COL,
        ),
        ["clock_minute"],
        _LATENCY_COL,
        {"p95_ms": 0.95},
        F.sum(FREQUENCY_COL).alias("requests"),
        weighted_count_if(col("broke")).alias("server_errors"),
    )
    return (
        load_df.join(goals_df, "clock_minute", "full")
        .join(ingest_stats_df, "clock_minute", "full")
        .fillna(
            0, ["engagements", "active_matches", "goals", "requests", "server_errors"]
        )
    )


def _filter_last_hour(requests_df: DataFrame, now: datetime) -> DataFrame:
    return filter_trailing_window(requests_df, "ts", HOUR, now)


def _is_error() -> Column:
    return col("status_code") >= 400


def _is_post_to(*endpoints: str) -> Column:
    return (col("method") == "POST") & col("endpoint").isin(*endpoints)


def _latency_aggregates() -> list[Column]:
    return [
        count("*").alias("request_count"),
        avg(_LATENCY_COL).alias("avg_ms"),
        F.max(_LATENCY_COL).alias("max_ms"),
    ]
