"""Delivery, lag and throughput metrics for events flowing from senders to the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from touchline.functions.times import MINUTE, floor_time, millis_between
from touchline.operators.coverage import find_earliest_flushes
from touchline.operators.ordered import (
    FREQUENCY_COL,
    weighted_count_if,
    exact_percentiles,
    count_frequencies,
)
from touchline.sources.topics import POSITION_KEY
from touchline.vocabulary import ENGAGEMENTS_ENDPOINT, EVENTS_ENDPOINT

# HTTP status codes that a sender treats as success.
_SUCCESS_CODES = (200, 201, 202)
_PARTITION_KEY = ["topic", "partition_id"]

# A topic has few partitions, so joins on the partition key are salted to avoid skew.
_SALT_BUCKETS = 256


def delivery_report(calls: DataFrame) -> DataFrame:
    """Summarize sender-side calls, errors, latency and delivered events per match.

    A call with no response counts as an error but not as a call, so ``error_percent`` can exceed 100.
    """
    has_response = col("status_code").isNotNull()
    succeeded = has_response & col("status_code").isin(*_SUCCESS_CODES)
    api_calls = count_if(has_response)
    api_errors = count_if(~succeeded)

    def count_delivered(endpoint: str) -> Column:
        sent_count = when(succeeded & (col("endpoint") == endpoint), col("event_count"))
        return coalesce(F.sum(sent_count), lit(0))

    return calls.groupBy("match_id").agg(
        api_calls.alias("api_calls"),
        api_errors.alias("api_errors"),
        try_divide(api_errors * 100.0, api_calls).alias("error_percent"),
        avg(when(has_response, col("latency_ms"))).alias("avg_latency_ms"),
        count_delivered(EVENTS_ENDPOINT).alias("events_delivered"),
        count_delivered(ENGAGEMENTS_ENDPOINT).alias("engagements_delivered"),
    )


def consumer_lag(records: DataFrame, flushes: DataFrame) -> DataFrame:
    """Compute each partition's lag: its latest offset minus its highest successfully flushed offset.

    If a partition was never flushed, its lag is the size of its full offset range.
    """
    offset_bounds = records.groupBy(*_PARTITION_KEY).agg(
        F.min("record_offset").alias("earliest_offset"),
        F.max("record_offset").alias("latest_offset"),
    )
    processed_offset = coalesce("processed_offset", col("earliest_offset") - 1)
    return offset_bounds.join(
        _get_processed_offsets(flushes), _PARTITION_KEY, "left"
    ).select(
        *_PARTITION_KEY,
        "latest_offset",
        "processed_offset",
        greatest(col("latest_offset") - processed_offset, lit(0)).alias("offset_lag"),
    )


def logged_offset_bounds(flushes: DataFrame) -> DataFrame:
    """Return the first offset and the latest known offset for each flush in a consumer's log."""
    offsets = array("first_offset", col("last_offset") + col("offset_lag"))
    return flushes.select(*_PARTITION_KEY, explode(offsets).alias("record_offset"))


def consumer_status(flushes: DataFrame) -> DataFrame:
    """Summarize flushes, record counts and lag per partition, using only the consumer's flush log."""
    totals = flushes.groupBy(*_PARTITION_KEY).agg(
        count_if(col("outcome") == "success").alias("flushes"),
        count_if(col("outcome") == "error").alias("failed_flushes"),
        *(zeroifnull(F.sum(name)).alias(name) for name in ("stored", "quarantined")),
    )
    return totals.join(
        consumer_lag(logged_offset_bounds(flushes), flushes), _PARTITION_KEY
    )


def stream_throughput(progress: DataFrame) -> DataFrame:
    """Compute record counts, duration and throughput per stream from Spark's progress reports.

    ``overhead_ms`` is time spent on input discovery, planning and checkpointing, not processing rows.
    """
    decoded, rejected = (
        F.sum(col("observed")[name]) for name in ("decoded", "rejected")
    )
    duration = F.sum("duration_ms")
    return progress.groupBy("stream").agg(
        count("*").alias("batches"),
        decoded.alias("decoded"),
        rejected.alias("rejected"),
        duration.alias("duration_ms"),
        (duration - F.sum("handling_ms")).alias("overhead_ms"),
        F.max("duration_ms").alias("slowest_batch_ms"),
        try_divide((decoded + rejected) * 1000.0, duration).alias("records_per_second"),
        max_by("offsets_behind", "started_at").alias("offsets_behind"),
    )


def consumer_gaps(records: DataFrame, flushes: DataFrame) -> DataFrame:
    """Summarize the records that the consumer skipped, for each affected partition.

    No successful flush covers these records, but they are below the highest successfully
    flushed offset, so they do not show up as consumer lag.
    """
    stored = find_earliest_flushes(records, flushes.filter(col("outcome") == "success"))
    unstored = records.join(stored, list(POSITION_KEY), "left_anti")
    salted = unstored.withColumn("salt", pmod(F.hash("record_offset"), _SALT_BUCKETS))
    salt_values = explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    return (
        salted.join(
            _get_processed_offsets(flushes).withColumn("salt", salt_values),
            [*_PARTITION_KEY, "salt"],
        )
        .filter("record_offset <= processed_offset")
        .groupBy(*_PARTITION_KEY)
        .agg(
            count("*").alias("skipped_records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.min("arrived_at").alias("oldest_arrival"),
        )
    )


def consumer_throughput(records: DataFrame, flushes: DataFrame) -> DataFrame:
    """Count arrived and stored records per topic and clock minute.

    A record counts as ``arrived`` in its arrival minute, and also as ``never_stored`` if no successful
    flush covers it. Otherwise it counts as ``stored``, with its wait, in the earliest such flush's minute.
    """
    stored = find_earliest_flushes(records, flushes.filter(col("outcome") == "success"))
    wait_ms = millis_between("arrived_at", "flushed_at")
    timestamps = posexplode(array_compact(array("arrived_at", "flushed_at"))).alias(
        "step", "ts"
    )
    is_arrival = col("step") == 0
    stored_wait_ms = when(~is_arrival, col("wait_ms"))
    return (
        records.join(stored, list(POSITION_KEY), "left")
        .select("topic", wait_ms.alias("wait_ms"), timestamps)
        .groupBy("topic", floor_time("ts", MINUTE).alias("clock_minute"))
        .agg(
            count_if(is_arrival).alias("arrived"),
            count_if(isnull("wait_ms")).alias("never_stored"),
            count(stored_wait_ms).alias("stored"),
            count_if(stored_wait_ms < 1000).alias("under_1s"),
            avg(stored_wait_ms).alias("avg_wait_ms"),
            F.max(stored_wait_ms).alias("max_wait_ms"),
        )
    )


def arrival_lateness(decoded: DataFrame) -> DataFrame:
    """Summarize sender-to-broker latency of decoded messages per topic and match.

    Messages without ``sent_at`` are excluded. A sender clock running ahead can make a message ``early``.
    """
    keys = ["topic", "match_id"]
    lateness_ms = col("late_ms")
    timestamped = decoded.filter(col("sent_at").isNotNull())
    frequencies = count_frequencies(
        timestamped, keys, millis_between("sent_at", "arrived_at").alias("late_ms")
    )
    return exact_percentiles(
        frequencies,
        keys,
        "late_ms",
        {"p99_ms": 0.99},
        F.sum(FREQUENCY_COL).alias("record_count"),
        weighted_count_if(lateness_ms < 0).alias("early"),
        weighted_count_if(lateness_ms.between(0, 999)).alias("under_1s"),
        weighted_count_if(lateness_ms.between(1_000, 119_999)).alias("under_2m"),
        weighted_count_if(lateness_ms >= 120_000).alias("later"),
        F.max(lateness_ms).alias("max_ms"),
    ).select(
        *keys,
        "record_count",
        "early",
        "under_1s",
        "under_2m",
        "later",
        "p99_ms",
        "max_ms",
    )


def _get_processed_offsets(flushes: DataFrame) -> DataFrame:
    successful_flushes = flushes.filter(col("outcome") == "success").groupBy(
        *_PARTITION_KEY
    )
    return successful_flushes.agg(F.max("last_offset").alias("processed_offset"))
