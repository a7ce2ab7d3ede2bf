"""Jobs that publish to topics, monitor consumers and handle failed messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, json_tuple, length, lit

from touchline.functions.headers import get_header_value
from touchline.operators import delivery, failures, messages
from touchline.operators.shaping import union_by_name
from touchline.sources import layouts
from touchline.sources.fanout import (
    cached,
    run_concurrently,
    repartition_for_parallelism,
)
from touchline.sources.inputs import is_exported, read_table, stream_table
from touchline.sources.store import Store
from touchline.sources.tables import Batch, Transform
from touchline.sources.topics import (
    DEAD,
    ENGAGEMENTS,
    EVENTS,
    POSITION_KEY,
    RETRY,
    records_from_export,
)
from touchline.streaming import feeds, retries
from touchline.streaming.flushes import QUARANTINE
from touchline.streaming.jobs import CATCH_UP, Job, TriggerConfig, run


def publish_match_events(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Publish each exported match event once to backfill a consumer; return the topic's records."""
    events = stream_table(spark, data_dir, "match_events", pace.batch_size)
    records = _publish_and_read(
        events, messages.encode_match_events, Store(spark, out_dir), EVENTS, pace
    )
    return _format_records(records, ["event_type", "event_id"], has_metadata="metadata")


def publish_engagements(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Publish each exported engagement once to backfill a consumer; return the topic's records."""
    engagements = stream_table(spark, data_dir, "engagement_events", pace.batch_size)
    store = Store(spark, out_dir)
    headers = ["engagement_type", "event_id", "user_id"]
    records = _publish_and_read(
        engagements, messages.encode_engagements, store, ENGAGEMENTS, pace
    )
    return _format_records(
        records, headers, has_link="relatedGameEventId", has_metadata="metadata"
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine undecodable messages with their topic, partition, offset and failure reason.

    Per-topic counts are written to ``quarantine_counts``.
    """
    store = Store(spark, out_dir)
    _quarantine(store, _decode_both_topics(spark, data_dir))
    quarantined = (
        store.table(QUARANTINE).read().filter(col("topic").isin(EVENTS, ENGAGEMENTS))
    )
    store.report(
        "quarantine_counts",
        quarantined.groupBy("topic").agg(count("*").alias("messages")),
    )
    size = length("value").cast("bigint").alias("value_bytes")
    return quarantined.select(*POSITION_KEY, "reason", "arrived_at", size)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long events take to reach the broker, per topic and match."""
    return delivery.arrival_lateness(
        messages.filter_valid_records(_decode_both_topics(spark, data_dir))
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute consumer lag behind the latest offset of each topic partition.

    The flush log is read from ``store_dir`` if given, otherwise from ``data_dir``. For a store
    without a topic export, lag is measured against the latest offsets its consumers have seen.
    """
    flushes = read_table(spark, store_dir or data_dir, "consumer_flushes")
    if "offset_lag" in flushes.columns and not is_exported(
        spark, data_dir, "topic_records"
    ):
        return delivery.consumer_lag(delivery.logged_offset_bounds(flushes), flushes)
    return delivery.consumer_lag(_read_topic_records(spark, data_dir), flushes)


def consumer_gaps(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Find records the consumer skipped without storing, which consumer lag does not reveal."""
    flushes = read_table(spark, store_dir or data_dir, "consumer_flushes")
    return delivery.consumer_gaps(_read_topic_records(spark, data_dir), flushes)


def consumer_throughput(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return records received, records stored and wait time per topic and minute."""
    flushes = read_table(spark, store_dir or data_dir, "consumer_flushes")
    return delivery.consumer_throughput(_read_topic_records(spark, data_dir), flushes)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sender-side upload metrics for each match."""
    return delivery.delivery_report(read_table(spark, data_dir, "sender_calls"))


def route_retries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Route failed match event writes to the retry topic, or dead-letter them after max retries."""
    return _route_failures(spark, data_dir, out_dir, pace).drop(
        "failed_at", "envelope", "attempts"
    )


def dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Route failed match events and return the envelopes of those that exhausted their retries."""
    routed = _route_failures(spark, data_dir, out_dir, pace)
    return routed.filter(col("retry_count") > failures.MAX_RETRIES).select(
        *POSITION_KEY,
        "event_id",
        "match_id",
        "event_type",
        "failed_at",
        lit(failures.DEAD_LETTER_REASON).alias("reason"),
        "envelope",
    )


def replay_failed_events(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge events from the retry and dead-letter topics into the match event table.

    New files in ``data_dir`` are ingested first. Only IDs missing from the table are inserted.
    """
    store = Store(spark, out_dir)
    table = store.table(layouts.MATCH_EVENTS)
    with cached(
        failures.decode_failed_events(_read_topic_records(spark, data_dir))
    ) as decoded:
        run_concurrently(
            spark,
            partial(
                feeds.load,
                store,
                data_dir,
                feeds.create_copy_feed("match_events", table.layout),
            ),
            partial(_quarantine, store, decoded),
        )
        recovered = failures.find_recoverable_events(
            messages.filter_valid_records(decoded), table.read()
        )
        recovered = store.save("replayed_events", recovered)
    table.append(recovered.filter(col("outcome") == "inserted"))
    return recovered.drop("player_id", "metadata")


def _publish_and_read(
    rows: DataFrame, encode: Transform, store: Store, name: str, pace: TriggerConfig
) -> DataFrame:
    topic = store.topic(name)

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        topic.publish(encode(repartition_for_parallelism(batch_df)), batch)

    run(Job(f"publish_{name}", rows, publish_batch, store), pace=pace)
    return topic.read()


def _read_topic_records(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return records_from_export(read_table(spark, data_dir, "topic_records"), *names)


def _decode_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        messages.decode_match_events(
            repartition_for_parallelism(_read_topic_records(spark, data_dir, EVENTS))
        ),
        messages.decode_engagements(
            repartition_for_parallelism(
                _read_topic_records(spark, data_dir, ENGAGEMENTS)
            )
        ),
    )


def _quarantine(store: Store, decoded: DataFrame) -> None:
    table = store.table(QUARANTINE)
    table.append(
        messages.get_undecodable_records(decoded).join(
            table.read(), list(POSITION_KEY), "left_anti"
        )
    )


def _route_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None, pace: TriggerConfig
) -> DataFrame:
    store = Store(spark, out_dir)
    router = retries.FailedEventRouter(store, store.topic(RETRY), store.topic(DEAD))
    flushes = stream_table(spark, data_dir, "consumer_flushes", pace.batch_size)
    read_records = partial(_read_topic_records, spark, data_dir, EVENTS, RETRY)
    read_all_flushes = partial(read_table, spark, data_dir, "consumer_flushes")
    run(
        retries.route_failed_flushes(flushes, read_records, read_all_flushes, router),
        pace=pace,
    )
    return store.table(retries.ROUTED).read()


def _format_records(records: DataFrame, headers: list[str], **flags: str) -> DataFrame:
    """Format records as strings, with flags for whether the given JSON fields are non-null."""
    field_names = ["timestamp", *flags.values()]
    payload = col("value").cast("string")

    def extract_header(name: str) -> Column:
        return (
            get_header_value(col("headers"), name)
            .cast("string")
            .alias(f"header_{name}")
        )

    return records.select(
        "*", json_tuple(payload, *field_names).alias(*field_names)
    ).select(
        col("key").cast("string").alias("record_key"),
        *map(extract_header, headers),
        col("timestamp").alias("wire_timestamp"),
        *(col(name).isNotNull().alias(flag) for flag, name in flags.items()),
        payload.alias("record_value"),
    )
