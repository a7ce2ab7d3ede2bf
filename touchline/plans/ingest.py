"""Ingestion jobs: the ingest API, topic consumers, and end-to-end pipelines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchline.operators import (
    bitmaps,
    delivery,
    failures,
    matches,
    rollups,
    validation,
)
from touchline.rollup_readers import reconciled_views
from touchline.sources import layouts, topics
from touchline.sources.fanout import repartition_for_parallelism
from touchline.sources.inputs import read_table, stream_table
from touchline.sources.store import Store
from touchline.sources.topics import ExportedTopics
from touchline.streaming import consumers, front_door
from touchline.streaming.jobs import (
    CATCH_UP,
    Flow,
    TriggerConfig,
    run,
    run_one_batch,
    run_concurrently,
)
from touchline.streaming.progress import read_progress
from touchline.streaming.rollups import API_HOURLY

_INGEST_TOPICS = (topics.EVENTS, topics.ENGAGEMENTS)
_DEFAULT_MATCH_PACE = TriggerConfig(flush_size=consumers.MATCH_FLUSH_SIZE)
_DEFAULT_ENGAGEMENT_PACE = TriggerConfig(flush_size=consumers.ENGAGEMENT_FLUSH_SIZE)


def accept_match_events(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Validate match event requests, publish the valid events, and return every response."""
    store = Store(spark, out_dir)
    requests = stream_table(spark, data_dir, "match_requests", pace.batch_size)
    run(
        front_door.accept_match_events(requests, store.topic(topics.EVENTS), store),
        pace=pace,
    )
    return store.table(front_door.MATCH_RESPONSES).read().drop("received_at")


def accept_engagement_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Parse engagement batch requests, publish the valid engagements, and return the receipts."""
    store = Store(spark, out_dir)
    requests = stream_table(spark, data_dir, "engagement_requests", pace.batch_size)
    topic = store.topic(topics.ENGAGEMENTS)
    run(front_door.accept_engagement_batches(requests, topic, store), pace=pace)
    return store.table(front_door.RECEIPTS).read().drop("received_at")


def validate_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response each match event request would get, without publishing (dry run)."""
    return validation.build_match_responses(
        _read_validated_events(spark, data_dir)
    ).drop("received_at")


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt each engagement batch would get, without publishing (dry run)."""
    return validation.ingest_receipts(
        _read_validated_engagements(spark, data_dir)
    ).drop("received_at")


def validate_engagements(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the rejection reason or the normalized values of each submitted engagement.

    Valid and rejected rows are written in one pass to separate directories under
    ``checked_elements``.
    """
    validated = _read_validated_engagements(spark, data_dir)
    is_valid = col("error_message").isNull()
    identity_cols = ("event_id", "match_id", "user_id", "session_id", "engagement_type")
    normalized_cols = ("related_game_event_id", "game_minute", "device_type", "ts")
    elements = validated.filter(is_valid | col("error_field").isNotNull()).select(
        "request_id",
        "element_index",
        "error_field",
        "error_message",
        *(
            when(is_valid, col(name)).alias(name)
            for name in (*identity_cols, *normalized_cols)
        ),
        when(is_valid, "valid").otherwise("rejected").alias("verdict"),
    )
    return (
        Store(spark, out_dir)
        .save_apart("checked_elements", elements, "verdict")
        .drop("verdict")
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by endpoint and check, to identify faulty clients."""
    return validation.rejection_summary(
        _read_validated_events(spark, data_dir),
        _read_validated_engagements(spark, data_dir),
    )


def ingest_match_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Consume the events topic into the match event table, quarantining invalid messages.

    Events that fail to write are retried through the store's retry topic.
    """
    store = Store(spark, out_dir)
    source = ExportedTopics(spark, data_dir, (topics.EVENTS,))
    consumers.RetryingConsumer(
        source, consumers.create_folder_router(store), pace
    ).run()
    return store.table(layouts.MATCH_EVENTS).read()


def consume_with_retries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Consume match events, replaying recorded write failures, and return each record's outcome.

    A record's write fails once for every failed flush that covers it. The record is sent through
    the retry topic until it is stored or its retries are exhausted.
    """

    def inject_failures(attempts: DataFrame) -> DataFrame:
        flushes = read_table(attempts.sparkSession, data_dir, "consumer_flushes")
        return failures.with_recorded_failures(attempts, flushes)

    router = consumers.create_folder_router(Store(spark, out_dir))
    source = ExportedTopics(spark, data_dir, (topics.EVENTS, topics.RETRY))
    consumer = consumers.RetryingConsumer(source, router, pace, inject_failures)
    consumer.run()
    return consumer.outcomes()


def ingest_engagement_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Consume the engagements topic into the engagement table, quarantining invalid messages."""
    store = Store(spark, out_dir)
    source = ExportedTopics(spark, data_dir, (topics.ENGAGEMENTS,))
    run_concurrently(consumers.consume_engagements(source, store, pace))
    return store.table(layouts.ENGAGEMENT_EVENTS).read()


def engagement_topic_to_views(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    match_id: str | None = None,
) -> DataFrame:
    """Consume the engagements topic across a restart, and reconcile rollup views with the table.

    All matches are stored; ``match_id`` filters only the views.
    """
    store = Store(spark, out_dir)
    source = ExportedTopics(spark, data_dir, (topics.ENGAGEMENTS,))
    run_one_batch(
        consumers.consume_engagements(source, store, _ensure_batch_limit(source, pace))
    )
    run_concurrently(consumers.consume_engagements(source, store, pace))
    return reconciled_views(spark, store.root, match_id)


def run_consumers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_pace: TriggerConfig = CATCH_UP,
    engagement_pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Run both consumers across a restart, and account for every record.

    The service flushes one batch per topic, stops as it would for a deployment, then consumes the
    rest. Unless a size is set, the first batch is limited to half the topic's largest partition.
    """
    sources = _create_topic_sources(spark, data_dir)
    triggers = (match_pace, engagement_pace)
    service = consumers.ConsumerService(*sources, Store(spark, out_dir))
    service.run_one_batch(*map(_ensure_batch_limit, sources, triggers))
    service.run(*triggers)
    return service.account()


def consume_with_flush_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_pace: TriggerConfig = _DEFAULT_MATCH_PACE,
    engagement_pace: TriggerConfig = _DEFAULT_ENGAGEMENT_PACE,
) -> DataFrame:
    """Consume both topics in fixed-size flushes, and return each flush's counts and offset lag.

    A flush covers the next 500 match events or 5,000 engagements of one partition. The service is
    restarted after its first batch. A failed write is logged and stops the job; the next run
    retries that flush, so each record belongs to exactly one successful flush.
    """
    sources = _create_topic_sources(spark, data_dir)
    service = consumers.ConsumerService(*sources, Store(spark, out_dir), reroute=False)
    service.run_one_batch(match_pace, engagement_pace)
    service.run(match_pace, engagement_pace)
    succeeded = (col("outcome") == "success") & col("topic").isin(*_INGEST_TOPICS)
    metrics = ("first_offset", "last_offset", "stored", "quarantined", "offset_lag")
    return (
        service.flushes()
        .filter(succeeded)
        .select(*topics.PARTITION_KEY, "flush_no", *metrics)
    )


def consume_next_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_pace: TriggerConfig = _DEFAULT_MATCH_PACE,
    engagement_pace: TriggerConfig = _DEFAULT_ENGAGEMENT_PACE,
) -> DataFrame:
    """Run both consumers for one batch, and return each partition's status from the flush log.

    Use this to smoke-test a new release on a small part of the backlog before processing the rest.
    """
    service = consumers.ConsumerService(
        *_create_topic_sources(spark, data_dir), Store(spark, out_dir)
    )
    service.run_one_batch(match_pace, engagement_pace)
    return delivery.consumer_status(service.flushes())


def consumer_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    match_pace: TriggerConfig = CATCH_UP,
    engagement_pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Consume both topics, and summarize each query's progress: records, time and throughput."""
    service = consumers.ConsumerService(
        *_create_topic_sources(spark, data_dir), Store(spark, out_dir)
    )
    service.run(match_pace, engagement_pace)
    return delivery.stream_throughput(read_progress(service.store))


def load_request_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Load the service's JSON log lines into the request table."""
    store = Store(spark, out_dir)
    lines = stream_table(spark, data_dir, "service_logs", pace.batch_size)
    run(consumers.load_request_log(lines, store), pace=pace)
    return store.table(layouts.API_EVENTS).read().drop("extra")


def logs_to_api_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Load log lines into the request table across a restart, and return its hourly rollup."""
    store = Store(spark, out_dir)
    lines = stream_table(spark, data_dir, "service_logs", pace.batch_size)
    loader = consumers.load_request_log(lines, store)
    run_one_batch(Flow([loader]))
    run(loader, pace=pace)
    return (
        store.table(API_HOURLY)
        .read()
        .drop("total_request_bytes", "total_response_bytes")
    )


def match_requests_to_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Validate, publish and store submitted match events, then compute per-match metrics."""
    store = Store(spark, out_dir)
    topic = store.topic(topics.EVENTS)
    requests = stream_table(spark, data_dir, "match_requests", pace.batch_size)
    router = consumers.create_folder_router(store)
    consumer = consumers.RetryingConsumer(topic, router, replace(pace, batch_size=None))
    consumer.run(front_door.accept_match_events(requests, topic, store))
    events = store.table(layouts.MATCH_EVENTS).read()
    return matches.match_summary(events).join(matches.peak_minute(events), "match_id")


def engagement_requests_to_peaks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Validate, publish, store and roll up submitted engagements, then rank the peak minutes."""
    store = Store(spark, out_dir)
    topic = store.topic(topics.ENGAGEMENTS)
    requests = stream_table(spark, data_dir, "engagement_requests", pace.batch_size)
    run(
        front_door.accept_engagement_batches(requests, topic, store),
        *consumers.consume_engagements(
            topic, store, replace(pace, batch_size=None)
        ).stages,
        pace=pace,
    )
    audiences = store.table(bitmaps.MINUTE_AUDIENCES).read()
    return rollups.peak_engagement(bitmaps.audience_totals(audiences))


def _create_topic_sources(spark: SparkSession, data_dir: str) -> list[ExportedTopics]:
    return [ExportedTopics(spark, data_dir, (name,)) for name in _INGEST_TOPICS]


def _ensure_batch_limit(source: ExportedTopics, pace: TriggerConfig) -> TriggerConfig:
    """Return ``pace`` if it limits a batch, else a config flushing half the largest partition."""
    if pace.batch_size or pace.flush_size:
        return pace
    max_count = (
        source.read()
        .groupBy(*topics.PARTITION_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    return TriggerConfig(flush_size=((max_count or 1) + 1) // 2)


def _read_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = repartition_for_parallelism(
        read_table(spark, data_dir, "match_requests")
    )
    return validation.validate_match_events(validation.parse_match_requests(requests))


def _read_validated_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = repartition_for_parallelism(
        read_table(spark, data_dir, "engagement_requests")
    )
    return validation.validate_engagements(
        validation.parse_engagement_batches(requests)
    )
