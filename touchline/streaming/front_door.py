"""Validate POST request bodies, publish valid records, and store a response for each request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators import messages, validation
from touchline.sources import schemas
from touchline.sources.fanout import (
    cached,
    run_concurrently,
    repartition_for_parallelism,
)
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.sources.topics import Topic
from touchline.streaming.jobs import Job

_REQUEST_SCHEMA = "request_id bigint, received_at timestamp"
_ERROR_SCHEMA = "error_field string, error_message string"

MATCH_RESPONSES = Layout(
    "match_answers",
    f"{_REQUEST_SCHEMA}, http_status int, {_ERROR_SCHEMA}, event_id string, match_id string, "
    "event_type string, team_id int, ts timestamp",
    by_day("received_at"),
    order=("request_id",),
)

RECEIPTS = Layout(
    "engagement_receipts",
    f"{_REQUEST_SCHEMA}, http_status int, message string, accepted bigint, rejected bigint",
    by_day("received_at"),
    order=("request_id",),
)

REJECTED_ENGAGEMENTS = Layout(
    "rejected_engagements",
    f"{_REQUEST_SCHEMA}, element_index int, {_ERROR_SCHEMA}, {schemas.ENGAGEMENT_EVENTS}",
    by_day("received_at"),
    order=("request_id", "element_index"),
)


def accept_match_events(requests: DataFrame, topic: Topic, store: Store) -> Job:
    """Publish valid match events and write each request's response to ``MATCH_RESPONSES``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed_df = validation.parse_match_requests(
            repartition_for_parallelism(batch_df)
        )
        with cached(validation.validate_match_events(parsed_df)) as validated_df:
            records = messages.encode_match_events(
                validation.filter_valid(validated_df)
            )
            run_concurrently(
                store.spark,
                lambda: topic.publish(records, batch),
                lambda: store.table(MATCH_RESPONSES).append(
                    validation.build_match_responses(validated_df), batch
                ),
            )

    return Job("accept_match_events", requests, process_batch, store)


def accept_engagement_batches(requests: DataFrame, topic: Topic, store: Store) -> Job:
    """Publish valid engagement events and write ``RECEIPTS`` and ``REJECTED_ENGAGEMENTS``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed_df = validation.parse_engagement_batches(
            repartition_for_parallelism(batch_df)
        )
        with cached(validation.validate_engagements(parsed_df)) as validated_df:
            records = messages.encode_engagements(validation.filter_valid(validated_df))
            rejected_df = validation.rejected(validated_df)
            run_concurrently(
                store.spark,
                lambda: topic.publish(records, batch),
                lambda: store.table(RECEIPTS).append(
                    validation.ingest_receipts(validated_df), batch
                ),
                lambda: store.table(REJECTED_ENGAGEMENTS).append(rejected_df, batch),
            )

    return Job("accept_engagement_batches", requests, process_batch, store)
