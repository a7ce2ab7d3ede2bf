"""Route match events that failed to write to the retry or dead-letter topic."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from touchline.operators import failures, messages
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.sources.topics import DEAD, POSITION_KEY, Topic
from touchline.streaming.jobs import Job

logger = logging.getLogger(__name__)

# Exceptions raised when a sink is unavailable.
WRITE_ERRORS = (Py4JJavaError, PySparkException, OSError)

ROUTED = Layout(
    "routed_events",
    """topic string, partition_id bigint, record_offset bigint, event_id string, match_id string,
    event_type string, original_timestamp timestamp, retry_count int, destination string,
    failed_at timestamp, envelope string, attempts int""",
    by_day("failed_at"),
    order=POSITION_KEY,
    optional=("attempts",),
)


@dataclass
class FailedEventRouter:
    """Publishes each failed event to exactly one topic and records the destination in ``ROUTED``.

    Events go to ``dead`` when their retries are exhausted, or ``retry`` is unset or unavailable.
    """

    store: Store
    retry: Topic | None
    dead: Topic
    max_retries: int = failures.MAX_RETRIES
    routed_batches: int = field(default=0, init=False)

    def route(self, failed_events: DataFrame, batch: Batch) -> None:
        """Route decoded records, which must have a ``failed_at`` column."""
        self.routed_batches += 1
        with cached(failures.route_retries(failed_events, self.max_retries)) as routed:
            is_dead_letter = col("destination") == DEAD
            self.dead.publish(
                failures.build_dead_letter_records(routed.filter(is_dead_letter)), batch
            )
            retriable = routed.filter(~is_dead_letter)
            if self.dead.holds(_to_diverted_batch(batch)) or not self._publish_retries(
                retriable, batch
            ):
                self.dead.publish(
                    failures.build_dead_letter_records(retriable),
                    _to_diverted_batch(batch),
                )
                routed = routed.withColumn("destination", lit(DEAD))
            envelope = when(is_dead_letter, failures.dead_letter_envelope(routed))
            audit_records = routed.withColumns(
                {"original_timestamp": col("ts"), "envelope": envelope}
            )
            self.store.table(ROUTED).append(audit_records, batch)

    def has_begun(self, batch: Batch) -> bool:
        """Return whether a previous attempt published any part of the batch."""
        return self.dead.holds(batch)

    def _publish_retries(self, retriable: DataFrame, batch: Batch) -> bool:
        if self.retry is None:
            return False
        try:
            self.retry.publish(failures.build_retry_records(retriable), batch)
        except WRITE_ERRORS:
            logger.exception(
                "the retry topic is down; %s goes to the dead letters", batch
            )
            return False
        return True


def route_failed_flushes(
    flushes: DataFrame,
    read_records: Callable[[], DataFrame],
    read_flushes: Callable[[], DataFrame],
    router: FailedEventRouter,
) -> Job:
    """Consume a stream of flushes and route the match events covered by failed flushes.

    Each batch re-reads the records in its failed partitions and offset range, along with all
    overlapping flushes: a record's failure time comes from its earliest flush, whichever batch
    that flush arrives in. Each record is routed only once.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        failed_flushes = batch_df.filter(col("outcome") == "error")
        range_aggs = (
            collect_set("partition_id"),
            F.min("first_offset"),
            F.max("last_offset"),
        )
        partitions, min_offset, max_offset = failed_flushes.agg(*range_aggs).first()
        if not partitions:
            return
        in_partitions = col("partition_id").isin(partitions)
        in_range = in_partitions & col("record_offset").between(min_offset, max_offset)
        records = read_records().filter(in_range)
        already_routed = router.store.table(ROUTED).read().filter(in_range)
        overlaps_range = (col("last_offset") >= min_offset) & (
            col("first_offset") <= max_offset
        )
        overlapping_flushes = read_flushes().filter(in_partitions & overlaps_range)
        unrouted_offsets = failures.find_failed_offsets(
            records, overlapping_flushes
        ).join(already_routed, list(POSITION_KEY), "left_anti")
        # Caching lets Spark see how small this side is and avoid shuffling every message.
        with cached(unrouted_offsets):
            if not unrouted_offsets.isEmpty():
                decoded = messages.decode_match_events(
                    records.join(unrouted_offsets, list(POSITION_KEY))
                )
                router.route(messages.filter_valid_records(decoded), batch)

    return Job("route_failed_flushes", flushes, process_batch, router.store)


def _to_diverted_batch(batch: Batch) -> Batch:
    return batch._replace(stream=f"{batch.stream}-diverted")
