"""Ingest topics and log files into tables, quarantining records that cannot be stored."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, struct

from touchline.operators import failures, messages
from touchline.operators.requests import parse_request_log
from touchline.operators.shaping import union_by_name
from touchline.sources import layouts, schemas, topics
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch, Transform
from touchline.sources.topics import Source
from touchline.streaming.flushes import (
    QUARANTINE,
    Flusher,
    decoded_once,
    write_with_quarantine,
)
from touchline.streaming.jobs import (
    CATCH_UP,
    SHUTDOWN,
    Flow,
    Job,
    TriggerConfig,
    run,
    run_one_batch,
    run_concurrently,
)
from touchline.streaming.loading import make_insert_handler
from touchline.streaming.retries import ROUTED, WRITE_ERRORS, FailedEventRouter

logger = logging.getLogger(__name__)

# Flush size (records per partition) and live flush interval for each topic.
MATCH_FLUSH_SIZE = 500
ENGAGEMENT_FLUSH_SIZE = 5000
LIVE_MATCH_PACE = TriggerConfig(flush_interval=timedelta(seconds=1))
LIVE_ENGAGEMENT_PACE = TriggerConfig(flush_interval=timedelta(milliseconds=200))

_UNLIMITED = 2**31 - 1

STORED_ATTEMPTS = Layout(
    "stored_attempts",
    """topic string, partition_id bigint, record_offset bigint, event_id string, attempts int,
    retry_count int, arrived_at timestamp""",
    by_day("arrived_at"),
    order=topics.POSITION_KEY,
)
UNUSABLE_LOG_LINES = Layout(
    "unusable_log_lines", f"{schemas.SERVICE_LOGS}, reason string"
)


def read_record_stream(source: Source, pace: TriggerConfig) -> DataFrame:
    """Stream a source. With only ``flush_size`` set, read all pending input so flushes span files."""
    return source.stream(pace.batch_size or (_UNLIMITED if pace.flush_size else None))


class Consumer:
    """Delivers each record of a stream to a :class:`Flusher` exactly once.

    Without ``flush_size``, each micro-batch is flushed directly. With it, micro-batches are
    buffered in a backlog, and a second stream flushes that many records per partition at a time.
    The size may change between runs; pending rounds are flushed first, at their original size.
    """

    def __init__(
        self,
        name: str,
        records: DataFrame,
        flusher: Flusher,
        store: Store,
        flush_size: int | None,
    ):
        self._flusher = flusher
        self._flush_size = flush_size
        self._backlog = store.backlog(name)
        self._rounds = f"flush_{name}"
        self.jobs = [Job(f"consume_{name}", records, self._admit, store, reports=True)]
        if flush_size or self._has_rounds_left():
            trigger_stream = self._backlog.tickets()
            self.jobs.append(
                Job(
                    self._rounds, trigger_stream, self._flush_round, store, reports=True
                )
            )

    def _has_rounds_left(self) -> bool:
        return not self._flusher.has_flushed(
            Batch(self._rounds, self._backlog.round_count() - 1)
        )

    def _admit(self, records: DataFrame, batch: Batch) -> Mapping[str, int]:
        should_buffer = (
            self._flush_size or self._backlog.holds(batch) or self._has_rounds_left()
        )
        if should_buffer and not self._backlog.has_let_pass(batch):
            self._backlog.put(records, batch, self._flush_size or _UNLIMITED)
            return {}
        self._backlog.let_pass(batch)
        return (
            {}
            if self._flusher.has_flushed(batch)
            else self._flusher.flush(records, batch, {})
        )

    def _flush_round(self, trigger_df: DataFrame, batch: Batch) -> Mapping[str, int]:
        # Round numbers come from the backlog, so they survive a reset of the stream's checkpoint.
        batch = Batch(self._rounds, batch.number)
        counts = {}
        if not self._flusher.has_flushed(batch):
            records = self._backlog.records(trigger_df.sparkSession, batch.number)
            counts = self._flusher.flush(records, batch, self._backlog.ends())
        self._backlog.release(batch.number)
        return counts


def create_folder_router(store: Store) -> FailedEventRouter:
    """Create a router whose retry and dead-letter topics are backed by folders in the store."""
    return FailedEventRouter(store, store.topic(topics.RETRY), store.topic(topics.DEAD))


def consume_match_events(
    records: DataFrame,
    store: Store,
    router: FailedEventRouter | None = None,
    name: str = topics.EVENTS,
    refuse: Transform | None = None,
    flush_size: int | None = None,
) -> Consumer:
    """Store each match event with the partition and offset of its original record.

    With a ``router``, a batch that fails to write is rerouted and the stream continues. Without
    one, the stream fails and replays the batch on restart. ``refuse`` may flag individual attempts
    as ``refused``; those are also rerouted, and the rest are recorded in ``STORED_ATTEMPTS``.
    """
    table = store.table(layouts.MATCH_EVENTS)

    def try_append(events: DataFrame, batch: Batch) -> bool:
        if not router.has_begun(batch):
            try:
                table.append(events, batch)
            except WRITE_ERRORS:
                logger.exception(
                    "%s could not be stored and is routed for a retry", batch
                )
        return table.holds(batch)

    def route_failures(failed_df: DataFrame, batch: Batch) -> Mapping:
        counts = dict(failed_df.groupBy("source").count().collect())
        if counts:
            router.route(failed_df.withColumn("failed_at", current_timestamp()), batch)
        return counts

    def write_or_route(events: DataFrame, batch: Batch) -> Mapping:
        attempts_df = failures.with_next_attempt(
            events.withColumn("source", struct(*topics.PARTITION_KEY))
        )
        if router is None:
            table.append(attempts_df, batch)
            return {}
        if refuse is None:
            return (
                {}
                if try_append(attempts_df, batch)
                else route_failures(attempts_df, batch)
            )
        with cached(refuse(attempts_df)) as flagged_df:
            accepted_df = flagged_df.filter("NOT refused")
            if try_append(accepted_df, batch):
                store.table(STORED_ATTEMPTS).append(accepted_df, batch)
                flagged_df = flagged_df.filter("refused")
            return route_failures(flagged_df, batch)

    flusher = Flusher(messages.decode_match_events, write_or_route, store)
    return Consumer(name, records, flusher, store, flush_size)


class RetryingConsumer:
    """A match event consumer that also subscribes to its own retry topic.

    With ``reroute`` disabled, it still reads the retry topic, but a failed write stops the consumer
    instead of being routed for a retry.
    """

    def __init__(
        self,
        source: Source,
        router: FailedEventRouter,
        pace: TriggerConfig = CATCH_UP,
        refuse: Transform | None = None,
        reroute: bool = True,
    ):
        records = read_record_stream(source, pace)
        if router.retry is not None:
            records = records.unionByName(router.retry.stream())
        failure_router = router if reroute else None
        consumer = consume_match_events(
            records,
            router.store,
            failure_router,
            refuse=refuse,
            flush_size=pace.flush_size,
        )
        self.flow = Flow(consumer.jobs, pace)
        self._router = router
        self._taken_up = router.routed_batches

    def run(self, *upstream: Job) -> None:
        """Run the upstream jobs and this consumer. In catch-up mode, also drain all retries."""
        run(*upstream, *self.flow.stages, pace=self.flow.pace)
        self.finish_retries()

    def finish_retries(self) -> None:
        """Rerun in catch-up mode until a run reroutes no events."""
        while self._taken_up < self._router.routed_batches and not SHUTDOWN.is_set():
            self._taken_up = self._router.routed_batches
            run(*self.flow.stages)

    def outcomes(self) -> DataFrame:
        """Return each record's outcome from the output tables, for runs that use ``refuse``."""
        get_table = self._router.store.table
        dfs_by_outcome = {
            "stored": get_table(STORED_ATTEMPTS).read(),
            "dead": get_table(ROUTED).read().filter(col("destination") == topics.DEAD),
            "quarantined": get_table(QUARANTINE).read(),
        }
        outcomes_df = union_by_name(
            *(
                df.withColumn("outcome", lit(outcome))
                for outcome, df in dfs_by_outcome.items()
            )
        )
        match_outcomes_df = outcomes_df.filter(
            col("topic").isin(topics.EVENTS, topics.RETRY)
        ).fillna({"attempts": 0})
        return match_outcomes_df.select(
            *topics.POSITION_KEY, "event_id", "outcome", "attempts", "retry_count"
        )


def consume_engagements(
    source: Source, store: Store, pace: TriggerConfig = CATCH_UP
) -> Flow:
    """Store engagement events and their rollups. A failed batch is replayed on restart."""
    records = read_record_stream(source, pace)
    insert = make_insert_handler(layouts.ENGAGEMENT_EVENTS, store)
    flusher = Flusher(messages.decode_engagements, insert, store)
    return Flow(
        Consumer(topics.ENGAGEMENTS, records, flusher, store, pace.flush_size).jobs,
        pace,
    )


def load_request_log(lines: DataFrame, store: Store) -> Job:
    """Store logged requests and their hourly rollup; other lines go to ``UNUSABLE_LOG_LINES``."""
    insert = make_insert_handler(layouts.API_EVENTS, store)

    def process_batch(batch_df: DataFrame, batch: Batch) -> Mapping[str, int]:
        with decoded_once(batch_df, parse_request_log) as (decoded_df, observation):
            has_rows = decoded_df.count() > 0
            write_with_quarantine(
                decoded_df, batch, insert, store.table(UNUSABLE_LOG_LINES)
            )
        return observation.get if has_rows else {}

    return Job("load_request_log", lines, process_batch, store, reports=True)


class ConsumerService:
    """Runs the match event and engagement consumers concurrently, with separate checkpoints.

    Match events that fail to write go to the ``router``, which defaults to folder-backed topics.
    With ``reroute`` disabled, a failed write stops the service and is replayed on restart.
    """

    def __init__(
        self,
        events: Source,
        engagements: Source,
        store: Store,
        router: FailedEventRouter | None = None,
        reroute: bool = True,
    ):
        self.store = store
        self._events = events
        self._engagements = engagements
        self._router = router or create_folder_router(store)
        self._reroute = reroute

    def run(
        self,
        match_trigger: TriggerConfig = CATCH_UP,
        engagement_trigger: TriggerConfig = CATCH_UP,
    ) -> None:
        """Start or resume both consumers and wait for them. If one fails, the other is stopped."""
        match_consumer, engagement_flow = self._consumers(
            match_trigger, engagement_trigger
        )
        run_concurrently(match_consumer.flow, engagement_flow)
        match_consumer.finish_retries()

    def run_one_batch(
        self,
        match_trigger: TriggerConfig = CATCH_UP,
        engagement_trigger: TriggerConfig = CATCH_UP,
    ) -> None:
        """Flush one batch of the configured size from each consumer, then stop."""
        match_consumer, engagement_flow = self._consumers(
            match_trigger, engagement_trigger
        )
        run_one_batch(match_consumer.flow, engagement_flow)

    def serve(self) -> None:
        """Run both consumers with their live triggers until one fails or ``SHUTDOWN`` is set."""
        self.run(LIVE_MATCH_PACE, LIVE_ENGAGEMENT_PACE)

    def flushes(self) -> DataFrame:
        """Return the consumers' flush log, including failed flushes."""
        return self.store.table(layouts.FLUSH_LOG).read()

    def account(self) -> DataFrame:
        """Compute stored and quarantined counts and the next offset for each written topic partition."""
        tables = {
            topics.EVENTS: self.store.table(layouts.MATCH_EVENTS),
            topics.ENGAGEMENTS: self.store.table(layouts.ENGAGEMENT_EVENTS),
        }
        stored_dfs = [
            table.read().withColumn("topic", lit(name))
            for name, table in tables.items()
        ]
        quarantined_df = (
            self.store.table(QUARANTINE).read().filter(col("topic").isin(*tables))
        )
        return (
            union_by_name(quarantined_df, *stored_dfs)
            .groupBy("topic", "partition_id")
            .agg(
                count_if(col("reason").isNull()).alias("stored"),
                count("reason").alias("quarantined"),
                (F.max("record_offset") + 1).alias("next_offset"),
            )
        )

    def _consumers(
        self, match_trigger: TriggerConfig, engagement_trigger: TriggerConfig
    ) -> tuple[RetryingConsumer, Flow]:
        return (
            RetryingConsumer(
                self._events, self._router, match_trigger, reroute=self._reroute
            ),
            consume_engagements(self._engagements, self.store, engagement_trigger),
        )
