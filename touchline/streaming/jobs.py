"""Start, await and gracefully stop ``foreachBatch`` streaming queries."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.times import MILLISECOND
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming.progress import ProgressListener

logger = logging.getLogger(__name__)

Handler = Callable[[DataFrame, Batch], object]

# Set this, for example from a signal handler, to gracefully stop all awaited jobs.
SHUTDOWN = threading.Event()

_POLL_SECONDS = 0.05

# The first batch triggers immediately; this interval is long enough to stop before a second one.
_SINGLE_BATCH_INTERVAL = timedelta(days=1)

# By default, starting a query again silently stops the active run, whose job returns incomplete.
_EXCLUSIVE_RUN_CONF = {"spark.sql.streaming.stopActiveRunOnRestart": "false"}

# Serializes query starts, which temporarily modify the session config.
_START_LOCK = threading.Lock()

# Handlers rely on adaptive query execution to size their tasks and files. Spark disables it for
# stateful streams, but the stateful part of the batch is already planned when a handler runs.
_MICRO_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limits for a stream.

    ``batch_size`` limits a micro-batch, in files or, for Kafka, in records. With a
    ``flush_interval`` the stream runs until stopped; without one it runs in catch-up mode and ends
    after processing the available input. Topic consumers also honor ``flush_size``: the maximum
    number of records per partition in one flush, regardless of file boundaries.
    """

    batch_size: int | None = None
    flush_interval: timedelta | None = None
    flush_size: int | None = None

    def __post_init__(self) -> None:
        if any(
            size is not None and size < 1 for size in (self.batch_size, self.flush_size)
        ):
            raise ValueError("a batch or a flush must take something")


CATCH_UP = TriggerConfig()


class Job:
    """A named streaming query that checkpoints to a store after each micro-batch.

    A batch that fails or was not checkpointed is replayed on restart. Handlers pass the
    :class:`Batch` to tables and topics, which skip batches they have already committed.
    ``defaults`` are Spark settings for this query only; session settings take precedence. With
    ``reports`` enabled, a :class:`ProgressListener` logs progress and the handler's returned counts.
    """

    def __init__(
        self,
        name: str,
        rows: DataFrame,
        handler: Handler,
        store: Store,
        defaults: Mapping[str, str] | None = None,
        reports: bool = False,
    ):
        self.name = name
        self._defaults = {**_EXCLUSIVE_RUN_CONF, **(defaults or {})}
        self._rows = rows
        self._handle = handler
        self._store = store
        self._in_hand = threading.Lock()
        self._stopping = threading.Event()
        self._query: StreamingQuery | None = None
        self._reports = reports
        self._log: ProgressListener | None = None

    def start(self, flush_interval: timedelta | None = None) -> Job:
        """Start or resume the query; see :class:`TriggerConfig` for ``flush_interval``."""
        self._stopping.clear()
        writer = self._rows.writeStream.foreachBatch(self._on_batch)
        if flush_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{flush_interval // MILLISECOND} milliseconds"
            )
        if self._reports:
            self._log = ProgressListener(self._store, self.name)
            writer = writer.queryName(self._log.query_name)
        spark = self._rows.sparkSession
        try:
            # The query clones the session on start, so it retains these temporary settings.
            with _START_LOCK, _temporary_conf(
                spark, _filter_unset_conf(spark, self._defaults)
            ):
                self._query = writer.start(
                    checkpointLocation=self._store.progress_path(self.name)
                )
        except Exception:
            self._close_log()
            raise
        return self

    def has_ended(self, timeout_seconds: float = _POLL_SECONDS) -> bool:
        """Return whether the query terminates within the timeout. Raise its error if it failed."""
        if terminated := bool(self._query.awaitTermination(timeout_seconds)):
            self._close_log()
        return terminated

    def await_first_batch(self) -> None:
        """Block until this run has processed a batch or found no data to process."""
        while not (self.has_ended() or self._query.recentProgress):
            if self._query.status["message"].startswith("Waiting"):
                return

    def stop(self) -> None:
        """Finish the in-flight batch, then stop the query without processing another."""
        self._stopping.set()
        with self._in_hand:
            query = self._query
        if query is not None:
            query.stop()
        self._close_log()

    def _close_log(self) -> None:
        listener, self._log = self._log, None
        if listener is not None:
            listener.close()

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        with self._in_hand:
            if not self._stopping.is_set():
                # The query ID and the batch IDs both last for the lifetime of the checkpoint.
                query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
                with _temporary_conf(spark, _MICRO_BATCH_CONF):
                    counts = self._handle(
                        rows, Batch(f"{self.name}-{query_id}", batch_id)
                    )
                if self._log is not None:
                    self._log.observe(batch_id, counts)
                logger.info("%s handled batch %d", self.name, batch_id)
                return
        # Returning would commit this batch. Sleep in the JVM, where stop() can interrupt the thread.
        spark.sparkContext._jvm.Thread.sleep(60_000)
        raise InterruptedError(f"{self.name} was stopped before batch {batch_id}")


class Flow(NamedTuple):
    """A pipeline of jobs, each feeding the next, with a shared trigger configuration."""

    stages: Sequence[Job]
    pace: TriggerConfig = CATCH_UP


def run(*jobs: Job, pace: TriggerConfig = CATCH_UP) -> None:
    """Run jobs as one flow: sequentially in catch-up mode, otherwise concurrently until stopped."""
    run_concurrently(Flow(jobs, pace))


def run_concurrently(*flows: Flow) -> None:
    """Run flows concurrently until all terminate. Stop them all on a failure or ``SHUTDOWN``."""
    downstream_by_job: dict[Job, Sequence[Job]] = {}
    try:
        for stages, trigger in flows:
            if trigger.flush_interval is None:
                downstream_by_job[stages[0].start()] = stages[1:]
            else:
                for job in stages:
                    downstream_by_job[job.start(trigger.flush_interval)] = ()
        while downstream_by_job and not SHUTDOWN.is_set():
            timeout_seconds = _POLL_SECONDS / len(downstream_by_job)
            for job in [
                job for job in downstream_by_job if job.has_ended(timeout_seconds)
            ]:
                if downstream := downstream_by_job.pop(job):
                    downstream_by_job[downstream[0].start()] = downstream[1:]
    finally:
        for job in downstream_by_job:
            job.stop()


def run_one_batch(*flows: Flow) -> None:
    """Process one batch in each stage of the flows, then stop it gracefully, as in a deployment."""
    for stage in zip_longest(*(flow.stages for flow in flows)):
        jobs = [job for job in stage if job is not None]
        try:
            for job in [job.start(_SINGLE_BATCH_INTERVAL) for job in jobs]:
                job.await_first_batch()
        finally:
            for job in jobs:
                job.stop()


def _filter_unset_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


@contextmanager
def _temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values and restore the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
