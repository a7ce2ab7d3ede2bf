"""Log Spark's progress reports for consumer micro-batches, including row counts and durations."""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from touchline.sources.folders import Folder
from touchline.sources.store import Store

_FOLDER = "stream_progress"
_SCHEMA = """
    stream string, stream_id string, batch_no bigint, started_at timestamp, duration_ms bigint,
    handling_ms bigint, offsets_behind bigint, observed map<string, bigint>"""

# Buffered reports are flushed to a single file at this interval, and when the query terminates.
_FLUSH_INTERVAL_SECONDS = 30

# How long to wait for Spark to deliver the final reports of a terminated query.
_DELIVERY_TIMEOUT_SECONDS = 10

_CLOSE_MARKER = "closing a progress log"


class ProgressListener(StreamingQueryListener):
    """Records progress for a single run of one query, which must be named ``query_name``.

    Spark reports a batch only after checkpointing it, so a crash can lose the last reports. Use the
    flush log for exact counts.
    """

    def __init__(self, store: Store, stream: str):
        self.query_name = f"{stream}_{uuid.uuid4().hex}"
        self._stream = stream
        self._streams = store.spark.streams
        self._folder = Folder(store.spark, f"{store.root}/{_FOLDER}")
        self._observed: dict[int, Mapping[str, int]] = {}
        self._lines: list[str] = []
        self._written_at = time.monotonic()
        self._run_id: uuid.UUID | None = None
        self._ended = threading.Event()
        self._streams.addListener(self)

    def observe(self, batch_id: int, counts: Mapping[str, int]) -> None:
        """Attach the counts observed by a batch's handler to its progress report."""
        self._observed[batch_id] = counts

    def close(self) -> None:
        """Unregister in the background once the final reports are written. Only readers block."""
        threading.Thread(target=self._leave, name=_CLOSE_MARKER, daemon=False).start()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        # Only Kafka sources report offset lag.
        offset_lags = [
            source.metrics.get("maxOffsetsBehindLatest") for source in progress.sources
        ]
        self._lines.append(
            json.dumps(
                {
                    "stream": self._stream,
                    "stream_id": str(progress.id),
                    "batch_no": progress.batchId,
                    "started_at": progress.timestamp,
                    "duration_ms": progress.batchDuration,
                    "handling_ms": progress.durationMs["addBatch"],
                    "offsets_behind": max(
                        map(int, filter(None, offset_lags)), default=None
                    ),
                    "observed": self._observed.pop(progress.batchId, {}),
                }
            )
        )
        self._write(_FLUSH_INTERVAL_SECONDS)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self._write(_FLUSH_INTERVAL_SECONDS)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            try:
                self._write(0)
            finally:
                self._ended.set()

    def _leave(self) -> None:
        if self._run_id is not None:
            self._ended.wait(_DELIVERY_TIMEOUT_SECONDS)
        self._streams.removeListener(self)

    def _write(self, min_interval_seconds: float) -> None:
        if self._lines and time.monotonic() - self._written_at >= min_interval_seconds:
            self._folder.publish_text(
                f"{uuid.uuid4().hex}.json", "\n".join(self._lines)
            )
            self._lines, self._written_at = [], time.monotonic()


def read_progress(store: Store) -> DataFrame:
    """Return the earliest report per stream and batch, since replays skip most of the work."""
    for thread in threading.enumerate():
        if thread.name == _CLOSE_MARKER and thread.is_alive():
            thread.join()
    folder = Folder(store.spark, f"{store.root}/{_FOLDER}")
    folder.create()
    reports = store.spark.read.schema(_SCHEMA).json(folder.path)
    earliest_report = min_by(struct(*reports.columns), "started_at").alias("first")
    return (
        reports.groupBy("stream_id", "batch_no").agg(earliest_report).select("first.*")
    )
