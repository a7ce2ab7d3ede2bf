"""Flush batches of raw records: decode once, write or quarantine each row, and log the result."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.functions.times import MILLISECOND
from touchline.operators import messages
from touchline.sources.backlog import Offsets
from touchline.sources.fanout import (
    cached,
    run_concurrently,
    repartition_for_parallelism,
)
from touchline.sources.layouts import FLUSH_LOG, Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch, Table, Transform
from touchline.sources.topics import PARTITION_KEY, POSITION_KEY, RECORD_SCHEMA
from touchline.streaming.retries import WRITE_ERRORS

logger = logging.getLogger(__name__)

QUARANTINE = Layout(
    "quarantine",
    f"{RECORD_SCHEMA}, reason string",
    by_day("arrived_at"),
    order=POSITION_KEY,
)

# Writes decoded rows. If it routes any for a retry instead, it returns their count per partition.
Writer = Callable[[DataFrame, Batch], Mapping[tuple[str, int], int] | None]


@contextmanager
def decoded_once(
    rows: DataFrame, decode: Transform
) -> Iterator[tuple[DataFrame, Observation]]:
    """Yield the decoded rows and their observed counts. The first action caches and counts them."""
    # Keep the raw payload only for rejected rows; it would otherwise take up half of the cache.
    raw_columns = [name for name in ("key", "value", "line") if name in rows.columns]
    masked_columns = {
        name: when(col("reason").isNotNull(), col(name)) for name in raw_columns
    }
    observation = Observation()
    decoded_df = (
        decode(repartition_for_parallelism(rows))
        .withColumns(masked_columns)
        .observe(observation, *_decode_status_counts())
    )
    with cached(decoded_df, at_once=False):
        yield decoded_df, observation


def write_with_quarantine(
    decoded_df: DataFrame, batch: Batch, write: Writer, quarantine: Table
) -> Mapping:
    """Quarantine rows that have a ``reason``, write the rest, and return the rerouted counts."""
    _, rerouted_counts = run_concurrently(
        quarantine.spark,
        partial(quarantine.append, messages.get_undecodable_records(decoded_df), batch),
        partial(write, messages.filter_valid_records(decoded_df), batch),
    )
    return rerouted_counts or {}


class Flusher:
    """Flushes batches of topic records and logs per-partition statistics in ``FLUSH_LOG``.

    The log is written last, once per batch. A flush that raises is logged as an 'error', and the
    next attempt reuses its flush number. Only one row per partition is collected to the driver.
    """

    def __init__(self, decode: Transform, write: Writer, store: Store):
        self._decode = decode
        self._write = write
        self._quarantine = store.table(QUARANTINE)
        self._log = store.table(FLUSH_LOG)
        self._numbers: Offsets = {}
        self._expected: Batch | None = None

    def has_flushed(self, batch: Batch) -> bool:
        """Return whether the batch has been fully flushed."""
        return self._log.holds(batch)

    def flush(
        self, records: DataFrame, batch: Batch, end_offsets: Offsets
    ) -> Mapping[str, int]:
        """Flush records and return decode counts. Lag is measured against ``end_offsets``."""
        started_at = datetime.now(UTC)
        with decoded_once(records, self._decode) as (decoded_df, observation):
            partition_stats = (
                decoded_df.groupBy(*PARTITION_KEY)
                .agg(
                    F.min("record_offset").alias("first_offset"),
                    F.max("record_offset").alias("last_offset"),
                    *_decode_status_counts(),
                )
                .collect()
            )
            self._recall_numbers(batch)
            try:
                rerouted_counts = write_with_quarantine(
                    decoded_df, batch, self._write, self._quarantine
                )
            except WRITE_ERRORS:
                self._note_failure(
                    [
                        self._entry(stats, end_offsets, started_at)
                        for stats in partition_stats
                    ]
                )
                raise
        if not partition_stats:
            return {}
        entries = [
            self._entry(
                stats, end_offsets, started_at, rerouted_counts.get(stats[:2], 0)
            )
            for stats in partition_stats
        ]
        self._append(entries, batch)
        self._numbers |= {
            (e["topic"], e["partition_id"]): e["flush_no"] for e in entries
        }
        self._expected = batch._replace(number=batch.number + 1)
        return observation.get

    def _recall_numbers(self, batch: Batch) -> None:
        """Reload each partition's last flush number, unless this instance wrote the previous batch.

        Flushes that raised committed no records, so they are excluded by their null ``quarantined``.
        """
        if batch != self._expected and self._log.exists():
            completed_flushes = (
                self._log.read()
                .where("quarantined IS NOT NULL")
                .groupBy(*PARTITION_KEY)
            )
            self._numbers = {
                row[:2]: row[2] for row in completed_flushes.max("flush_no").collect()
            }

    def _entry(
        self,
        stats: Row,
        end_offsets: Offsets,
        started_at: datetime,
        rerouted_count: int = 0,
    ) -> dict:
        partition, now = stats[:2], datetime.now(UTC)
        flush_no = self._numbers.get(partition, 0) + 1
        digest = hashlib.sha256(
            repr((partition, flush_no, started_at)).encode()
        ).digest()
        return stats.asDict() | {
            "flush_id": int.from_bytes(digest[:8]) >> 1,
            "flushed_at": now,
            "outcome": "error" if rerouted_count else "success",
            "duration_ms": (now - started_at) // MILLISECOND,
            "flush_no": flush_no,
            "stored": stats.decoded - rerouted_count,
            "quarantined": stats.rejected,
            "offset_lag": max(
                end_offsets.get(partition, stats.last_offset) - stats.last_offset, 0
            ),
        }

    def _note_failure(self, entries: list[dict]) -> None:
        error_fields = {"outcome": "error", "stored": None, "quarantined": None}
        try:
            self._append([entry | error_fields for entry in entries], None)
        except WRITE_ERRORS:
            logger.exception("the flush log cannot be written either")

    def _append(self, entries: list[dict], batch: Batch | None) -> None:
        rows = pa.Table.from_pylist(entries, to_arrow_schema(self._log.schema))
        self._log.append(self._log.spark.createDataFrame(rows).coalesce(1), batch)


def _decode_status_counts() -> list:
    return [
        count_if(isnull("reason")).alias("decoded"),
        count("reason").alias("rejected"),
    ]
