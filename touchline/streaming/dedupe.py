"""Streaming deduplication of engagement events."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.sources.fanout import cached
from touchline.sources.layouts import ENGAGEMENT_EVENTS
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming.jobs import Job
from touchline.streaming.loading import make_insert_handler

# Keep seen IDs on disk rather than on the executor heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def dedupe_engagements(
    engagements: DataFrame, store: Store, horizon: timedelta | None = None
) -> Job:
    """Append the first row for each event ID, with all its columns, to the engagement table.

    Spark's state store tracks seen IDs, so a batch costs one lookup per row rather than a table
    scan. By default IDs never expire. ``horizon`` bounds the state with a watermark, at a cost:
    rows later than the horizon are dropped, and duplicates further apart may be stored again.
    """
    pre_deduped_df = _deduplicate_map_side(engagements)
    if horizon is None:
        deduped_df = pre_deduped_df.dropDuplicates(["event_id"])
    else:
        watermarked_df = pre_deduped_df.withWatermark(
            "ts", f"{horizon.total_seconds()} seconds"
        )
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(["event_id"])
    insert = make_insert_handler(ENGAGEMENT_EVENTS, store)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Caching also materializes a replayed batch; otherwise the state store would miss its IDs.
        with cached(batch_df):
            insert(batch_df, batch)

    return Job(
        "dedupe_engagements", deduped_df, process_batch, store, _ROCKSDB_STATE_CONFIG
    )


def _deduplicate_map_side(engagements: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step, so a producer stuck in a retry loop would
    otherwise cause skew by sending all its duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("event_id")
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return engagements.mapInArrow(deduplicate_batches, engagements.schema)
