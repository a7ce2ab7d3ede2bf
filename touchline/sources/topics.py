"""Topics backed by a Parquet directory, Kafka, or an export of broker records.

Writers expect the columns ``key``, ``value`` and ``headers``. Readers return ``RECORD_SCHEMA``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from touchline.functions.headers import headers_from_json
from touchline.sources.folders import Folder
from touchline.sources.inputs import file_stream, read_table, stream_table
from touchline.sources.tables import Batch

EVENTS = "events"
ENGAGEMENTS = "engagements"
RETRY = "retry"
DEAD = "dead"

_CONTENT_SCHEMA = """
    arrived_at timestamp, key binary, value binary,
    headers array<struct<key: string, value: binary>>"""
RECORD_SCHEMA = (
    f"topic string, partition_id bigint, record_offset bigint, {_CONTENT_SCHEMA}"
)
PARTITION_KEY = ("topic", "partition_id")
POSITION_KEY = (*PARTITION_KEY, "record_offset")
RECORD_COLUMNS = (*POSITION_KEY, "arrived_at", "key", "value", "headers")

# Default batch size, so that a broker's backlog is read in micro-batches a cluster can cache.
_RECORDS_PER_BATCH = 100_000_000

# Contains one small file per offset range claimed by a batch, named after its start offset.
_OFFSET_CLAIMS_DIR = "_offsets"

# Total write buffer size across all open files of one publishing task.
_BUFFER_BYTES = 96 * 2**20


class Source(Protocol):
    """The consumer interface of a topic."""

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream records from the earliest offset, with a size limit per micro-batch."""


class Topic(Source, Protocol):
    """A :class:`Source` that also supports publishing."""

    def publish(self, records: DataFrame, batch: Batch) -> None:
        """Publish a batch of records."""

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch is known to have been published."""


class FolderTopic:
    """A topic stored as Parquet files in ``batch=<name>/partition_id=<n>/`` directories.

    Each batch is written to a staging directory and then renamed into place, so publishing is
    atomic and idempotent. This requires a file system with atomic directory renames.

    Records with the same key share a partition, but a partition is just a directory that any number
    of tasks can write to. Publishing therefore needs no shuffle or sort, and a hot key does not
    cause task skew. Each batch claims an offset range above all earlier ones, and its tasks
    interleave their offsets within that range. Offsets are unique and increase across batches, but
    are not contiguous.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, partition_count: int = 3
    ):
        self.spark = spark
        self.name = name
        self.partition_count = partition_count
        self._folder = Folder(spark, path)
        self._schema = f"record_offset bigint, {_CONTENT_SCHEMA}, batch string, partition_id bigint"

    def publish(self, records: DataFrame, batch: Batch) -> None:
        """Publish a batch of records, unless it has already been published."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(self.spark.sparkContext.defaultParallelism, shuffle_partitions)
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        while not self.holds(batch):
            claim_owner, claim_start, claim_end = self._last_claim()
            # A batch that failed after claiming its offsets reuses them on retry.
            start_offset = (
                claim_start if claim_owner == _batch_folder(batch) else claim_end
            )
            with_offsets_df = records.coalesce(num_tasks).withColumns(
                {
                    "partition_id": pmod(xxhash64("key"), self.partition_count),
                    "record_offset": start_offset
                    + row_index * num_tasks
                    + spark_partition_id(),
                    "arrived_at": current_timestamp(),
                }
            )
            staging_dir = self._folder.new_name("_draft-")
            path = self._folder.child(staging_dir)
            output_df = with_offsets_df.select(*RECORD_COLUMNS[1:])
            self._write(output_df, path)
            staged_df = self.spark.read.schema("record_offset bigint").parquet(path)
            end_offset = (
                staged_df.agg(F.max("record_offset")).first()[0] or start_offset
            ) + 1
            if end_offset <= claim_end or self._claim(
                batch, claim_end, start_offset, end_offset
            ):
                self._folder.publish(staging_dir, _batch_folder(batch))
            else:
                self._folder.discard(staging_dir)

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has been published."""
        return self._folder.has(_batch_folder(batch))

    def read(self) -> DataFrame:
        """Read all records published so far."""
        self._folder.create()
        return self._as_records(
            self.spark.read.schema(self._schema).parquet(self._folder.path)
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream records, reading at most ``batch_size`` files per micro-batch."""
        self._folder.create()
        reader = file_stream(self.spark, batch_size).schema(self._schema)
        return self._as_records(reader.parquet(self._folder.path))

    @cached_property
    def _writing_session(self) -> SparkSession:
        return self.spark.newSession()

    def _write(self, df: DataFrame, path: str) -> None:
        """Write with one concurrent file writer per partition in each task, avoiding a sort.

        Spark only exposes this as a session config, and changing it can fail other in-flight
        writes. The write therefore runs in a session dedicated to this topic.
        """
        session = self._writing_session
        view_name = f"records_{uuid.uuid4().hex}"
        for key, value in df.sparkSession.conf.getAll.items():
            if not key.startswith("spark.") or session.conf.isModifiable(key):
                session.conf.set(key, value)
        # Spark falls back to sorting as soon as this many files are open.
        session.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", self.partition_count + 1
        )
        df.createGlobalTempView(view_name)
        try:
            view_df = session.table(
                f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
            writer = view_df.write.partitionBy("partition_id")
            writer.option(
                "parquet.block.size", _BUFFER_BYTES // self.partition_count
            ).parquet(path)
        finally:
            session.catalog.dropGlobalTempView(view_name)

    def _last_claim(self) -> tuple[str | None, int, int]:
        name = self._folder.last_name(_OFFSET_CLAIMS_DIR)
        return (
            json.loads(self._folder.read_text(f"{_OFFSET_CLAIMS_DIR}/{name}"))
            if name
            else (None, 0, 0)
        )

    def _claim(
        self, batch: Batch, next_free_offset: int, start_offset: int, end_offset: int
    ) -> bool:
        """Claim offsets from ``next_free_offset``. Return False if another publisher won the race."""
        claim = json.dumps([_batch_folder(batch), start_offset, end_offset])
        return self._folder.publish_text(
            f"{_OFFSET_CLAIMS_DIR}/{next_free_offset:019}.json", claim
        )

    def _as_records(self, df: DataFrame) -> DataFrame:
        return df.withColumn("topic", lit(self.name)).select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    Spark's Kafka sink is at-least-once, so a replayed batch can produce duplicates. Match events
    should wait for all replicas; ``acks="1"`` trades durability for speed on viewer actions.
    """

    spark: SparkSession
    servers: str
    name: str
    acks: str = "all"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, batch: Batch) -> None:
        """Publish a batch of records; the producer partitions them by key."""
        writer = records.select("key", "value", "headers").write.format("kafka")
        writer.options(**self.writer_options()).save()

    def holds(self, batch: Batch) -> bool:
        """Always return False, since the broker does not track micro-batches."""
        return False

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream records, reading at most ``batch_size`` records per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(batch_size)
        )
        return records_from_kafka(reader.load())

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": self.acks,
            "kafka.compression.type": "snappy",
            **self.options,
        }

    def reader_options(self, batch_size: int | None) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(batch_size or _RECORDS_PER_BATCH),
            **self.options,
        }


@dataclass(frozen=True)
class ExportedTopics:
    """Selected topics from a data directory's ``topic_records``, consumed as new files arrive."""

    spark: SparkSession
    data_dir: str
    names: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read all records exported so far."""
        export_df = read_table(self.spark, self.data_dir, "topic_records")
        return records_from_export(export_df, *self.names)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream records, reading at most ``batch_size`` files per micro-batch."""
        export_df = stream_table(self.spark, self.data_dir, "topic_records", batch_size)
        return records_from_export(export_df, *self.names)


def records_from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECORD_SCHEMA``."""
    return df.withColumns(
        {
            "partition_id": col("partition").cast("bigint"),
            "record_offset": col("offset"),
            "arrived_at": col("timestamp"),
        }
    ).select(*RECORD_COLUMNS)


def records_from_export(df: DataFrame, *topics: str) -> DataFrame:
    """Convert ``topic_records`` rows to ``RECORD_SCHEMA``, filtering to ``topics`` if given."""
    if topics:
        df = df.filter(col("topic").isin(*topics))
    return df.withColumns(
        {
            "arrived_at": col("ts"),
            "key": col("record_key"),
            "value": col("record_value"),
            "headers": headers_from_json(col("headers")),
        }
    ).select(*RECORD_COLUMNS)


def _batch_folder(batch: Batch) -> str:
    return f"batch={batch.stream}-{batch.number}"
