"""File-based tables with atomic commits and idempotent micro-batch writes.

Spark writes each change to a new directory, ``write=<id>/<partition>/``. A small versioned manifest
then records the table's directories and the last committed batch of each stream. As a result, a
job that fails mid-write leaves the table unchanged, readers never see a partial write, and a
replayed batch is detected even after its rows have been compacted or expired.
"""

from __future__ import annotations

import json
import math
import threading
import time
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import suppress
from datetime import timedelta
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchline.sources.folders import Folder
from touchline.sources.layouts import Layout

MANIFESTS_DIR = "_manifests"

# An empty write from which Spark SQL infers the table schema. It sorts before all other writes.
EMPTY_WRITE_DIR = "write=-blank"

# How long replaced files are retained so that in-flight queries can finish.
READER_GRACE_PERIOD = timedelta(hours=1)

# Appends compact a partition's small writes once there are this many.
_SMALL_WRITES = 16
_SMALL_BYTES = 128 * 2**20

Transform = Callable[[DataFrame], DataFrame]

# Maps each directory, relative to the table root, to its partition value (None if unpartitioned).
_Folders = dict[str, int | None]


class Batch(NamedTuple):
    """A micro-batch identifier: the stream name and a monotonically increasing batch number."""

    stream: str
    number: int


class ConcurrentModificationError(RuntimeError):
    """Another job replaced the same partition first. Nothing was committed; retry the operation."""


class _Manifest(NamedTuple):
    version: int
    folders: _Folders
    batches: dict[str, int]

    @property
    def file(self) -> str:
        return f"{MANIFESTS_DIR}/{self.version:012}.json"

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number

    def select(self, partitions: Collection[int] | None) -> list[str]:
        return [
            name
            for name, key in self.folders.items()
            if partitions is None or key in partitions
        ]


class Table:
    """A manifest-backed table. Writes are skipped if their optional ``batch`` is already committed."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self._folder = Folder(spark, path)
        self._size = lru_cache(maxsize=4096)(self._folder.size)
        self._manifest = _Manifest(0, {}, {})
        self._confirmed_at = -math.inf
        self._retired: dict[str, float] = {}
        self._lock = threading.RLock()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the table, optionally limited to the given partitions."""
        df = self.scan(partitions).select(*self.schema.names)
        merge_fn = self.layout.merge
        return merge_fn(df) if merge_fn else df

    def scan(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the unmerged rows, including the partition column to allow partition pruning."""
        return self._load(self._latest().select(partitions))

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._latest().version > 0

    def partitions(self) -> Counter[int]:
        """Return the number of writes in each partition."""
        return Counter(self._latest().folders.values())

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has been committed."""
        return self._latest().holds(batch)

    def last_batch(self, stream: str) -> int:
        """Return the stream's last committed batch number, or -1 if there is none."""
        return self._latest().batches.get(stream, -1)

    def last_batches(self) -> dict[str, int]:
        """Return :meth:`last_batch` for every stream that has written to the table."""
        return dict(self._latest().batches)

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        merge_fn: Transform | None = None,
    ) -> bool:
        """Compact any accumulated small writes, then append the rows.

        Return False if the batch was already committed.
        """
        if self.holds(batch):
            return False
        candidates = _find_compaction_candidates(self._manifest.folders, _SMALL_WRITES)
        small_writes = {
            name: key
            for name, key in candidates.items()
            if self._size(name) < _SMALL_BYTES
        }
        if to_compact := _find_compaction_candidates(small_writes, _SMALL_WRITES):
            # Another stream appending to this table may compact them first.
            with suppress(ConcurrentModificationError):
                self._rewrite(list(to_compact), merge_fn or self.layout.merge, None)
        added = self._write(df)
        return self._commit(added, [], batch) if added or batch else True

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        replaced = self._latest().select(None)
        self._commit(self._write(df), replaced, batch)

    def rewrite(
        self,
        partitions: Collection[int],
        transform: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the given partitions with ``transform``, leaving the others untouched."""
        if not self.holds(batch):
            self._rewrite(self._latest().select(partitions), transform, batch)

    def compact(self, merge_fn: Transform | None = None) -> None:
        """Compact each multi-write partition into one write, optionally applying ``merge_fn``."""
        if to_compact := _find_compaction_candidates(self._latest().folders, 2):
            self._rewrite(list(to_compact), merge_fn, None)

    def drop(self, partitions: Collection[int]) -> None:
        """Drop the given partitions without reading them."""
        if dropped := self._latest().select(partitions):
            self._commit({}, dropped, None)

    def vacuum(self, grace: timedelta = READER_GRACE_PERIOD) -> None:
        """Delete files written by this instance that have been unreferenced for at least ``grace``.

        It does not matter which job replaced or expired them. Files from other runs are always kept.
        """
        with self._lock:
            manifest, now = self._latest(), time.monotonic()
            to_delete = {
                name
                for name, retired_at in self._retired.items()
                if now - retired_at
                >= (
                    READER_GRACE_PERIOD if MANIFESTS_DIR in name else grace
                ).total_seconds()
            }
            self._retired = {
                name: self._retired[name] for name in self._retired.keys() - to_delete
            }
            retained = (manifest.file, *manifest.folders, *self._retired)
            parents_in_use = {name.split("/")[0] for name in retained}
            for name in to_delete:
                parent = name.split("/")[0]
                self._folder.discard(name if parent in parents_in_use else parent)

    def leftovers(self) -> list[str]:
        """List unreferenced directories: replaced, orphaned or still being written."""
        write_dirs = [
            w
            for w in self._folder.names()
            if w.startswith("write=") and w != EMPTY_WRITE_DIR
        ]
        leaf_dirs = [
            name
            for write_dir in write_dirs
            for name in self._leaves(write_dir) or [write_dir]
        ]
        referenced = self._latest().folders
        return [
            self._folder.child(name) for name in leaf_dirs if name not in referenced
        ]

    def _load(self, folders: list[str]) -> DataFrame:
        schema = StructType(list(self.schema))
        if self.layout.partitioning:
            schema.add(self.layout.partitioning.name, "integer")
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        paths = [self._folder.child(name) for name in folders]
        return reader.format(self.layout.file_format).load(paths).drop("write")

    def _rewrite(
        self, folders: list[str], transform: Transform | None, batch: Batch | None
    ) -> None:
        stored_df = self._load(folders).select(*self.schema.names)
        self._commit(
            self._write(transform(stored_df) if transform else stored_df),
            folders,
            batch,
        )

    def _write(self, df: DataFrame) -> _Folders:
        layout = self.layout
        columns = [
            c for c in self.schema.names if c not in layout.optional or c in df.columns
        ]
        df, partition_columns = df.select(*columns).to(self.schema), []
        if layout.partitioning:
            partition_columns = [layout.partitioning.name]
            # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
            df = df.withColumn(*partition_columns, layout.partitioning.key())
            df = df.hint("rebalance", *partition_columns)
        if layout.order:
            df = df.sortWithinPartitions(*partition_columns, *layout.order)
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in layout.lookups
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        write_dir = self._folder.new_name("write=")
        writer = (
            df.write.format(layout.file_format)
            .options(**options)
            .partitionBy(*partition_columns)
        )
        writer.save(self._folder.child(write_dir))
        if not (leaf_dirs := self._leaves(write_dir)):
            self._folder.discard(write_dir)
        return leaf_dirs

    def _leaves(self, write_dir: str) -> _Folders:
        if self.layout.partitioning is None:
            return {write_dir: None}
        prefix = f"{self.layout.partitioning.name}="
        names = [
            name for name in self._folder.names(write_dir) if name.startswith(prefix)
        ]
        return {f"{write_dir}/{name}": int(name.removeprefix(prefix)) for name in names}

    def _latest(self) -> _Manifest:
        with self._lock:
            # Manifests are retained for the full grace period, so within that period a missing
            # next version means the table is unchanged.
            recently_checked = (
                time.monotonic() - self._confirmed_at
                < READER_GRACE_PERIOD.total_seconds() / 2
            )
            self._confirmed_at = time.monotonic()
            next_manifest = self._manifest._replace(version=self._manifest.version + 1)
            if not recently_checked or self._folder.has(next_manifest.file):
                name = self._folder.last_name(MANIFESTS_DIR)
                if name is not None and not self._manifest.file.endswith(name):
                    manifest_json = self._folder.read_text(f"{MANIFESTS_DIR}/{name}")
                    self._move_to(_Manifest(**json.loads(manifest_json)))
            return self._manifest

    def _move_to(self, manifest: _Manifest) -> None:
        obsolete = [
            self._manifest.file,
            *(self._manifest.folders.keys() - manifest.folders.keys()),
        ]
        self._retired |= dict.fromkeys(obsolete, time.monotonic())
        self._manifest = manifest

    def _commit(self, added: _Folders, removed: list[str], batch: Batch | None) -> bool:
        to_remove, committed = set(removed), False
        with self._lock:
            while not (committed or (current := self._latest()).holds(batch)):
                if not to_remove <= current.folders.keys():
                    raise ConcurrentModificationError(self._folder.path)
                retained = {
                    name: key
                    for name, key in current.folders.items()
                    if name not in to_remove
                }
                batches = current.batches | (
                    {batch.stream: batch.number} if batch else {}
                )
                updated = _Manifest(current.version + 1, retained | added, batches)
                if committed := self._folder.publish_text(
                    updated.file, json.dumps(updated._asdict())
                ):
                    self._move_to(updated)
            self.vacuum()
        return committed


def _find_compaction_candidates(folders: _Folders, min_writes: int) -> _Folders:
    """Return the directories of partitions that have at least ``min_writes`` writes."""
    write_counts = Counter(folders.values())
    return {
        name: key for name, key in folders.items() if write_counts[key] >= min_writes
    }
