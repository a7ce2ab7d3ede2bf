"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about twenty times as much memory as the input text.
SLICE_BYTES = 3 * 2**20

# Make Arrow and NumPy share one heap that is reused across slices, instead of mapping new pages
# for every array. Existing executor settings take precedence.
_WORKER_ENV_DEFAULTS = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(256 * 2**20),
}

# Maximum number of partitions supported by Spark's serialised shuffle.
_MAX_TASKS = 2**24

_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def configure_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit, allocator defaults and ``PYTHONPATH`` for Python workers.

    Spark's default limit would buffer tens of megabytes of text per task in both the JVM and Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)
    environment = spark.sparkContext.environment
    environment.update(_WORKER_ENV_DEFAULTS | environment)
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_ROOT not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, _PACKAGE_ROOT])


def compute_task_count(spark: SparkSession, n_shards: int, shards_per_task: int) -> int:
    """Return a task count for round-robin shard assignment that bounds per-task load at any scale.

    Hash partitioning a few large shards would give some tasks several times the average load.
    """
    default_tasks = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(max(default_tasks, math.ceil(n_shards / shards_per_task), 1), _MAX_TASKS)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Stream each partition's batches through ``func``."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each slice of whole documents."""

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column):
            yield pa.record_batch(func(batch))

    return map_partitions(docs, process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each group. Callers must bound group size."""
    configure_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: pa.table(func(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for two DataFrames cogrouped by ``key``. Either group may be empty."""
    configure_workers(left.sparkSession)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(func(left_group, right_group)), schema
    )


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slices of about :data:`SLICE_BYTES`. Oversized values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
        for start, end in pairwise(bounds):
            yield batch.slice(start, end - start)
