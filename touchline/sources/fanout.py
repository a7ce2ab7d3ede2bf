"""Parallelism helpers: repartition small inputs, cache DataFrames and run concurrent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Maximum number of output partitions per input split.
_MAX_FANOUT = 8


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if it has fewer input splits than there are cores.

    Parsing JSON costs far more than shuffling it, and a topic with three partitions would use
    only three cores. Large inputs are returned unchanged.
    """
    splits = rows.rdd.getNumPartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(cores, splits * _MAX_FANOUT))
        if 0 < splits < cores
        else rows
    )


@contextmanager
def cached(rows: DataFrame, at_once: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context, keeping its lineage to recover from executor loss.

    With ``at_once`` (the default), the cache is materialized eagerly. Otherwise, concurrent writes
    would each compute the rows on their own executors, and joins would be planned without size
    statistics.
    """
    rows.persist()
    try:
        if at_once:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *writes: Callable[[], Result]
) -> list[Result]:
    """Run independent writes concurrently, raising the first error after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]
