"""Shared DataFrame helpers for deduplication, size-aware joins and checkpointing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from touchline.sources.folders import Folder, get_shared_folder

# With a few numeric columns, this many rows make a broadcast hash table of tens of megabytes.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], object]] | None] = ContextVar(
    "removals", default=None
)


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``value`` for each ``key``, dropping rows with a null key.

    Ties are broken by the full row as JSON, so task retries are deterministic. Only the keys and
    the rows with duplicate keys are shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_keys_df = rows.groupBy(key).count().filter("count > 1").select(key)
    count = duplicate_keys_df.count()
    if not count:
        return rows
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df, count)
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(value, to_json(row_struct))).alias("row")
    deduped_df = (
        rows.join(duplicate_keys_df, key, "semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduped_df.unionByName(rows.join(duplicate_keys_df, key, "anti"))


def broadcast_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Assumes a few numeric columns."""
    count = df.count() if count is None else count
    return broadcast(df) if count <= BROADCAST_ROWS else df


def hash_salt(num_salts: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic, evenly distributed salt in ``[0, num_salts)``."""
    return pmod(xxhash64(*columns), lit(num_salts)).cast("long")


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt in ``[0, num_salts)`` to join rows salted by :func:`hash_salt`."""
    return explode(sequence(lit(0).cast("long"), num_salts - 1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark's subexpression elimination does not apply inside lambdas, so an array indexed by a
    lambda would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


class Workspace:
    """Intermediate tables of one run, in a new folder under ``spark.checkpoint.dir``.

    A saved table outlives any executor and cuts the lineage. Leaving a ``with`` block removes all
    tables but those saved as ``lasting``, which a returned DataFrame still reads.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, f"{get_shared_folder(spark).rstrip('/')}/corpus")
        self._passing: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._passing)

    def new_path(self) -> str:
        """Return an unused path for persistent output."""
        return self._folder.child(self._folder.new_name("output-"))

    def keep(self, rows: DataFrame, path: str) -> DataFrame:
        """Write the rows to a new Parquet path and read them back, freeing their shuffle files."""
        with _temporary_conf(self._spark, _SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save(self, rows: DataFrame, lasting: bool = False) -> DataFrame:
        """Materialize the rows as an intermediate table using :meth:`keep`."""
        name = self._folder.new_name("table-")
        saved_df = self.keep(rows, self._folder.child(name))
        if not lasting:
            self._passing[saved_df] = name
        elif (callbacks := _CLEANUP_CALLBACKS.get()) is not None:
            callbacks.append(partial(self._folder.discard, name))
        return saved_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`save`. They must not be read afterwards."""
        for table in tables:
            self._folder.discard(self._passing.pop(table))


@contextmanager
def results_used_up() -> Iterator[None]:
    """On exit, delete the tables backing the results of operators called inside this block."""
    token = _CLEANUP_CALLBACKS.set(callbacks := [])
    try:
        yield
    finally:
        _CLEANUP_CALLBACKS.reset(token)
        for callback in callbacks:
            callback()


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
