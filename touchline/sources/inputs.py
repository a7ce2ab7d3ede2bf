"""Batch and streaming readers for the tables in a data directory.

A table name resolves first to ``<name>.parquet``, a file or directory, and then to the directory
``<name>``, which holds either a table managed by the ingestion jobs or raw files read by
:mod:`~touchline.sources.rawfiles`. Reports can therefore run on both exports and live stores.
Streams read files and topics, not store-managed tables: any output derived incrementally from
such a table is written by the job that loads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from touchline.operators.shaping import filter_by_match
from touchline.sources import schemas
from touchline.sources.folders import Folder
from touchline.sources.layouts import (
    ACTIVE_SESSIONS,
    FLUSH_LOG,
    SESSION_VERSIONS,
    STORED_TABLES,
)
from touchline.sources.rawfiles import RAW_READERS
from touchline.sources.tables import MANIFESTS_DIR, Table
from touchline.sources.versions import latest_sessions

SOURCE_FILE_COL = "source_file"

# Supported storage layouts for each table, in order of preference.
_LAYOUTS_BY_TABLE = {
    layout.name: [layout] for layout in (*STORED_TABLES.values(), FLUSH_LOG)
}
_LAYOUTS_BY_TABLE[ACTIVE_SESSIONS.name].append(SESSION_VERSIONS)

# Byte limit when no batch size is given, so each micro-batch of a backlog can still be cached.
_BYTES_PER_BATCH = 256 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, name: str, match_id: str | None = None
) -> DataFrame:
    """Read a table with its declared schema, optionally for one match. An empty ID is an error.

    A store's session table is deduplicated to the latest row per session.
    """
    df = filter_by_match(_open_table(spark, data_dir, name), match_id)
    needs_dedup = name == ACTIVE_SESSIONS.name and not is_exported(
        spark, data_dir, name
    )
    return latest_sessions(df) if needs_dedup else df


def read_session_versions(
    spark: SparkSession, data_dir: str, match_id: str | None = None
) -> DataFrame:
    """Read all stored session versions, for callers that filter before selecting the latest."""
    return filter_by_match(_open_table(spark, data_dir, ACTIVE_SESSIONS.name), match_id)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file path. ``df`` must come directly from a file source."""
    return df.withColumn(SOURCE_FILE_COL, col("_metadata.file_path"))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, match_id: str | None = None
) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name, match_id) for name in names]


def is_exported(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table exists as plain Parquet files, usable as a streaming source."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def _open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.parquet"):
        return spark.read.schema(schemas.BY_TABLE[name]).parquet(
            folder.child(f"{name}.parquet")
        )
    for layout in _LAYOUTS_BY_TABLE.get(name, ()):
        if folder.has(f"{layout.name}/{MANIFESTS_DIR}"):
            return Table(spark, folder.child(layout.name), layout).scan()
    if name in RAW_READERS and folder.has(name):
        return RAW_READERS[name](spark.read, folder.child(name))
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_size: int | None = None
) -> DataFrame:
    """Stream a table's Parquet or raw files, at most ``batch_size`` files per micro-batch."""
    folder = Folder(spark, data_dir)
    reader = file_stream(spark, batch_size)
    if folder.has(f"{name}.parquet"):
        # A file stream needs a glob to read a single file; this glob also matches a directory.
        return reader.schema(schemas.BY_TABLE[name]).parquet(
            folder.child(f"{{{name}.parquet}}")
        )
    if name in RAW_READERS and folder.has(name):
        return RAW_READERS[name](reader, folder.child(name))
    raise FileNotFoundError(f"{data_dir} has no files of {name} to follow")


def file_stream(spark: SparkSession, batch_size: int | None) -> DataStreamReader:
    """Return a stream reader that ingests every new file, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if batch_size is None:
        return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", batch_size)
