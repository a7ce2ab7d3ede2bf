"""Readers for raw input files: service logs and user-supplied CSV rosters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_replace,
    replace,
    shiftleft,
    unix_seconds,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader


def log_lines(reader: Reader, path: str) -> DataFrame:
    """Read ``service_logs`` from text files named ``<instance>.log``, optionally compressed.

    Line numbers are unavailable, so ``line_id`` hashes the file path and line content. The service
    logs nanosecond timestamps, so identical lines in a file are duplicates of the same request and
    share an ID.
    """
    return (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .select(
            xxhash64("_metadata.file_path", "value").alias("line_id"),
            _file_stem(r"\.log(\..*)?").alias("instance"),
            col("value").alias("line"),
        )
    )


def team_sheets(reader: Reader, path: str) -> DataFrame:
    """Read ``roster_files`` from files at ``match_id=<id>/team_id=<side>/<team name>.csv``.

    The high bits of ``file_id`` hold the modification time in seconds, so newer rosters supersede
    older ones.
    """
    mtime_seconds = unix_seconds("_metadata.file_modification_time")
    file_id = shiftleft(mtime_seconds, 30) + pmod(
        xxhash64("_metadata.file_path"), 2**30
    )
    raw_df = reader.schema("value string, match_id string, team_id int").text(
        path, wholetext=True
    )
    return raw_df.select(
        file_id.alias("file_id"),
        "match_id",
        "team_id",
        _file_stem(r"\.csv").alias("team_name"),
        col("value").alias("csv_text"),
    )


RAW_READERS = {"service_logs": log_lines, "roster_files": team_sheets}


def _file_stem(extension_pattern: str) -> Column:
    # Spark URI-encodes the file name. Escape "+" so url_decode does not turn it into a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return regexp_replace(file_name, rf"{extension_pattern}\z", "")
