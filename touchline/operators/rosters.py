"""Parse uploaded roster CSV files into a table of players.

Spark's CSV reader uses one header for all files and tolerates malformed quoting. Each roster has
its own header and must be accepted or rejected as a whole, so the RFC 4180 grammar is implemented
with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    get,
    inline,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from touchline.functions.fence import pushdown_barrier
from touchline.operators.shaping import look_up

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n]++)++'

DEFAULT_POSITION = "MF"
UNKNOWN_PLAYER = "Unknown"

_TEAM_KEY = ["match_id", "team_id"]


def parse_roster_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file, with either its ``players`` or a validation error in ``problem``."""
    text = col("csv_text")
    records = transform(
        regexp_extract_all(text, lit(_RECORD_PATTERN), 0), _split_csv_record
    )
    parsed_df = files_df.withColumn("records", when(text.rlike(_FILE_PATTERN), records))
    header = get("records", 0)
    rows = F.filter("records", lambda _, index: index > 0)

    def get_field(row: Column, col_name: str) -> Column:
        return get(row, (array_position(header, col_name) - 1).cast("int"))

    def parse_player(row: Column, index: Column) -> Column:
        row_no = index + 1
        shirt_number = coalesce(get_field(row, "Number"), row_no.cast("string"))
        name = coalesce(get_field(row, "Name"), format_string("Player %d", row_no))
        position = get_field(row, "Position")
        return struct(
            row_no.alias("row_no"),
            concat_ws("_", lit("player"), "team_id", shirt_number).alias("player_id"),
            name.alias("player_name"),
            when(position != "", position)
            .otherwise(DEFAULT_POSITION)
            .alias("player_position"),
            shirt_number.try_cast("int").alias("shirt_number"),
        )

    validation_error = (
        when(text.isNull(), "no_text")
        .when(col("records").isNull(), "malformed_csv")
        .when(header.isNull(), "no_header")
        .when(exists(rows, lambda row: size(row) != size(header)), "uneven_rows")
        .when(
            exists(rows, lambda row: ~get_field(row, "Number").rlike(r"\A\d{1,9}\z")),
            "bad_number",
        )
    )
    return (
        parsed_df.withColumn("problem", validation_error)
        .withColumn(
            "players", when(col("problem").isNull(), transform(rows, parse_player))
        )
        .select(
            "file_id", *_TEAM_KEY, "team_name", pushdown_barrier("problem", "players")
        )
    )


def get_roster_players(parsed_df: DataFrame) -> DataFrame:
    """Return players from all valid files, without deduplicating shirt numbers or team files."""
    return parsed_df.select(
        "file_id", *_TEAM_KEY, "team_name", inline("players")
    ).select(
        "file_id",
        "row_no",
        *_TEAM_KEY,
        "team_name",
        "player_id",
        "player_name",
        "player_position",
        "shirt_number",
    )


def get_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason for each."""
    return parsed_df.filter(col("problem").isNotNull()).drop("players")


def with_player_names(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``player_name`` from the latest valid roster for the row's match and team, or 'Unknown'.

    If a roster repeats a shirt number, its first entry is used so the join does not duplicate rows.
    """
    latest_rosters_df = (
        parse_roster_files(files_df)
        .filter(col("problem").isNull())
        .groupBy(*_TEAM_KEY)
        .agg(max_by("players", "file_id").alias("players"))
    )
    names_df = (
        latest_rosters_df.select(*_TEAM_KEY, inline("players"))
        .groupBy(*_TEAM_KEY, "player_id")
        .agg(min_by("player_name", "row_no").alias("player_name"))
    )
    joined_df = look_up(df, names_df, [*_TEAM_KEY, "player_id"], "left")
    return joined_df.fillna({"player_name": UNKNOWN_PLAYER})


def _split_csv_record(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(fields, unquote)
