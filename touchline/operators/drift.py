"""Detect drift between the engagement rollups and their source rows.

Rollups never expire, so a lost or double-counted batch would corrupt them permanently. A day's
rollups can be recomputed as long as its source rows are retained. Each *cell* (one key of one
rollup) is compared separately, so errors that cancel out within a day are also detected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.times import DAY, day_key, floor_time
from touchline.operators.bitmaps import MINUTE_AUDIENCES
from touchline.operators.rollups import ROLLUPS
from touchline.operators.shaping import union_by_name

SOUND = "sound"
DRIFTED = "drifted"
AGED = "aged"
BEYOND_REPAIR = "beyond_repair"

_CELL_KEY = ["rollup_name", "match_id", "dimensions", "start"]
_COUNT_COLUMNS = ["rolled_up", "stored_rows"]


class _Grain(NamedTuple):
    dimensions: Sequence[str]
    start: str
    step: timedelta


_GRAINS = {
    rollup.layout.name: _Grain(rollup.dimensions, rollup.bucket, rollup.step)
    for rollup in ROLLUPS
}
_GRAINS[MINUTE_AUDIENCES.name] = _Grain(["game_minute"], "day_start", DAY)


def rollup_drift(
    rollups: Mapping[str, DataFrame], engagements: DataFrame, expired_through: int = -1
) -> DataFrame:
    """Reconcile rollups, keyed by table name, against their source rows per UTC day (yyyyMMdd).

    Returns the ``rolled_up`` and ``stored_rows`` engagement counts, the number of ``cells``, and the
    number of ``wrong_cells`` whose counts differ. The ``verdict`` is 'sound' if all cells match and
    'drifted' otherwise. Days up to ``expired_through`` may have lost rows to retention, so mismatches
    there are 'aged', or 'beyond_repair' if any cell counts fewer rows than remain. User counts are
    not compared.

    Source rows are scanned once for all rollups and pre-aggregated by cell before the shuffle.
    """
    cells = array(*(struct(*_cell_key_columns(name, "ts")) for name in rollups))
    source_counts = engagements.select(inline(cells), lit(1).alias("stored_rows"))
    rollup_counts = (
        rollup.select(
            *_cell_key_columns(name, _GRAINS[name].start),
            col("engagement_count").alias("rolled_up"),
        )
        for name, rollup in rollups.items()
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    count_diff = col("rolled_up") - col("stored_rows")
    verdict = (
        when(col("wrong_cells") == 0, SOUND)
        .when(col("day_key") > expired_through, DRIFTED)
        .when(col("is_short"), BEYOND_REPAIR)
        .otherwise(AGED)
    )
    return (
        union_by_name(source_counts, *rollup_counts)
        .groupBy(*_CELL_KEY)
        .agg(*sums)
        .groupBy("rollup_name", day_key("start").alias("day_key"))
        .agg(
            *sums,
            count("*").alias("cells"),
            count_if(count_diff != 0).alias("wrong_cells"),
            bool_or(count_diff < 0).alias("is_short"),
        )
        .withColumn("verdict", verdict)
        .drop("is_short")
    )


def _cell_key_columns(rollup_name: str, time_column: str) -> list[Column]:
    grain = _GRAINS[rollup_name]
    dimensions = array(*(col(column).cast("string") for column in grain.dimensions))
    values = (
        lit(rollup_name),
        col("match_id"),
        dimensions,
        floor_time(time_column, grain.step),
    )
    return [
        value.alias(column) for value, column in zip(values, _CELL_KEY, strict=True)
    ]
