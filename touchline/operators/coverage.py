"""Match topic records to the consumer flushes whose offset ranges cover them.

A range join on offsets would compare every record of a partition with every flush. Instead, each
range is decomposed into a few aligned blocks of 1, 64, 64^2, ... offsets, identical blocks are
merged, and each record is equi-joined to the one block of each size that contains it. Neither long
nor overlapping ranges cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    try_subtract,
    when,
)

from touchline.operators.shaping import look_up
from touchline.sources.topics import POSITION_KEY

_LEVEL_BITS = 6
_BLOCK_KEY = ["topic", "partition_id", "shift", "block"]


def find_earliest_flushes(records: DataFrame, flushes: DataFrame) -> DataFrame:
    """Return the position of each covered record, with the ``flushed_at`` of its earliest flush."""
    return _aggregate_covering_flushes(records, flushes, "flushed_at", F.min)


def count_covering_flushes(records: DataFrame, flushes: DataFrame) -> DataFrame:
    """Return the position of each covered record, with the number of ``flushes`` that cover it."""
    positions = records.select(*POSITION_KEY).distinct()
    return _aggregate_covering_flushes(
        positions, flushes.withColumn("flushes", lit(1)), "flushes", F.sum
    )


def _aggregate_covering_flushes(
    records: DataFrame,
    flushes: DataFrame,
    column: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``column`` over the covering flushes of each covered record position."""
    length = col("last_offset").cast("decimal(20, 0)") - col("first_offset") + 1
    ranges = flushes.filter("first_offset <= last_offset").withColumn(
        "top_shift", least(log2(length).cast("int"), lit(62))
    )
    shifts = explode(sequence(lit(0), "top_shift", lit(_LEVEL_BITS)))
    blocks = (
        ranges.withColumn("shift", shifts)
        .withColumn("block", explode(_boundary_blocks()))
        .filter(~_is_within_larger_block())
        .groupBy(*_BLOCK_KEY)
        .agg(agg_func(column).alias(column))
    )
    max_shift = ranges.select(coalesce(F.max("top_shift"), lit(0))).scalar()
    return (
        records.select(*POSITION_KEY, max_shift.alias("top_shift"))
        .withColumn("shift", shifts)
        .withColumn("block", expr("shiftright(record_offset, shift)"))
        .transform(look_up, blocks, _BLOCK_KEY, "inner")
        .groupBy(*POSITION_KEY)
        .agg(agg_func(column).alias(column))
    )


def _contained_block_range(shift: str) -> tuple[Column, Column]:
    """Return the first and last block of size 2^``shift`` fully contained in a flush's range."""
    mask = f"(shiftleft(1L, {shift}) - 1)"
    return (
        expr(
            f"shiftright(first_offset, {shift}) + if((first_offset & {mask}) = 0, 0, 1)"
        ),
        expr(
            f"shiftright(last_offset, {shift}) - if((last_offset & {mask}) = {mask}, 0, 1)"
        ),
    )


def _boundary_blocks() -> Column:
    """Return the first and last 64 full blocks of one size. Larger blocks cover the interior."""
    first, last = _contained_block_range("shift")
    span = least(try_subtract(last, first), lit(2**_LEVEL_BITS - 1))
    blocks = array_union(sequence(first, first + span), sequence(last - span, last))
    return when(first <= last, blocks)


def _is_within_larger_block() -> Column:
    """Check whether a block is contained in a larger block of the same range.

    Excluding these makes a range's blocks disjoint, so the range covers each record only once.
    """
    parent_shift = f"shift + {_LEVEL_BITS}"
    parent_in_range = shiftright("block", _LEVEL_BITS).between(
        *_contained_block_range(parent_shift)
    )
    return expr(f"{parent_shift} <= top_shift") & parent_in_range
