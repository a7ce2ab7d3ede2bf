"""Running totals, exact percentiles and latest-N rows for skewed keys too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from touchline.functions.times import MINUTE, floor_tick

FREQUENCY_COL = "copies"

# Percentile calculations sort at most 2^16 distinct values of a key per window partition.
_BLOCK_BITS = 16
_NUM_SALTS = 128

# Maximum number of hot keys whose cutoff time is broadcast.
_MAX_HOT_KEYS = 1000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total for each amount, and its per-key total as ``<name>_total``.

    ``block`` must split a key's rows into contiguous ranges of ``order``. Blocks are summed
    independently, so the window over the whole key processes only one subtotal per block.
    """
    df = df.withColumns({"_block": block, **amounts})
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = df.groupBy(*keys, "_block").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = subtotals.select(
        *keys,
        "_block",
        *(
            coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(f"_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in amounts),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.join(offsets, [*keys, "_block"])
        .withColumns(
            {name: col(f"_{name}") + F.sum(name).over(block_window) for name in amounts}
        )
        .drop("_block", *(f"_{name}" for name in amounts))
    )


def count_frequencies(
    df: DataFrame, keys: Sequence[Column | str], value_col: Column | str
) -> DataFrame:
    """Build a frequency table with one row per key and value, and the row count in ``copies``."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias(FREQUENCY_COL))


def weighted_count_if(condition: Column) -> Column:
    """Count the original rows that match a condition, from :func:`count_frequencies` output."""
    return coalesce(F.sum(when(condition, col(FREQUENCY_COL))), lit(0))


def weighted_mean(value_col: str) -> Column:
    """Compute the frequency-weighted mean of a column in :func:`count_frequencies` output."""
    return try_divide(
        F.sum(col(value_col).cast("double") * col(FREQUENCY_COL)), F.sum(FREQUENCY_COL)
    )


def exact_percentiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute per-key exact percentiles and extra aggregates from a frequency table of integers.

    Quantile p is linearly interpolated at position p(N - 1) of the N sorted values. Nulls are
    excluded from the percentiles. Spark's built-in ``percentile`` gives the same results, but holds
    all of a key's distinct values in a single task's memory.
    """
    value = col(value_col)
    cumulative_counts = with_running_totals(
        frequencies,
        keys,
        block=coalesce(shiftright(value, _BLOCK_BITS), lit(0)),
        order=[value_col],
        amounts={"seen": when(value.isNotNull(), col(FREQUENCY_COL)).otherwise(0)},
    )

    def interpolate(quantile: float) -> Column:
        position = (col("seen_total") - 1) * quantile
        lower = F.min(when(col("seen") > floor(position), value)).cast("double")
        upper = F.min(when(col("seen") > ceil(position), value)).cast("double")
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        *aggregates,
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items()),
    )


def get_latest_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str],
    count: int,
) -> DataFrame:
    """Return the latest ``count`` rows per key, collapsing duplicates into a row with a ``copies`` count.

    Per-minute counts determine a cutoff time for each key. For hot keys, older rows are filtered
    out in the scan stage, so their history is never shuffled. The remaining rows of all keys go
    through a two-stage top-N: first per salted key, then per key.
    """
    df = df.select(
        *keys, time_col, *tiebreak_cols, floor_tick(time_col, MINUTE).alias("_minute")
    )
    candidate_minute = when(col("_ahead") < count, col("_minute"))
    cutoffs = (
        count_frequencies(df, keys, "_minute")
        .withColumn("_ahead", _preceding_row_count(keys, ["_minute"]))
        .groupBy(*keys)
        .agg(
            F.min(candidate_minute).alias("_from"), F.sum(FREQUENCY_COL).alias("_rows")
        )
        .orderBy(desc("_rows"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    recent_rows = df.join(broadcast(cutoffs), list(keys), "left")
    recent_rows = recent_rows.filter("_from IS NULL OR _minute >= _from")
    order = [time_col, *tiebreak_cols]
    frequencies = recent_rows.groupBy(*keys, *order).agg(
        F.count("*").alias(FREQUENCY_COL)
    )
    salted = frequencies.withColumn("_salt", pmod(xxhash64(*order), _NUM_SALTS))
    candidates = _limit_frequencies_per_key(
        salted, [*keys, "_salt"], order, count
    ).drop("_salt")
    return _limit_frequencies_per_key(candidates, keys, order, count)


def _limit_frequencies_per_key(
    frequencies: DataFrame, keys: Sequence[str], desc_cols: Sequence[str], count: int
) -> DataFrame:
    remaining = count - _preceding_row_count(keys, desc_cols)
    return frequencies.withColumn(
        FREQUENCY_COL, least(FREQUENCY_COL, remaining)
    ).filter(col(FREQUENCY_COL) > 0)


def _preceding_row_count(keys: Sequence[str], desc_cols: Sequence[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy(*map(desc, desc_cols))
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(FREQUENCY_COL).over(preceding_rows), lit(0))
