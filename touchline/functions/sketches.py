"""Approximate distinct counts using HyperLogLog sketches, which can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    xxhash64,
)

# 2^14 registers: a standard error of 0.8% in at most 16 KB. Small sets take a few bytes.
_LOG2_REGISTERS = 14


def build_hll_sketch(column: Column | str) -> Column:
    """Aggregate values into an HLL sketch, hashing them first since sketches skip empty strings."""
    return hll_sketch_agg(xxhash64(column), _LOG2_REGISTERS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on insertion order. Its union with itself depends only
    on the set of values, so row order and duplicates cannot affect the result.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
