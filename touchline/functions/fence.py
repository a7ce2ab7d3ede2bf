"""An optimizer barrier that prevents predicate pushdown from re-evaluating column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*column_names: str) -> Column:
    """Pass the named columns unchanged through a one-row generator, for use in a ``select``.

    Spark pushes a filter below a projection by inlining the projected expression, so a filter on
    three parsed fields would parse three more times. It cannot push down filters on generator output.
    """
    return inline(array(struct(*column_names)))
