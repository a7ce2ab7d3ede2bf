"""Estimate an engagement multiplier for each major event type, relative to the match baseline.

A *cell* is a game minute with engagements, classified by its strongest major event. Its expected
count is the match baseline times the class multiplier. The fit equates expected and observed totals
for every match and every class, which gives the maximum likelihood estimate of a Poisson model.

Given the multipliers, each baseline has a closed form. That leaves one unknown per class regardless
of the number of matches, and Newton's method converges on those in a few aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    when,
    zip_with,
)

from touchline.operators.audience import count_engagements_per_minute
from touchline.operators.matches import strongest_events
from touchline.vocabulary import MAJOR_EVENT_TYPES

CLASSES = ("none", *MAJOR_EVENT_TYPES)

_CLASS_INDICES = range(len(CLASSES))

# Maximum step size for a log multiplier; larger steps overshoot where the likelihood is flat.
_MAX_STEP = 1.0


@dataclass(frozen=True)
class MultiplierFit:
    """Fitted multipliers in ``CLASSES`` order, with convergence status and iteration count.

    A multiplier is None if its class is not connected to 'none' by a chain of shared matches.
    """

    multipliers: tuple[float | None, ...]
    settled: bool
    steps: int


def match_profiles(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Return one row per match, with ``cells`` and ``engagements`` arrays indexed by class."""
    cells = count_engagements_per_minute(engagements).join(
        strongest_events(events), ["match_id", "game_minute"], "left"
    )
    class_conditions = [coalesce("big_event", lit("none")) == name for name in CLASSES]
    counts = [
        F.sum(when(condition, col("engagements")).otherwise(0))
        for condition in class_conditions
    ]
    return cells.groupBy("match_id").agg(
        array(*map(count_if, class_conditions)).alias("cells"),
        array(*counts).alias("engagements"),
    )


def fit_multipliers(
    profiles: DataFrame, max_steps: int = 100, tolerance: float = 1e-7
) -> MultiplierFit:
    """Fit the multipliers by Newton's method until every relative change is below ``tolerance``.

    ``profiles`` is scanned once per iteration, so it should be a materialized table.
    """
    log_multipliers = _initial_log_multipliers(profiles)
    for step in range(1, max_steps + 1):
        gradient, overlap = _compute_gradient_and_overlap(
            profiles, np.exp(log_multipliers)
        )
        connected = np.linalg.matrix_power(overlap > 0, len(CLASSES))
        # Each connected component is only identifiable up to scale, so fix its first class.
        free_mask = np.array([connected[i, :i].any() for i in _CLASS_INDICES])
        neg_hessian = np.diag(overlap.sum(axis=1)) - overlap
        delta = np.linalg.solve(
            neg_hessian[np.ix_(free_mask, free_mask)], gradient[free_mask]
        )
        max_delta = np.abs(delta).max(initial=0.0)
        log_multipliers[free_mask] += delta * (_MAX_STEP / max(max_delta, _MAX_STEP))
        if max_delta < tolerance:
            break
    multipliers = tuple(
        float(np.exp(log_multipliers[i])) if connected[0, i] else None
        for i in _CLASS_INDICES
    )
    return MultiplierFit(multipliers, settled=bool(max_delta < tolerance), steps=step)


def class_multipliers(profiles: DataFrame, fit: MultiplierFit) -> DataFrame:
    """Return the cell count, total engagements and multiplier of each class that has cells."""
    by_class = arrays_zip(
        lit(list(CLASSES)).alias("event_class"),
        _multipliers(fit).alias("multiplier"),
        "cells",
        "engagements",
    )
    return (
        profiles.select(inline(by_class))
        .filter("cells > 0")
        .groupBy("event_class")
        .agg(
            F.sum("cells").alias("cell_count"),
            F.sum("engagements").alias("engagements"),
            F.max("multiplier").alias("multiplier"),
        )
    )


def match_baselines(profiles: DataFrame, fit: MultiplierFit) -> DataFrame:
    """Return each match's expected engagements per 'none' minute, or null if not identifiable."""
    weight_sql = " + ".join(
        f"if(cells[{c}] = 0, 0, cells[{c}] * multipliers[{c}])" for c in _CLASS_INDICES
    )
    return profiles.withColumn("multipliers", _multipliers(fit)).select(
        "match_id",
        expr(f"{_array_sum_sql('engagements')} / ({weight_sql})").alias("baseline"),
    )


def _initial_log_multipliers(profiles: DataFrame) -> np.ndarray:
    """Initialize log multipliers by comparing each class to 'none' minutes of the same matches."""
    baseline_rate = "engagements[0] / cells[0]"
    ratio_exprs = [
        f"try_divide(sum(engagements[{c}]), sum(cells[{c}] * {baseline_rate}))"
        for c in _CLASS_INDICES
    ]
    ratios = profiles.filter("cells[0] > 0").selectExpr(*ratio_exprs).first()
    return np.log([1.0, *(ratio or 1.0 for ratio in ratios[1:])])


def _compute_gradient_and_overlap(
    profiles: DataFrame, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected engagements per class, and the match overlap of class pairs."""
    weights = zip_with(
        "cells", lit(multipliers.tolist()), lambda cells, multiplier: cells * multiplier
    )
    matches = profiles.withColumn("weights", weights).selectExpr(
        "engagements",
        f"{_array_sum_sql('engagements')} AS total",
        f"transform(weights, weight -> weight / {_array_sum_sql('weights')}) AS shares",
    )
    gradient_exprs = [
        f"sum(engagements[{c}] - total * shares[{c}])" for c in _CLASS_INDICES
    ]
    pairs = np.triu_indices(len(CLASSES), 1)
    overlap_exprs = [
        f"sum(total * shares[{c}] * shares[{d}])" for c, d in zip(*pairs, strict=True)
    ]
    sums = np.array(
        [
            value or 0.0
            for value in matches.selectExpr(*gradient_exprs, *overlap_exprs).first()
        ]
    )
    overlap = np.zeros((len(CLASSES), len(CLASSES)))
    overlap[pairs] = sums[len(CLASSES) :]
    return sums[: len(CLASSES)], overlap + overlap.T + np.eye(len(CLASSES))


def _array_sum_sql(array_col: str) -> str:
    return "(" + " + ".join(f"{array_col}[{i}]" for i in _CLASS_INDICES) + ")"


def _multipliers(fit: MultiplierFit) -> Column:
    return lit(list(fit.multipliers)).cast("array<double>")
