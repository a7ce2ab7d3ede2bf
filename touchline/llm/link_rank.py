"""Compute host trust and distrust scores with personalised PageRank over the link graph.

Trust propagates forward along links from trusted seeds (TrustRank; Gyöngyi et al., 2004), since
good hosts rarely link to bad ones. For the same reason, distrust propagates backward from blocked
seeds (Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from touchline.llm.frames import Workspace
from touchline.operators.shaping import look_up

DAMPING = 0.85

# Convergence tolerance: the maximum gap between any score and its converged value.
TOLERANCE = 1e-4

_CHECKPOINT_INTERVAL = 5


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reached from a seed.

    ``edges`` has ``source``, ``target`` and a positive ``weight``; ``seeds`` has ``host`` and
    ``trusted`` (false for blocked hosts). Each seed contributes a mass of 1, so scores do not
    shrink as the graph grows. A host's score is distributed across its edges by weight. If the
    weights sum to less than 1, only that fraction is propagated. Trust and distrust are computed in
    the same joins.

    Scores increase monotonically, and each iteration adds at most ``damping`` times the previous
    increase. Iteration stops once the remaining error, summed over all hosts, is bounded by
    ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the walks end only with a damping below 1 and a tolerance above 0"
        )
    forward_edges = edges.select(
        lit(True).alias("trusted"), "source", "target", "weight"
    )
    transitions = forward_edges.union(
        edges.select(lit(False), "target", "source", "weight")
    )
    transitions = transitions.withColumnRenamed("source", "host")
    key_cols = ["trusted", "host"]
    out_weights = transitions.groupBy(*key_cols).agg(
        greatest(F.sum("weight"), lit(1.0)).alias("total")
    )
    transition_prob = (damping * col("weight") / col("total")).alias("share")
    with Workspace(edges.sparkSession) as workspace:
        with_totals = look_up(transitions, out_weights, key_cols, "inner")
        transitions = workspace.save(
            with_totals.select(*key_cols, "target", transition_prob)
        )
        restart_scores = (
            seeds.select(*key_cols)
            .dropna()
            .distinct()
            .withColumn("score", lit(1 - damping))
        )
        scores = restart_scores = workspace.save(restart_scores)
        decay, mass, error_bound = (
            damping**_CHECKPOINT_INTERVAL,
            _sum_scores(restart_scores),
            math.inf,
        )
        while error_bound > tolerance:
            prev_checkpoint = scores
            for _ in range(_CHECKPOINT_INTERVAL):
                scored_edges = look_up(transitions, scores, key_cols, "inner")
                contributions = scored_edges.selectExpr(
                    "trusted", "target", "score * share"
                )
                scores = (
                    restart_scores.union(contributions)
                    .groupBy(*key_cols)
                    .agg(F.sum("score").alias("score"))
                )
            scores = workspace.save(scores)
            if prev_checkpoint is not restart_scores:
                workspace.release(prev_checkpoint)
            prev_mass, mass = mass, _sum_scores(scores)
            error_bound = (mass - prev_mass) * decay / (1 - decay)
        agg_exprs = [
            F.sum(when(condition, col("score")).otherwise(0.0)).alias(name)
            for name, condition in (
                ("trust", col("trusted")),
                ("distrust", ~col("trusted")),
            )
        ]
        return workspace.save(scores.groupBy("host").agg(*agg_exprs), lasting=True)


def _sum_scores(scores: DataFrame) -> float:
    return scores.agg(F.sum("score")).first()[0] or 0.0
