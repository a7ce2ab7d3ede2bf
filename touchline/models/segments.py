"""Viewer segmentation using k-means on each user's action type distribution."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from touchline.vocabulary import ACTION_TYPES

logger = logging.getLogger(__name__)

Centres = list[list[float]]

NUM_SEGMENTS = 5

_SEED = 17
_MIN_PARTITIONS = 8
_USERS_PER_PARTITION = 1_000_000
_ACTION_INDICES = range(len(ACTION_TYPES))

# Clustering has converged when no centroid coordinate changes by more than this.
_TOLERANCE = 1e-4


def build_user_profiles(engagements: DataFrame) -> DataFrame:
    """Compute ``action_count`` and action type shares (``profile``) for each user with actions."""
    engagement_type = col("engagement_type")
    total = count("*")
    shares = [count_if(engagement_type == name) / total for name in ACTION_TYPES]
    return (
        engagements.filter(engagement_type.isin(*ACTION_TYPES))
        .groupBy("user_id")
        .agg(total.alias("action_count"), array(*shares).alias("profile"))
    )


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return the distinct profiles, each with its ``users`` count.

    Partitioning and row order depend only on the profiles, so seeded sampling is reproducible
    on any cluster.
    """
    num_partitions = _MIN_PARTITIONS + profiles.count() // _USERS_PER_PARTITION
    points = profiles.groupBy("profile").agg(count("*").alias("users"))
    return points.repartition(num_partitions, "profile").sortWithinPartitions("profile")


def fit_segments(
    points: DataFrame, num_segments: int = NUM_SEGMENTS, max_steps: int = 300
) -> Centres:
    """Return ``num_segments`` centroids, or fewer if there are not enough distinct profiles.

    ``points`` is the output of :func:`deduplicate_profiles` and should be cached. MLlib's k-means
    does most of the work but may leave a segment empty, so its centroids are then checked and
    refined: an empty segment is reseeded with the profile farthest from its assigned centroid.
    """
    if points.isEmpty():
        return []
    # The block solver fails when there are fewer distinct points than centroids.
    k_means = KMeans(
        k=num_segments,
        seed=_SEED,
        weightCol="users",
        maxIter=max_steps,
        tol=_TOLERANCE,
        solver="row",
    )
    model = k_means.fit(points.withColumn("features", array_to_vector("profile")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    for _ in range(max_steps):
        summaries = _summarise(
            assign_segments(points, centroids), col("users")
        ).collect()
        means = [row.profile for row in summaries]
        max_shift = max(
            abs(a - b)
            for row in summaries
            for a, b in zip(row.profile, centroids[row.segment])
        )
        reseed_candidates = [row.outlier for row in summaries if row.profiles > 1]
        if len(means) < num_segments and reseed_candidates:
            centroids = [*means, max(reseed_candidates).profile]
        elif max_shift > _TOLERANCE:
            centroids = means
        else:
            break
    else:
        logger.warning("viewer segments had not settled after %d steps", max_steps)
    return sorted(means, key=lambda mean: [round(share, 9) for share in mean])


def assign_segments(profiles: DataFrame, centroids: Centres) -> DataFrame:
    """Add the ``segment`` of each profile's nearest centroid and the Euclidean ``distance`` to it."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    distances = transform(lit(centroids).cast("array<array<double>>"), distance_to)
    min_distance = array_min("distances")
    return (
        profiles.withColumn("distances", distances)
        .withColumns(
            {
                "segment": (array_position("distances", min_distance) - 1).cast("int"),
                "distance": min_distance,
            }
        )
        .drop("distances")
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's ``users`` count and mean share of every action type."""
    means = [avg(col("profile")[i]).alias(ACTION_TYPES[i]) for i in _ACTION_INDICES]
    return assignments.groupBy("segment").agg(count("*").alias("users"), *means)


def _summarise(assignments: DataFrame, weight: Column) -> DataFrame:
    means = [F.sum(col("profile")[i] * weight) / F.sum(weight) for i in _ACTION_INDICES]
    return assignments.groupBy("segment").agg(
        array(*means).alias("profile"),
        count("*").alias("profiles"),
        F.max(struct("distance", "profile")).alias("outlier"),
    )
