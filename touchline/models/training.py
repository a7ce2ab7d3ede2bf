"""Shared helpers for supervised models: train/test splits, feature vectors and persistence."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, right, when

TRAIN, TEST = "train", "test"

# A fit that reaches this many iterations is reported as not converged.
MAX_ITERATIONS = 500


def split_by_id_suffix(id_col: str, test_suffixes: str) -> Column:
    """Split deterministically: 'test' if the id ends in a ``test_suffixes`` character, else 'train'."""
    return when(right(col(id_col), lit(1)).isin(*test_suffixes), TEST).otherwise(TRAIN)


def assemble_inputs(features: Iterable[Column]) -> Column:
    """Assemble the features into the array column ``inputs``, replacing nulls with 0."""
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return array(*numeric_features).alias("inputs")


def with_feature_vector(examples: DataFrame) -> DataFrame:
    """Add a ``features`` column holding ``inputs`` as an MLlib vector."""
    return examples.withColumn("features", array_to_vector("inputs"))


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    """Return the examples in the given split."""
    return examples.filter(col("split") == split)


def convergence_columns(classifier: Model | None) -> dict[str, Column]:
    """Return the ``iterations`` and ``converged`` columns for a newly fitted classifier."""
    iterations = lit(classifier and classifier.summary.totalIterations).cast("int")
    return {"iterations": iterations, "converged": iterations < MAX_ITERATIONS}


def save_and_reload(model: Model | None, path: str) -> Model | None:
    """Save a model to a new directory and reload it, so that scoring uses the persisted model."""
    if model is None:
        return None
    model.write().save(path)
    return type(model).load(path)
