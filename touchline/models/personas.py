"""Predict personas from behaviour, for viewers whose apps send no persona tag."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    struct,
    when,
    xxhash64,
)

from touchline.models.training import (
    MAX_ITERATIONS,
    TEST,
    TRAIN,
    assemble_inputs,
    filter_split,
    split_by_id_suffix,
    with_feature_vector,
)
from touchline.operators.audience import persona_tag
from touchline.vocabulary import ACTION_TYPES

UNTAGGED = "untagged"

# Maximum number of tagged users to train on. Every persona in the sample becomes a class.
MAX_TRAINING_ROWS = 500_000

# Additive smoothing pseudocount per action type; shrinks low-activity users towards a uniform mix.
_SMOOTHING = 0.5


def build_user_examples(engagements: DataFrame) -> DataFrame:
    """Build one example per user: features, ``split`` and most frequent tag as ``tagged_persona``.

    The features cover the action type distribution, activity per match and visit duration. None
    of them is derived from the metadata or from the text of an id.
    """
    engagement_type = col("engagement_type")
    visits = engagements.groupBy("user_id", "match_id").agg(
        *(count_if(engagement_type == name).alias(name) for name in ACTION_TYPES),
        count_if(engagement_type.isin(*ACTION_TYPES)).alias("actions"),
        count("*").alias("rows"),
        (F.max("game_minute") - F.min("game_minute")).alias("minutes"),
    )
    action_count = F.sum("actions")
    match_count = count("*")
    shares = [
        (F.sum(name) + _SMOOTHING) / (action_count + _SMOOTHING * len(ACTION_TYPES))
        for name in ACTION_TYPES
    ]
    user_features = visits.groupBy("user_id").agg(
        assemble_inputs(
            [
                *shares,
                *map(log, shares),
                log1p(action_count / match_count),
                log1p(action_count),
                action_count / F.sum("rows"),
                log1p(F.sum("minutes") / match_count),
            ]
        )
    )
    tag_sort_key = struct(isnull("tag"), -col("count"), "tag")
    tags = (
        engagements.groupBy("user_id", persona_tag().alias("tag"))
        .count()
        .groupBy("user_id")
        .agg(min_by("tag", tag_sort_key).alias("tagged_persona"))
    )
    untagged = when(isnull("tagged_persona"), UNTAGGED)
    split = untagged.otherwise(split_by_id_suffix("user_id", "0123"))
    return user_features.join(tags, "user_id").withColumn("split", split)


def sample_training_users(
    examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` training users, taking the smallest id hashes."""
    return (
        filter_split(examples, TRAIN)
        .orderBy(xxhash64("user_id"), "user_id")
        .limit(max_rows)
    )


def get_training_personas(sample: DataFrame) -> list[str]:
    """Return all personas in the output of :func:`sample_training_users`, most frequent first."""
    persona_counts = (
        sample.groupBy("tagged_persona")
        .count()
        .orderBy(desc("count"), "tagged_persona")
    )
    return [row.tagged_persona for row in persona_counts.collect()]


def fit(sample: DataFrame, personas: list[str]) -> PipelineModel | None:
    """Fit a multinomial logistic regression on the output of :func:`sample_training_users`.

    Return None if there are no personas, i.e. the sample is empty.
    """
    if not personas:
        return None
    label = array_position(lit(personas), col("tagged_persona")) - 1
    labelled = sample.withColumn("label", label)
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_persona", labels=personas
    )
    return PipelineModel(
        [estimator.fit(with_feature_vector(labelled)), label_converter]
    )


def score(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict each user's persona and its probability; both are null if ``model`` is None."""
    if model is None:
        scored = examples.withColumn("predicted_persona", lit(None).cast("string"))
        confidence = lit(None).cast("double")
    else:
        scored = model.transform(with_feature_vector(examples))
        confidence = array_max(vector_to_array("probability"))
    return scored.select(
        "user_id",
        "split",
        "tagged_persona",
        "predicted_persona",
        confidence.alias("confidence"),
    )


def quality(scored: DataFrame, baseline: str | None) -> DataFrame:
    """Compute the test accuracy of the model and of always predicting ``baseline``."""
    tag = col("tagged_persona")
    return filter_split(scored, TEST).agg(
        count("*").alias("test_users"),
        avg((tag == col("predicted_persona")).cast("double")).alias("accuracy"),
        avg((tag == lit(baseline)).cast("double")).alias("baseline_accuracy"),
    )
