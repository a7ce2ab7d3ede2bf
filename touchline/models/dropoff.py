"""Predict, at minute 30, the probability that a viewer drops off before minute 60."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log1p,
    try_divide,
    when,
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
from touchline.operators.matches import is_goal_for
from touchline.operators.ordered import with_running_totals
from touchline.operators.shaping import look_up
from touchline.vocabulary import (
    ACTION_TYPES,
    AWAY,
    MAJOR_EVENT_TYPES,
    HOME,
    KNOWN_DEVICES,
)

DECISION_MINUTE, OUTCOME_MINUTE = 30, 60

# Fallback risk when there is no training data.
_DECISION_THRESHOLD = 0.5

# Number of buckets used to rank risk scores in parallel.
_RISK_BLOCKS = 4096


def build_viewer_examples(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Build one example per finished match and user seen by ``DECISION_MINUTE``.

    Features use only rows up to that minute: the viewer's activity, recency and devices, whether
    they have left, and the match's goals, goal margin and major events.
    """
    minute = col("game_minute")
    engagement_type = col("engagement_type")
    is_early = minute <= DECISION_MINUTE
    is_action = is_early & engagement_type.isin(*ACTION_TYPES)
    is_leave = (
        is_early
        & (engagement_type == "session")
        & (col("engagement_subtype") == "leave")
    )
    viewers = engagements.groupBy("match_id", "user_id").agg(
        count_if(is_early).alias("early_engagements"),
        (F.max(minute) < OUTCOME_MINUTE).alias("dropped"),
        count_if(is_action).alias("actions"),
        F.min(when(is_early, minute)).alias("first_seen"),
        F.max(when(is_early, minute)).alias("last_seen"),
        F.max(when(is_action, minute)).alias("last_acted"),
        F.max(when(is_leave, minute)).alias("last_left"),
        *(
            count_if(is_early & (engagement_type == name)).alias(name)
            for name in ACTION_TYPES
        ),
        *(
            bool_or(is_early & (col("device_type") == name)).alias(name)
            for name in KNOWN_DEVICES
        ),
    )
    home_goals, away_goals = (
        count_if(is_early & is_goal_for(side)) for side in (HOME, AWAY)
    )
    finished_matches = (
        events.groupBy("match_id")
        .agg(
            bool_or(col("event_type") == "full_time").alias("finished"),
            (home_goals + away_goals).alias("goals"),
            F.abs(home_goals - away_goals).alias("margin"),
            count_if(is_early & col("event_type").isin(*MAJOR_EVENT_TYPES)).alias(
                "big_events"
            ),
        )
        .filter("finished")
    )
    actions = col("actions")
    features = [
        *map(log1p, ("early_engagements", "actions", "goals", "margin", "big_events")),
        *map(log1p, ACTION_TYPES),
        *(col(name) / (actions + 1) for name in ACTION_TYPES),
        *map(col, ("first_seen", "last_seen", "last_acted", *KNOWN_DEVICES)),
        actions == 0,
        col("last_left") >= col("last_seen"),
    ]
    return look_up(
        viewers.filter("early_engagements > 0"), finished_matches, ["match_id"], "inner"
    ).select(
        "match_id",
        "user_id",
        split_by_id_suffix("user_id", "0123").alias("split"),
        "early_engagements",
        "dropped",
        assemble_inputs(features),
    )


def fit(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the training split, or return None if it is empty."""
    train_df = filter_split(examples, TRAIN).withColumn(
        "label", col("dropped").cast("double")
    )
    if train_df.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    return estimator.fit(with_feature_vector(train_df))


def score(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Predict the drop-off ``risk`` for each example."""
    risk = lit(_DECISION_THRESHOLD)
    if model is not None:
        examples = model.transform(with_feature_vector(examples))
        risk = vector_to_array("probability")[1]
    passthrough_cols = ("match_id", "user_id", "split", "early_engagements", "dropped")
    return examples.select(*passthrough_cols, risk.alias("risk"))


def quality(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on the test split, counting ties as half."""
    positives = col("gone")
    negatives = col("stayed")
    counts_by_risk = (
        filter_split(scored, TEST)
        .groupBy("risk")
        .agg(
            count_if("dropped").alias("gone"), count_if(~col("dropped")).alias("stayed")
        )
    )
    bucket = floor(col("risk") * _RISK_BLOCKS)
    ranked = with_running_totals(
        counts_by_risk, [], bucket, ["risk"], {"stayed_so_far": negatives}
    )
    concordant_pairs = F.sum(positives * (col("stayed_so_far") - negatives / 2))
    return ranked.agg(
        coalesce(F.sum(positives + negatives), lit(0)).alias("test_viewers"),
        try_divide(F.sum(positives), F.sum(positives + negatives)).alias(
            "dropped_share"
        ),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_area"),
    )
