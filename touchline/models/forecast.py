"""Forecast engagements per game minute from match events and recent engagement counts."""

from __future__ import annotations

import sys

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from touchline.models.training import (
    TEST,
    TRAIN,
    assemble_inputs,
    filter_split,
    split_by_id_suffix,
    with_feature_vector,
)
from touchline.operators.audience import count_engagements_per_minute
from touchline.operators.matches import filter_notable_events
from touchline.vocabulary import MAJOR_EVENT_TYPES, NOTABLE_EVENT_TYPES

# Forecasts begin once a match has this many minutes of history.
FIRST_MINUTE = 5


def build_minute_examples(events: DataFrame, engagements: DataFrame) -> DataFrame:
    """Build one example per match and game minute with engagements, starting at ``FIRST_MINUTE``.

    ``level`` is the rolling mean over recent minutes unaffected by major events. Features are the
    notable events of the current and two previous minutes, and earlier counts relative to
    ``level``. Using relative counts lets the model generalise from small audiences to large ones.
    """
    keys = ["match_id", "game_minute"]
    engagement_count = col("engagements")
    event_flags = (
        filter_notable_events(events)
        .groupBy(*keys)
        .agg(
            *(
                bool_or(col("event_type") == name).alias(name)
                for name in NOTABLE_EVENT_TYPES
            )
        )
    )
    minutes = count_engagements_per_minute(engagements).join(event_flags, keys, "full")

    def rolling_agg(aggregate: Column, start: int, end: int) -> Column:
        match_window = Window.partitionBy("match_id").orderBy("game_minute")
        return aggregate.over(match_window.rangeBetween(start, end))

    def rolling_baseline(lookback_minutes: int) -> Column:
        return rolling_agg(
            avg(when(~col("stirred"), engagement_count)), -lookback_minutes, -1
        )

    def log_lift(value: Column) -> Column:
        return log((value + 1) / (col("level") + 1))

    minutes = minutes.withColumn(
        "stirred", rolling_agg(bool_or(greatest(*MAJOR_EVENT_TYPES)), -1, 0)
    )
    minutes = minutes.withColumns(
        {
            "level": coalesce(
                rolling_baseline(10),
                rolling_agg(avg(engagement_count), -10, -1),
                lit(0.0),
            ),
            "previous_engagements": coalesce(
                rolling_agg(F.sum(engagement_count), -1, -1), lit(0)
            ),
        }
    )
    features = [
        *(col(name) for name in NOTABLE_EVENT_TYPES),
        *(rolling_agg(bool_or(name), -1, -1) for name in NOTABLE_EVENT_TYPES),
        rolling_agg(bool_or("stirred"), -1, -1),
        log_lift(col("previous_engagements")),
        log_lift(rolling_baseline(3)),
        log_lift(rolling_baseline(30)),
        1 / (col("level") + 1),
        log1p("game_minute"),
    ]
    examples = minutes.select(
        *keys,
        split_by_id_suffix("match_id", "012").alias("split"),
        "engagements",
        "previous_engagements",
        "level",
        assemble_inputs(features),
        log_lift(engagement_count).alias("label"),
    )
    return examples.filter(
        engagement_count.isNotNull() & (col("game_minute") >= FIRST_MINUTE)
    )


def fit(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression of the log lift over ``level``, or return None without training data.

    High-traffic minutes get more weight because their lift is less noisy. Fitting takes one pass.
    """
    train_df = filter_split(examples, TRAIN).withColumn(
        "weight", sqrt(col("level") + 1)
    )
    if train_df.isEmpty():
        return None
    estimator = LinearRegression(weightCol="weight", regParam=0.001, solver="normal")
    return estimator.fit(with_feature_vector(train_df))


def score(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Forecast engagements for each example; without a model, use the previous minute's count."""
    if model is None:
        predicted = col("previous_engagements").cast("double")
    else:
        examples = model.transform(with_feature_vector(examples))
        unclipped = (col("level") + 1) * exp("prediction") - 1
        predicted = greatest(least(unclipped, lit(sys.float_info.max)), lit(0.0))
    passthrough_cols = (
        "match_id",
        "game_minute",
        "split",
        "engagements",
        "previous_engagements",
    )
    return examples.select(*passthrough_cols, predicted.alias("predicted"))


def quality(scored: DataFrame) -> DataFrame:
    """Compute mean absolute error on the test split for the model and a previous-minute baseline."""
    actual = col("engagements")
    return filter_split(scored, TEST).agg(
        count("*").alias("test_minutes"),
        avg(F.abs(actual - col("predicted"))).alias("mean_error"),
        avg(F.abs(actual - col("previous_engagements"))).alias("baseline_mean_error"),
    )
