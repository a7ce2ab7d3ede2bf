"""Jobs for model training, persistence, scoring and evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.models import dropoff, forecast, multipliers, personas, segments
from touchline.models.training import convergence_columns, save_and_reload
from touchline.sources.fanout import cached
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.store import Store

logger = logging.getLogger(__name__)

_INPUT_TABLES = ("match_events", "engagement_events")


def fit_event_multipliers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Jointly fit an engagement multiplier per major event type and a baseline per match.

    The baselines are written to ``match_baselines``, where ``settled`` indicates convergence.
    """
    store = Store(spark, out_dir)
    profiles = multipliers.match_profiles(*read_tables(spark, data_dir, *_INPUT_TABLES))
    profiles = store.save("match_profiles", profiles)
    fit = multipliers.fit_multipliers(profiles)
    if not fit.settled:
        logger.warning(
            "the event multipliers had not settled after %d steps", fit.steps
        )
    baselines = multipliers.match_baselines(profiles, fit)
    store.save("match_baselines", baselines.withColumn("settled", lit(fit.settled)))
    return multipliers.class_multipliers(profiles, fit)


def viewer_segments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Cluster viewers into five behavioural segments, summarised in ``segment_profiles``."""
    store = Store(spark, out_dir)
    profiles = segments.build_user_profiles(
        read_table(spark, data_dir, "engagement_events")
    )
    profiles = store.save("viewer_profiles", profiles)
    with cached(segments.deduplicate_profiles(profiles)) as distinct_profiles:
        assignments = segments.assign_segments(
            profiles, segments.fit_segments(distinct_profiles)
        )
    store.save("segment_profiles", segments.describe_segments(assignments))
    return assignments.drop("profile")


def persona_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_training_rows: int = personas.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict viewer personas from behaviour and write test accuracy to ``persona_quality``."""
    store = Store(spark, out_dir)
    examples = personas.build_user_examples(
        read_table(spark, data_dir, "engagement_events")
    )
    examples = store.save("persona_examples", examples)
    sample = store.save(
        "persona_sample", personas.sample_training_users(examples, max_training_rows)
    )
    labels = personas.get_training_personas(sample)
    fitted = personas.fit(sample, labels)
    model = save_and_reload(fitted, store.new_model_path("personas"))
    scored = store.save("persona_predictions", personas.score(examples, model))
    metrics = personas.quality(scored, labels[0] if labels else None)
    store.report(
        "persona_quality",
        metrics.withColumns(convergence_columns(fitted and fitted.stages[0])),
    )
    return scored


def engagement_forecast(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Forecast engagement per game minute and write the test error to ``forecast_quality``."""
    store = Store(spark, out_dir)
    examples = forecast.build_minute_examples(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )
    examples = store.save("forecast_examples", examples)
    model = save_and_reload(forecast.fit(examples), store.new_model_path("forecast"))
    scored = store.save("forecasts", forecast.score(examples, model))
    store.report("forecast_quality", forecast.quality(scored))
    return scored


def viewer_dropoff_model(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict viewer drop-off by minute 60 and write test metrics to ``dropoff_quality``."""
    store = Store(spark, out_dir)
    examples = dropoff.build_viewer_examples(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )
    examples = store.save("dropoff_examples", examples)
    fitted = dropoff.fit(examples)
    model = save_and_reload(fitted, store.new_model_path("dropoff"))
    scored = store.save("dropoff_risks", dropoff.score(examples, model))
    store.report(
        "dropoff_quality",
        dropoff.quality(scored).withColumns(convergence_columns(fitted)),
    )
    return scored
