"""Throughput counter rates, updated incrementally as metric samples arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.operators import monitoring
from touchline.operators.monitoring import SHORT_SPAN
from touchline.operators.series import (
    compute_counter_increases,
    get_covered_eval_times,
    select_series,
)
from touchline.operators.shaping import last_revision
from touchline.sources import upkeep
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming.jobs import Job

THROUGHPUT_COUNTERS = (
    monitoring.EVENTS_INGESTED_METRIC,
    monitoring.ENGAGEMENTS_INGESTED_METRIC,
    monitoring.MESSAGES_PRODUCED_METRIC,
)

_KEY = ["metric", "eval_at"]

COUNTER_RATES = Layout(
    "counter_rates",
    "metric string, eval_at timestamp, per_second double, series_count bigint, revision bigint",
    by_day("eval_at"),
    order=("metric", "eval_at"),
    merge=partial(last_revision, key=_KEY, revision="revision"),
)

_SAMPLES = Layout(
    "counter_rate_samples",
    "metric string, series string, ts timestamp, sample_value double",
    by_day("ts"),
    order=("ts",),
)


def maintain_counter_rates(
    samples: DataFrame, store: Store, metrics: Sequence[str] = THROUGHPUT_COUNTERS
) -> Job:
    """Maintain ``COUNTER_RATES``: each metric's one-minute rate, summed over its series.

    Evaluation times affected by a batch are recomputed from all surrounding samples, so a late
    sample is ordered by event time and cannot be mistaken for a counter reset.
    """
    rates_table = store.table(COUNTER_RATES)
    samples_table = store.table(_SAMPLES)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(select_series(batch_df)) as new_samples:
            window_samples = upkeep.read_by_keys_and_time(
                samples_table, new_samples, ["metric"], SHORT_SPAN
            ).unionByName(new_samples)
            rates = monitoring.sum_rates(
                compute_counter_increases(window_samples, [SHORT_SPAN], now=None), _KEY
            )
            affected_keys = get_covered_eval_times(new_samples, SHORT_SPAN, ["metric"])
            updated_rates = rates.join(affected_keys, _KEY, "left_semi")
            rates_table.append(
                updated_rates.withColumn("revision", lit(batch.number)), batch
            )
            # Write the samples last so a retried batch does not read its own samples as history.
            samples_table.append(new_samples, batch)

    return Job(
        "follow_counter_rates",
        samples.filter(col("metric").isin(*metrics)),
        process_batch,
        store,
    )
