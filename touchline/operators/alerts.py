"""Alert rules over the metric history. A rule fires once a breach lasts for its hold duration."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from touchline.functions.labels import in_status_class
from touchline.functions.times import DAY, timestamp_literal, floor_tick, shift_time
from touchline.operators.monitoring import (
    LONG_SPAN,
    PRODUCE_ERRORS_METRIC,
    REQUEST_DURATION_METRIC,
    REQUESTS_METRIC,
)
from touchline.operators.series import (
    SCRAPE_INTERVAL,
    normalize_histograms,
    bucket_quantile,
    compute_counter_increases,
    select_series,
)


@dataclass(frozen=True)
class AlertRule:
    """An alert on the five-minute increases of a counter. A value above ``threshold`` is a breach.

    ``measure`` aggregates the rows of one evaluation time. There is one row per ``label_value`` of
    the label ``by``, holding the sum (``observed``) and maximum (``greatest``) of its series'
    increases.
    """

    name: str
    metric: str
    measure: Callable[[], Column]
    threshold: float
    hold: timedelta
    by: str | None = None
    severity: str = "critical"


def server_error_share() -> Column:
    """Compute the 5xx error ratio from request counts grouped by status."""
    error_count = when(in_status_class(col("label_value"), "5"), col("observed"))
    return try_divide(F.sum(error_count), F.sum("observed"))


def p95() -> Column:
    """Compute the 95th percentile from histogram bucket counts grouped by upper bound."""
    return bucket_quantile(0.95)


def worst_series() -> Column:
    """Return the maximum increase of any single series."""
    return F.max("greatest")


_LATENCY_BUCKET_METRIC = f"{REQUEST_DURATION_METRIC}_bucket"

RULES = (
    AlertRule(
        "HighErrorRate",
        REQUESTS_METRIC,
        server_error_share,
        0.01,
        timedelta(minutes=5),
        by="status",
    ),
    AlertRule(
        "HighLatency",
        _LATENCY_BUCKET_METRIC,
        p95,
        0.5,
        timedelta(minutes=5),
        by="le",
        severity="warning",
    ),
    AlertRule(
        "ProducerErrors", PRODUCE_ERRORS_METRIC, worst_series, 0.0, timedelta(minutes=1)
    ),
)


def sustained_alerts(
    samples: DataFrame, now: datetime, rules: Sequence[AlertRule] = RULES
) -> DataFrame:
    """Return one row per run of consecutive breaches that reached its rule's hold duration."""
    return find_fired_alerts(readings(samples, now, rules), rules)


def readings(
    samples: DataFrame, now: datetime | None, rules: Sequence[AlertRule]
) -> DataFrame:
    """Compute the ``value`` of each ``alert`` at each ``eval_at``, in one pass for all rules."""
    labels = sorted({rule.by for rule in rules if rule.by})
    series = select_series(samples, [rule.metric for rule in rules], labels)

    def build_rule_entry(rule: AlertRule) -> Column:
        label_value = col(rule.by) if rule.by else lit("")
        entry = struct(lit(rule.name).alias("alert"), label_value.alias("label_value"))
        return when(col("metric") == rule.metric, entry)

    eval_keys = ["alert", "eval_at"]
    totals = (
        compute_counter_increases(series, [LONG_SPAN], now)
        .select(
            "eval_at",
            "increase",
            inline(array_compact(array(*map(build_rule_entry, rules)))),
        )
        .groupBy(*eval_keys, "label_value")
        .agg(F.sum("increase").alias("observed"), F.max("increase").alias("greatest"))
    )
    value = _lookup_rule_attribute(rules, lambda rule: rule.measure()).alias("value")
    return (
        normalize_histograms(totals, eval_keys, col("label_value"))
        .groupBy(*eval_keys)
        .agg(value)
    )


def find_breaches(evaluations: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Filter :func:`readings` to the rows above their rule's threshold."""
    return evaluations.filter(
        col("value") > _lookup_rule_attribute(rules, lambda rule: rule.threshold)
    )


def find_fired_alerts(evaluations: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return the breach runs in :func:`readings` that reached their rule's hold duration."""
    breaches = find_breaches(evaluations, rules).select(
        "alert", "eval_at", "eval_at", "value"
    )
    runs = merge_breach_runs(
        breaches.toDF("alert", "active_at", "last_breach_at", "peak_value")
    )
    runs = runs.select(
        "alert", "active_at", _fired_at(rules), "last_breach_at", "peak_value"
    )
    return runs.filter(col("fired_at").isNotNull())


def merge_breach_runs(intervals: DataFrame) -> DataFrame:
    """Merge each alert's ``active_at`` to ``last_breach_at`` intervals into contiguous runs.

    Intervals are merged within each day and then across days, so the window over a rule's full
    history holds only runs, not individual evaluations. Other columns are aggregated with max.
    """
    daily_runs = _merge_adjacent_runs(
        intervals.withColumn("day", floor_tick("active_at", DAY)), ["alert", "day"]
    )
    return _merge_adjacent_runs(daily_runs.drop("day"), ["alert"])


def alert_states(
    runs: DataFrame, now: datetime, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return the state as of ``now`` of each run from :func:`merge_breach_runs` up to that time.

    A run is 'pending' until it reaches the hold duration, and 'firing' from then on. It ends at the
    first evaluation without a breach: as 'resolved' if it had fired, otherwise as 'cancelled'.
    """
    next_eval_at = shift_time("last_breach_at", SCRAPE_INTERVAL)
    ended_at = when(next_eval_at <= timestamp_literal(now), next_eval_at).alias(
        "ended_at"
    )
    has_fired = col("fired_at").isNotNull()
    is_active = col("ended_at").isNull()
    state = when(is_active, when(has_fired, "firing").otherwise("pending"))
    return runs.select("alert", "active_at", _fired_at(rules), ended_at).withColumns(
        {
            "state": state.when(has_fired, "resolved").otherwise("cancelled"),
            "severity": _lookup_rule_attribute(rules, lambda rule: rule.severity),
        }
    )


def _fired_at(rules: Sequence[AlertRule]) -> Column:
    hold_ends_at = col("active_at") + _lookup_rule_attribute(
        rules, lambda rule: rule.hold
    )
    return when(hold_ends_at <= col("last_breach_at"), hold_ends_at).alias("fired_at")


def _lookup_rule_attribute(
    rules: Sequence[AlertRule], part: Callable[[AlertRule], object]
) -> Column:
    """Return ``part(rule)`` for the rule named in the ``alert`` column."""
    return coalesce(
        *(when(col("alert") == rule.name, lit(part(rule))) for rule in rules)
    )


def _merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("active_at")
    after_gap = col("active_at") > lag("last_breach_at").over(window) + SCRAPE_INTERVAL
    return (
        runs.withColumn("after_gap", after_gap)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("active_at").alias("active_at"),
            *(
                F.max(name).alias(name)
                for name in runs.columns
                if name not in (*keys, "active_at")
            ),
        )
        .drop("run")
    )
