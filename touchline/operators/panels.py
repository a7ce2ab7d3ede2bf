"""Compute dashboard panels over the metric history in shared passes.

A panel consists of a few measures, and nearly every measure is a sum over series. Samples are
therefore scanned once per span rather than once per panel: each series is tagged with the measures
that select it, and one aggregation computes them all. A measure used by several dashboards is
computed once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    format_string,
    from_json,
    inline,
    lit,
    regexp_like,
    try_divide,
    unix_seconds,
    when,
)

from touchline.functions.labels import get_label, format_labels
from touchline.functions.times import DAY, HOUR, timestamp_literal
from touchline.operators.series import (
    LOOKBACK,
    SCRAPE_INTERVAL,
    bucket_quantiles,
    catalog,
    filter_finite_samples,
    compute_counter_increases,
    join_catalog_samples,
    values_over_time,
)
from touchline.operators.shaping import union_by_name, filter_trailing_window

# Use in place of a group-by label to keep each series separate.
EACH_SERIES = "*"

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Definitions are embedded in the query plan. Larger tables are rejected rather than truncated.
MAX_DEFINITIONS = 10_000

_PANEL_VALUES_SCHEMA = """dashboard string, panel string, legend string, label_value string,
    eval_at timestamp, value double"""


class SeriesSelector(NamedTuple):
    """Selects a metric's series, optionally those whose ``label`` fully matches ``pattern``."""

    metric: str
    label: str = ""
    pattern: str = ""


@dataclass(frozen=True)
class Measure:
    """A sum of current series values, or of rates if ``span`` is set, grouped by a label.

    The sum is divided by the sum of the ``per`` series, if any, and multiplied by ``scale``.
    ``buckets`` treats the series as a histogram instead. ``countdown`` treats values as deadlines
    in epoch seconds and reports the days remaining. A current value is at most ``lookback`` old.
    """

    of: tuple[SeriesSelector, ...]
    by: str = ""
    span: timedelta | None = None
    per: tuple[SeriesSelector, ...] = ()
    scale: float = 1.0
    buckets: bool = False
    countdown: bool = False
    lookback: timedelta = LOOKBACK


class PanelQuery(NamedTuple):
    """One entry in a panel's legend: a measure or a histogram quantile."""

    measure: Measure
    legend: str = ""
    quantile: float | None = None
    if_absent: float | None = None


class Panel(NamedTuple):
    """A group of queries displayed as time series or as current values."""

    title: str
    lines: Sequence[PanelQuery]
    over_time: bool


def parse_dashboards(definitions_df: DataFrame) -> dict[str, list[Panel]]:
    """Parse a ``dashboard_queries`` table into dashboards, with one query per distinct row."""
    rows = definitions_df.distinct().take(MAX_DEFINITIONS + 1)
    if len(rows) > MAX_DEFINITIONS:
        raise ValueError(f"there may be at most {MAX_DEFINITIONS} dashboard queries")
    dashboards: dict[str, list[Panel]] = {}
    for row in rows:
        level = row.quantile_level if row.kind == "quantile" else None
        query = PanelQuery(_parse_measure(row), row.legend, level, row.fallback)
        dashboards.setdefault(row.dashboard, []).append(
            Panel(row.panel, [query], not row.now_only)
        )
    return dashboards


def _parse_measure(row: Row) -> Measure:
    wildcards = {"*": ".*", "?": "."}
    pattern = "".join(
        wildcards.get(char) or re.escape(char) for char in row.filter_pattern
    )
    selector = SeriesSelector(row.metric, row.filter_label, pattern)
    span = timedelta(seconds=row.span_seconds)
    kind_options = {
        "current": {"lookback": span},
        "days_left": {"lookback": span, "countdown": True},
        "rate": {"span": span},
        "increase": {"span": span, "scale": row.factor * row.span_seconds},
        "quantile": {"span": span, "buckets": True},
        "ratio": {"span": span, "per": (selector._replace(metric=row.divisor_metric),)},
    }
    if row.kind not in kind_options:
        raise ValueError(f"panel {row.panel} has the unknown kind {row.kind!r}")
    return Measure(
        (selector,), row.group_label, **{"scale": row.factor} | kind_options[row.kind]
    )


def filter_dashboard_samples(
    samples_df: DataFrame,
    dashboards: Mapping[str, Sequence[Panel]],
    now: datetime,
    history: timedelta = HOUR,
) -> DataFrame:
    """Filter samples to the metrics and time range that :func:`compute_panels` needs.

    That function scans the samples once per type of calculation, so the result is worth persisting.
    """
    all_panels = (panel for panels in dashboards.values() for panel in panels)
    measures = {query.measure for panel in all_panels for query in panel.lines}
    metrics = {
        selector.metric for measure in measures for selector in measure.of + measure.per
    }
    max_lookback = max(
        (measure.span or measure.lookback for measure in measures), default=LOOKBACK
    )
    recent_df = filter_trailing_window(
        samples_df, "ts", history + max_lookback + SCRAPE_INTERVAL, now
    )
    return recent_df.filter(col("metric").isin(sorted(metrics)))


def compute_panels(
    samples_df: DataFrame,
    dashboards: Mapping[str, Sequence[Panel]],
    now: datetime,
    history: timedelta = HOUR,
) -> DataFrame:
    """Compute a ``value`` per ``dashboard``, ``panel``, ``legend``, ``label_value`` and ``eval_at``.

    A query with no data returns a single row at ``now``, with its ``if_absent`` value or null.
    """
    now -= (now - datetime.fromtimestamp(0, UTC)) % SCRAPE_INTERVAL
    measure_ids: dict[tuple[Measure, bool], int] = {}
    level_names: dict[float | None, str] = {None: ""}
    query_rows = [
        {
            "dashboard": dashboard,
            "panel": panel.title,
            "legend": query.legend,
            "number": measure_ids.setdefault(
                (query.measure, panel.over_time), len(measure_ids)
            ),
            "quantile": level_names.setdefault(
                query.quantile, f"level_{len(level_names)}"
            ),
            "if_absent": query.if_absent,
        }
        for dashboard, panels in dashboards.items()
        for panel in panels
        for query in panel.lines
    ]
    if not query_rows:
        return _create_literal_df(samples_df.sparkSession, [], _PANEL_VALUES_SCHEMA)
    levels = {name: level for level, name in level_names.items() if name}
    measure_groups: dict[tuple, dict[int, Measure]] = {}
    for (measure, over_time), measure_id in measure_ids.items():
        time_range = history if over_time else SCRAPE_INTERVAL
        group_key = (time_range, measure.span, measure.lookback, measure.buckets)
        measure_groups.setdefault(group_key, {})[measure_id] = measure
    values_df = union_by_name(
        *(
            _evaluate_measures(samples_df, measures, levels, now, time_range)
            for (time_range, *_), measures in measure_groups.items()
        )
    )
    queries_df = _create_literal_df(
        samples_df.sparkSession,
        query_rows,
        "dashboard string, panel string, legend string, number int, quantile string, "
        "if_absent double",
    )
    return queries_df.join(values_df, ["number", "quantile"], "left").select(
        "dashboard",
        "panel",
        "legend",
        coalesce("label_value", lit("")).alias("label_value"),
        coalesce("eval_at", timestamp_literal(now)).alias("eval_at"),
        coalesce("value", "if_absent").alias("value"),
    )


def _evaluate_measures(
    samples_df: DataFrame,
    measures: Mapping[int, Measure],
    levels: Mapping[str, float],
    now: datetime,
    history: timedelta,
) -> DataFrame:
    """Evaluate measures, keyed by ID, that share a time range and type of calculation."""
    first_measure = next(iter(measures.values()))
    terms = [
        {
            **selector._asdict(),
            "number": measure_id,
            "divides": is_denominator,
            "sum_by": measure.by,
            "scale": measure.scale / (DAY.total_seconds() if measure.countdown else 1),
            "countdown": measure.countdown,
            "is_ratio": bool(measure.per),
        }
        for measure_id, measure in measures.items()
        for is_denominator, selectors in ((False, measure.of), (True, measure.per))
        for selector in selectors
    ]
    # Safe to broadcast: the number of terms depends on the panel definitions, not on data volume.
    terms_df = broadcast(
        _create_literal_df(
            samples_df.sparkSession,
            terms,
            "metric string, label string, pattern string, number int, divides boolean, "
            "sum_by string, scale double, countdown boolean, is_ratio boolean",
        )
    )
    recent_df = filter_trailing_window(
        samples_df, "ts", history + (first_measure.span or first_measure.lookback), now
    )
    finite_df = filter_finite_samples(
        recent_df, sorted({term["metric"] for term in terms})
    )
    series_df = join_catalog_samples(
        _tag_series_by_term(catalog(finite_df), terms_df), finite_df
    )
    if first_measure.span is None:
        values_df = values_over_time(series_df, now, lookback=first_measure.lookback)
    else:
        values_df = compute_counter_increases(series_df, [first_measure.span], now)
    values_df = values_df.withColumnsRenamed(
        {"sample_value": "amount", "rate": "amount"}
    )
    in_range_df = filter_trailing_window(values_df, "eval_at", history, now)
    keys = ["number", "label_value", "eval_at"]
    if first_measure.buckets:
        histogram_keys = [*keys, "scale"]
        counts_df = in_range_df.groupBy(*histogram_keys, "le").agg(
            F.sum("amount").alias("observed")
        )
        wide_df = bucket_quantiles(counts_df, histogram_keys, levels)
        quantiles_df = wide_df.unpivot(
            histogram_keys, list(levels), "quantile", "value"
        )
        return quantiles_df.select(
            *keys, "quantile", (col("value") * col("scale")).alias("value")
        )
    amount = col("amount") - when(col("countdown"), unix_seconds("eval_at")).otherwise(
        0
    )
    numerator = F.sum(when(~col("divides"), amount * col("scale")))
    denominator = when(
        bool_or("is_ratio"), F.sum(when(col("divides"), amount))
    ).otherwise(1)
    return in_range_df.groupBy(*keys).agg(
        lit("").alias("quantile"), try_divide(numerator, denominator).alias("value")
    )


def _tag_series_by_term(catalog_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Join each series to the terms that select it, giving each pair its own series ID."""
    sum_by = col("sum_by")
    label_matches = regexp_like(
        get_label(col("label")), format_string(r"(?s)\A(%s)\z", "pattern")
    )
    return (
        catalog_df.join(terms_df, "metric")
        .filter(label_matches)
        .withColumns(
            {
                "series": concat_ws(" ", "series", "number", "divides"),
                "label_value": when(sum_by == EACH_SERIES, format_labels()).otherwise(
                    get_label(sum_by)
                ),
                "le": get_label("le"),
            }
        )
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from a single plan literal, so reading it needs no Python worker."""
    literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))
