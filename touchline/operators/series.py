"""Scraped metric series: current values, increases of counters, and quantiles of histograms.

A series is a metric with one set of labels. Figures over time are evaluated at every multiple of a
step since the epoch, each from the samples in the span that ends there, its start excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)

from touchline.functions.fence import pushdown_barrier
from touchline.functions.labels import INFINITY, bucket_bound, get_label, parse_labels
from touchline.functions.times import (
    timestamp_literal,
    floor_tick,
    to_micros,
    ceil_tick,
    tick_to_timestamp,
)
from touchline.operators.shaping import look_up, filter_trailing_window

SCRAPE_INTERVAL = timedelta(seconds=15)

# A series without a sample for this long has no current value.
LOOKBACK = timedelta(minutes=5)

# A stretch of a series is this many spans long, so one row in twelve is needed twice.
_SPANS_PER_CHUNK = 12

# Sums of extrapolated increases carry floating-point noise; a bucket this close has the rank.
_RANK_TOLERANCE = 1e-9

_RAW_SERIES_KEY = ["metric", "spelling"]


def filter_finite_samples(
    samples: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """The finite samples of some metrics, or of all, with their labels' text as ``spelling``."""
    if metrics is not None:
        samples = samples.filter(col("metric").isin(*metrics))
    # NaN sorts above infinity, so this drops it too.
    return samples.filter(F.abs("sample_value") < INFINITY).withColumnRenamed(
        "labels", "spelling"
    )


def catalog(finite: DataFrame) -> DataFrame:
    """Each metric and spelling once, with its ``labels`` as a map and the id of its ``series``.

    Parsing labels costs far more than a join, so it is done here and not for every sample.
    """
    return _with_series_id(finite.select(*_RAW_SERIES_KEY).distinct())


def join_catalog_samples(listed: DataFrame, finite: DataFrame) -> DataFrame:
    """The samples of the series in a :func:`catalog`, each with the catalog's columns."""
    return look_up(finite, listed, _RAW_SERIES_KEY, "inner").drop("spelling")


def select_series(
    samples: DataFrame, metrics: Sequence[str] | None = None, labels: Sequence[str] = ()
) -> DataFrame:
    """Finite samples with their ``series`` id, and a column for each label asked for."""
    finite = filter_finite_samples(samples, metrics)
    named = [get_label(name).alias(name) for name in labels]
    return join_catalog_samples(
        catalog(finite).select(*_RAW_SERIES_KEY, "series", *named), finite
    )


def get_latest_samples(
    samples: DataFrame, now: datetime, metrics: Sequence[str] | None = None
) -> DataFrame:
    """The newest finite sample of each series within the look-back and not after ``now``."""
    recent = filter_trailing_window(samples, "ts", LOOKBACK, now).filter(
        col("ts") <= timestamp_literal(now)
    )
    newest = (
        F.max("ts").alias("ts"),
        max_by("sample_value", "ts").alias("sample_value"),
    )
    spelled = (
        filter_finite_samples(recent, metrics).groupBy(*_RAW_SERIES_KEY).agg(*newest)
    )
    current = _with_series_id(spelled).groupBy("metric", "labels").agg(*newest)
    return current.withColumnRenamed("ts", "sampled_at")


def values_over_time(
    series: DataFrame,
    now: datetime,
    step: timedelta = SCRAPE_INTERVAL,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Each sample once for every instant ``eval_at`` at which it is its series' current value."""
    rows = _resample_with_forward_fill(
        series, _count_ticks(lookback, step), step, now
    ).filter("_evaluates")
    return rows.select(
        *series.columns, tick_to_timestamp(col("_tick"), step).alias("eval_at")
    )


def get_covered_eval_times(
    samples: DataFrame, span: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """The instants ``eval_at``, with repeats, that have a sample in the span ending at them."""
    tick = col("tick")
    return (
        samples.select(*by, ceil_tick("ts", SCRAPE_INTERVAL).alias("tick"))
        .distinct()
        .withColumn(
            "tick", explode(sequence(tick, tick + (span // SCRAPE_INTERVAL - 1)))
        )
        .select(*by, tick_to_timestamp(tick, SCRAPE_INTERVAL).alias("eval_at"))
    )


def compute_counter_increases(
    series: DataFrame,
    spans: Sequence[timedelta],
    now: datetime | None,
    step: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """The ``increase`` and ``rate`` of each counter, per ``span_seconds`` and ``eval_at``.

    Two samples are needed. A drop is a restart and counts as the new value. The growth between
    the first and last sample is extrapolated to the edges of the span; see :func:`_extrapolated`.
    Columns other than the time and the value are passed on.
    """
    widths = {int(span.total_seconds()): _count_ticks(span, step) for span in spans}
    rows = _resample_with_forward_fill(series, max(widths.values()), step, now)
    by_tick = Window.partitionBy("series", "_stretch").orderBy("_tick")
    fresh = col("_tick") == col("_own_tick")
    first_at = when(fresh, col("_first_at"))
    gain = col("_entry_gain") + col("_inner_gain")

    def summary(seconds: int, width: int) -> Column:
        frame = by_tick.rangeBetween(1 - width, 0)
        # What the first sample gained, it gained before the span.
        earlier_gain = min_by("_entry_gain", first_at).over(frame)
        return struct(
            lit(seconds).alias("span_seconds"),
            (F.sum(when(fresh, col("_samples"))).over(frame) - 1).alias("gaps"),
            F.min(first_at).over(frame).alias("first_at"),
            unix_micros("ts").alias("last_at"),
            min_by("_first_value", first_at).over(frame).alias("first_value"),
            (F.sum(when(fresh, gain)).over(frame) - earlier_gain).alias("growth"),
        )

    passed_on = [name for name in series.columns if name not in ("ts", "sample_value")]
    eval_at = tick_to_timestamp(col("_tick"), step).alias("eval_at")
    return (
        rows.withColumn("_spans", array(*(summary(*each) for each in widths.items())))
        .filter("_evaluates")
        .select(*passed_on, eval_at, inline("_spans"))
        .filter("last_at > first_at")
        .select(
            *passed_on,
            "span_seconds",
            "eval_at",
            _extrapolated_increase().alias("increase"),
        )
        .withColumn("rate", col("increase") / col("span_seconds"))
    )


def bucket_quantiles(
    buckets: DataFrame, keys: Sequence[str], levels: Mapping[str, Column | float]
) -> DataFrame:
    """Quantiles per key from cumulative buckets: rows of the keys, ``le`` and ``observed``.

    A key without the '+Inf' bucket has no row, and one without observations has nulls.
    """
    quantiles = (bucket_quantile(level).alias(name) for name, level in levels.items())
    return (
        normalize_histograms(buckets, keys, col("le"))
        .groupBy(*keys)
        .agg(F.max("bound").alias("bound"), *quantiles)
        .filter(col("bound") == INFINITY)
        .drop("bound")
    )


def normalize_histograms(
    buckets: DataFrame, keys: Sequence[str], le: Column
) -> DataFrame:
    """Add each bucket's ``bound``, the count ``reached`` there, and its histogram's ``total``.

    Counts are raised so that they never fall as the bound rises. Rows whose bound is unreadable
    stay, but count for nothing.
    """
    histogram = Window.partitionBy(*keys)
    most = F.max(when(col("bound").isNotNull(), col("observed")))
    return buckets.withColumn("bound", bucket_bound(le)).withColumns(
        {
            "reached": most.over(histogram.orderBy("bound")),
            "total": most.over(histogram),
        }
    )


def bucket_quantile(level: Column | float) -> Column:
    """An aggregate over one of :func:`as_histograms`: null without observations or '+Inf' bucket.

    The quantile is interpolated in the first bucket that reaches its rank; in the '+Inf' bucket it
    is the greatest finite bound.
    """
    bound = col("bound")
    reached = col("reached")
    rank = col("total") * level
    holds_rank = reached >= rank * (1 - _RANK_TOLERANCE)
    upper, upper_count = (F.min(when(holds_rank, c)) for c in (bound, reached))
    lower, lower_count = (
        coalesce(F.max(when(~holds_rank, c)), lit(0.0)) for c in (bound, reached)
    )
    beyond_rank = greatest(upper_count - F.max(rank), lit(0.0))
    inside = upper - (upper - lower) * try_divide(
        beyond_rank, upper_count - lower_count
    )
    value = when(upper == INFINITY, F.max(when(bound < INFINITY, bound))).otherwise(
        inside
    )
    return when((F.max("total") > 0) & (F.max(bound) == INFINITY), value)


def _with_series_id(rows: DataFrame) -> DataFrame:
    digest = base64(unhex(sha2(to_json(struct("metric", "labels")), 256)))
    parsed = rows.withColumn("labels", parse_labels(col("spelling"))).withColumn(
        "series", digest
    )
    return parsed.select(*rows.columns, pushdown_barrier("labels", "series"))


def _count_ticks(span: timedelta, step: timedelta) -> int:
    if span < step or span % step:
        raise ValueError(f"a span of {span} is not a multiple of the step, {step}")
    return span // step


def _counter_delta(in_order: WindowSpec, value: str) -> Column:
    """What a counter gained from the row before up to ``value``; a drop is a restart from zero."""
    now = col(value)
    before = lag("sample_value").over(in_order)
    return when(now < before, now).otherwise(zeroifnull(now - before))


def _downsample_to_ticks(stretched: DataFrame) -> DataFrame:
    """The last sample of each tick in a stretch, with a summary of all the tick's samples.

    From here on, a series has few rows however densely it was sampled.
    """
    in_order = Window.partitionBy("series", "_stretch", "_own_tick").orderBy("ts")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        stretched.withColumns(
            {
                "_is_last": lead("ts").over(in_order).isNull(),
                "_samples": row_number().over(in_order),
                "_first_at": unix_micros(first("ts").over(so_far)),
                "_first_value": first("sample_value").over(so_far),
                "_inner_gain": _counter_delta(in_order, "sample_value"),
            }
        )
        .withColumn("_inner_gain", F.sum("_inner_gain").over(so_far))
        .filter("_is_last")
    )


def _resample_with_forward_fill(
    series: DataFrame, width: int, step: timedelta, now: datetime | None
) -> DataFrame:
    """A row per series and ``_tick``; a tick without samples repeats the last, up to ``width``.

    A series is cut into stretches of time that are sorted apart, however long its history. Rows
    that reach into a stretch from the one before are copied to it, without ``_evaluates``. One
    shuffle by series and stretch serves every window, here and in the callers.
    """
    length = width * _SPANS_PER_CHUNK
    own, tick = col("_own_tick"), col("_tick")
    stretches = sequence(floor(own / length), floor((own + (width - 1)) / length))
    in_order = Window.partitionBy("series", "_stretch").orderBy(own)
    evaluates = floor(tick / length) == col("_stretch")
    if now is not None:
        evaluates &= tick <= floor_tick(timestamp_literal(now), step)
    stretched = (
        series.withColumn("_own_tick", ceil_tick("ts", step))
        .withColumn("_stretch", explode(stretches))
        .repartition("series", "_stretch")
    )
    return (
        _downsample_to_ticks(stretched)
        .withColumns(
            {
                "_entry_gain": _counter_delta(in_order, "_first_value"),
                "_until": least(lead(own).over(in_order), own + width),
            }
        )
        .withColumn("_tick", explode(sequence(own, col("_until") - 1)))
        .withColumn("_evaluates", evaluates)
    )


def _extrapolated_increase() -> Column:
    """Growth, scaled from the sampled interval to the span.

    An edge 1.1 mean gaps away or more means that the series began or ended there, so the interval
    grows by only half a gap. It never grows back past the time when the counter was zero.
    """
    gaps = col("gaps")
    growth = col("growth")
    first_value = col("first_value")
    sampled = col("last_at") - col("first_at")
    end = unix_micros("eval_at")
    start = end - col("span_seconds").cast("bigint") * to_micros(timedelta(seconds=1))

    def extension(edge: Column) -> Column:
        return when(edge * gaps * 10 >= sampled * 11, sampled / gaps / 2).otherwise(
            edge
        )

    since_zero = when((growth > 0) & (first_value >= 0), sampled * first_value / growth)
    backwards = least(extension(col("first_at") - start), since_zero)
    return growth * ((sampled + backwards + extension(end - col("last_at"))) / sampled)
