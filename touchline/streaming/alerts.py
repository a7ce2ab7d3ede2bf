"""Raise alerts from streaming metric samples and correct them when late samples arrive.

State is stored in three tables: the samples, the evaluation times at which each rule is breached,
and the alerts. A batch evaluates only the times affected by its own samples. It then recomputes
only the alerts that overlap or adjoin those times, carrying over the portions outside that range
unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from touchline.functions.times import (
    EPOCH,
    timestamp_literal,
    floor_tick,
    ceil_tick,
    shift_time,
)
from touchline.operators import alerts
from touchline.operators.alerts import RULES, AlertRule
from touchline.operators.monitoring import LONG_SPAN
from touchline.operators.series import SCRAPE_INTERVAL, get_covered_eval_times
from touchline.operators.shaping import union_by_name
from touchline.sources import schemas, upkeep
from touchline.sources.fanout import cached
from touchline.sources.layouts import Layout, by_day
from touchline.sources.store import Store
from touchline.sources.tables import Batch
from touchline.streaming import corrections
from touchline.streaming.corrections import Clock
from touchline.streaming.jobs import Job

ALERT_STATES = corrections.changelog_layout(
    "alert_states",
    """alert string, active_at timestamp, fired_at timestamp, ended_at timestamp, state string,
    severity string""",
    "active_at",
    order=("alert", "active_at"),
)

_BREACHES = corrections.changelog_layout(
    "alert_breaches", "alert string, eval_at timestamp", "eval_at", order=("eval_at",)
)
_SAMPLES = Layout("alert_samples", schemas.METRIC_SAMPLES, by_day("ts"), order=("ts",))

# An inclusive range of evaluation times, in ticks (scrape intervals since the epoch).
TickRange = tuple[int, int]


class AlertMonitor:
    """Maintains ``ALERT_STATES`` up to the latest sample, capped at the current clock time.

    The table's high-water mark never decreases. A store must keep the rules it was created with.
    """

    def __init__(self, store: Store, clock: Clock, rules: Sequence[AlertRule] = RULES):
        self._store = store
        self._clock = clock
        self._rules = rules
        self._samples, self._breaches, self._states = map(
            store.table, (_SAMPLES, _BREACHES, ALERT_STATES)
        )

    def job(self, samples: DataFrame) -> Job:
        """Build the streaming job that ingests the samples."""
        return Job("follow_alerts", samples, self.take, self._store)

    def take(self, samples: DataFrame, batch: Batch) -> None:
        """Process a batch of samples, however late. Each step is safe to retry after a crash."""
        is_monitored = col("metric").isin([rule.metric for rule in self._rules])
        eval_tick = when(is_monitored, ceil_tick("ts", SCRAPE_INTERVAL))
        tick_aggs = (
            F.min(eval_tick),
            F.max(eval_tick),
            F.max(floor_tick("ts", SCRAPE_INTERVAL)),
        )
        first_tick, last_tick, latest_sample_tick = samples.agg(*tick_aggs).first()
        affected_range = None
        if first_tick is not None:
            with cached(samples.filter(is_monitored)) as new_samples_df:
                self._samples.append(new_samples_df, batch)
                self._evaluate(new_samples_df)
            affected_range = first_tick, last_tick + LONG_SPAN // SCRAPE_INTERVAL - 1
        if latest_sample_tick is not None:
            self._restate(affected_range, min(latest_sample_tick, self._now()))

    def advance(self) -> None:
        """Advance alert states to the current clock time, even if no sample is that recent."""
        self._restate(None, self._now())

    def read(self) -> DataFrame:
        """Read the current alert states, with corrections applied."""
        return corrections.read_current_state(self._states)

    def _now(self) -> int:
        return (self._clock() - EPOCH) // SCRAPE_INTERVAL

    def _evaluate(self, new_samples_df: DataFrame) -> None:
        """Update breaches at the evaluation times affected by new samples, including future ones."""
        eval_times_df = get_covered_eval_times(new_samples_df, LONG_SPAN)
        nearby_samples_df = upkeep.read_by_keys_and_time(
            self._samples, new_samples_df, [], LONG_SPAN
        )
        breaches_df = alerts.find_breaches(
            alerts.readings(nearby_samples_df, None, self._rules), self._rules
        )
        stored_df = upkeep.read_by_keys_and_time(self._breaches, eval_times_df, [])
        current_df, target_df = (
            df.join(eval_times_df, "eval_at", "semi") for df in (stored_df, breaches_df)
        )
        corrections.apply_corrections(self._breaches, current_df, target_df)

    def _restate(self, affected_range: TickRange | None, until_tick: int) -> None:
        """Recompute alerts around ``affected_range`` and from the high-water mark to ``until_tick``."""
        high_water_mark = corrections.get_high_water_mark(self._states)
        until_tick = max(until_tick, high_water_mark)
        ranges = [(high_water_mark + 1, until_tick)] + (
            [affected_range] if affected_range else []
        )
        clipped_ranges = [
            (start, min(end, until_tick))
            for start, end in ranges
            if start <= until_tick
        ]
        if not clipped_ranges:
            return
        first_tick = min(start for start, _ in clipped_ranges)
        last_tick = max(end for _, end in clipped_ranges)
        prev_eval_at = _tick_to_timestamp_col(first_tick - 1)
        next_eval_at = _tick_to_timestamp_col(last_tick + 1)
        run_start = col("active_at")
        run_end = col("last_breach_at")
        last_breach = coalesce(
            shift_time("ended_at", -SCRAPE_INTERVAL),
            _tick_to_timestamp_col(high_water_mark),
        )
        current_df = self.read().withColumn("last_breach_at", last_breach)
        current_df = current_df.filter(
            (run_start <= next_eval_at) & (run_end >= prev_eval_at)
        )
        breaches_df = corrections.read_current_state(self._breaches).filter(
            col("eval_at").between(
                _tick_to_timestamp_col(first_tick), _tick_to_timestamp_col(last_tick)
            )
        )
        segments = (
            current_df.filter(run_start <= prev_eval_at).select(
                "alert", run_start, prev_eval_at
            ),
            current_df.filter(run_end >= next_eval_at).select(
                "alert", next_eval_at, run_end
            ),
            breaches_df.select("alert", "eval_at", "eval_at"),
        )
        runs_df = alerts.merge_breach_runs(
            union_by_name(
                *(df.toDF("alert", "active_at", "last_breach_at") for df in segments)
            )
        )
        target_df = alerts.alert_states(
            runs_df, _tick_to_datetime(until_tick), self._rules
        )
        corrections.apply_corrections(self._states, current_df, target_df, until_tick)


def _tick_to_datetime(tick: int) -> datetime:
    return EPOCH + tick * SCRAPE_INTERVAL


def _tick_to_timestamp_col(tick: int) -> Column:
    return timestamp_literal(_tick_to_datetime(tick))
