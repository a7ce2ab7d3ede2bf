"""Tests for detecting and repairing rollup drift. All data corruption here is simulated."""

import pytest
from pyspark.sql import functions as F

from tests.builders import NOW, at, write_input_file, make_dataframe
from tests.compare import assert_rows_equal, rows
from touchline.catalog import JOBS
from touchline.operators.bitmaps import MINUTE_AUDIENCES, audience_totals
from touchline.operators.drift import rollup_drift
from touchline.operators.rollups import BY_DEVICE, BY_TYPE
from touchline.sources import upkeep
from touchline.sources.layouts import ENGAGEMENT_EVENTS
from touchline.sources.tables import Batch
from touchline.streaming import repairs
from touchline.streaming.loading import make_insert_handler
from touchline.streaming.rebuilds import UnsafeRebuildError
from touchline.streaming.rollups import ROLLUP_TABLES

DAY = 86_400
TODAY, YESTERDAY = 20250531, 20250530


def make_engagements_df(spark, *values):
    return make_dataframe(
        spark, "engagement_events", "user_id engagement_type ts", *values
    ).coalesce(1)


def totals(store):
    counts = (
        store.table(layout).read().agg(F.sum("engagement_count"))
        for layout in ROLLUP_TABLES
    )
    return [count.first()[0] for count in counts]


def test_drift_is_detected_per_key_and_expired_rows_do_not_count_as_drift(spark):
    rollup_input_rows = [("a", "share", at(-days * DAY)) for days in (0, 1, 2, 4, 4)]
    stored_rows = [("a", "share", at(0)), ("a", "click", at(-DAY))]
    stored_rows += [("a", "share", at(-days * DAY)) for days in (3, 4, 5)]
    rollups = {
        BY_TYPE.layout.name: BY_TYPE.partials(
            make_engagements_df(spark, *rollup_input_rows)
        )
    }
    report = rollup_drift(
        rollups, make_engagements_df(spark, *stored_rows), expired_through=20250527
    )
    assert_rows_equal(
        report.drop("rollup_name"),
        [
            (20250531, 1, 1, 1, 0, "sound"),
            (20250530, 1, 1, 2, 2, "drifted"),
            (20250529, 1, 0, 1, 1, "drifted"),
            (20250528, 0, 1, 1, 1, "drifted"),
            (20250527, 2, 1, 1, 1, "aged"),
            (20250526, 0, 1, 1, 1, "beyond_repair"),
        ],
    )


def test_repair_fixes_retained_partitions_and_preserves_expired_history(spark, store):
    timestamps = [
        at(-100 * DAY),
        at(-30 * DAY - 1),
        at(-30 * DAY + 1),
        at(-DAY),
        at(-DAY),
        at(0),
    ]
    batch_df = make_engagements_df(
        spark, *((str(n % 5), "share", ts) for n, ts in enumerate(timestamps))
    )
    insert = make_insert_handler(ENGAGEMENT_EVENTS, store)
    insert(batch_df, Batch("consumer-1", 0))
    upkeep.expire(store.table(ENGAGEMENT_EVENTS), NOW)
    rollup_table = store.table(BY_TYPE.layout)
    rollup_table.append(rollup_table.read([TODAY]))
    store.table(MINUTE_AUDIENCES).drop([YESTERDAY])

    report = JOBS["rollup_audit"](spark, store.root, repair=True)
    assert_rows_equal(
        report.filter("verdict NOT IN ('sound', 'aged')").drop("cells", "wrong_cells"),
        [
            (BY_TYPE.layout.name, TODAY, 2, 1, "repaired"),
            (MINUTE_AUDIENCES.name, YESTERDAY, 0, 2, "repaired"),
        ],
    )
    insert(batch_df, Batch("consumer-1", 0))
    assert totals(store) == [6] * 4
    assert rows(audience_totals(store.table(MINUTE_AUDIENCES).read())) == [
        ("m", 0, 6, 5)
    ]


def test_imported_store_is_synced_before_repair(spark, inbox, store):
    write_input_file(inbox, "engagement_events", [{"user_id": "a"}, {"user_id": "b"}])
    JOBS["maintain_engagement_rollups"](spark, inbox, out_dir=store.root)
    with pytest.raises(FileNotFoundError, match="no engagements"):
        JOBS["rollup_audit"](spark, store.root, repair=True)
    store.table(BY_DEVICE.layout).drop([TODAY])
    report = JOBS["rollup_audit"](spark, inbox, out_dir=store.root, repair=True)
    assert rows(report, "verdict") == [("repaired",), *[("sound",)] * 3]
    assert totals(store) == [2] * 4
    with pytest.raises(UnsafeRebuildError, match="imported apart"):
        JOBS["rollup_audit"](spark, store.root, repair=True)


def test_repair_raises_on_partially_committed_batch(spark, store):
    batch_df = make_engagements_df(spark, ("a", "share", at(0)))
    store.table(ENGAGEMENT_EVENTS).append(batch_df, Batch("consumer-1", 0))
    with pytest.raises(UnsafeRebuildError, match="within a batch"):
        repairs.repair_rollups(store, store.root)


def test_batch_committed_during_repair_is_not_lost(spark, store, monkeypatch):
    batch_df = make_engagements_df(spark, ("a", "share", at(0)))
    table = store.table(BY_TYPE.layout)
    make_insert_handler(ENGAGEMENT_EVENTS, store)(batch_df, Batch("consumer-1", 0))
    table.drop([TODAY])

    def rewrite_after_concurrent_append(*args, original_rewrite=table.rewrite):
        table.append(BY_TYPE.partials(batch_df.union(batch_df)), Batch("consumer-1", 1))
        original_rewrite(*args)

    monkeypatch.setattr(table, "rewrite", rewrite_after_concurrent_append)
    with pytest.raises(UnsafeRebuildError, match="during its repair"):
        repairs.repair_rollups(store, store.root)
    assert rows(table.read(), "engagement_count") == [(2,)]
