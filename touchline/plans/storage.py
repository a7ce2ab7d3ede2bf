"""Store-wide jobs: retention, auditing, and views for ad hoc SQL."""

from __future__ import annotations

import threading
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from touchline.operators import audit
from touchline.operators.shaping import union_by_name
from touchline.plans import EXPORT_TIME
from touchline.sources import upkeep
from touchline.sources.fanout import run_concurrently
from touchline.sources.inputs import is_exported, read_table
from touchline.sources.layouts import (
    ENGAGEMENT_EVENTS,
    SESSION_VERSIONS,
    STORED_TABLES,
    Layout,
)
from touchline.sources.store import Store
from touchline.sources.versions import SESSION_KEY
from touchline.streaming import feeds, repairs, sessions
from touchline.streaming.jobs import CATCH_UP, TriggerConfig
from touchline.streaming.rollups import ROLLUP_TABLES
from touchline.views import register_tables_and_views, compute_view_totals

# Target layout for the copy of each input table. The sessions copy retains every version.
_COPY_LAYOUTS = STORED_TABLES | {"active_sessions": SESSION_VERSIONS}
_TTL_LAYOUTS = (*STORED_TABLES.values(), SESSION_VERSIONS, sessions.TRACKED_SESSIONS)

# View names are shared across the SparkSession, so serialise access from concurrent jobs.
_VIEW_NAMES_LOCK = threading.Lock()

_INITIAL_VIEW_RESULTS = Layout(
    "first_view_answers",
    "as_of timestamp, view_name string, subject string, row_count bigint, total bigint",
)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Apply retention to the four stored tables and count retained and expired rows per partition.

    Operates on the tables in ``out_dir`` after ingesting new files from ``data_dir``; pass the
    store as both to apply retention only. Upserted and derived sessions also expire. Rollups are
    neither updated nor expired. Expired files written by this run are deleted, and other
    unreferenced directories are listed in ``unused_folders``.
    """
    store = Store(spark, out_dir)
    feeds.load(
        store,
        data_dir,
        *(feeds.create_copy_feed(*entry) for entry in _COPY_LAYOUTS.items()),
    )
    before = store.save(
        "rows_before_expiry", _get_partition_stats(store).drop("oldest")
    )
    _apply_retention(store, now)
    _vacuum_store(store)
    after = _get_partition_stats(store).withColumnsRenamed(
        {"rows": "rows_kept", "oldest": "oldest_kept"}
    )
    join_keys = ["table_name", "partition_key"]
    return (
        before.join(after, join_keys, "left")
        .fillna({"rows_kept": 0})
        .select(
            *join_keys,
            "rows_kept",
            (col("rows") - col("rows_kept")).alias("rows_expired"),
            "oldest_kept",
        )
    )


def store_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Load engagements, rollups and sessions, apply retention, and report counts per match.

    The retention step receives only the store path and the time. The loader then vacuums its own
    expired files, as a running consumer would.
    """
    store = Store(spark, out_dir)
    input_feeds = (
        feeds.ENGAGEMENT_ROWS,
        feeds.ENGAGEMENT_ROLLUPS,
        feeds.DERIVED_SESSIONS,
    )
    feeds.load(store, data_dir, *input_feeds, pace=pace)
    before = store.save("matches_before_expiry", _count_rows_and_sessions(store))
    _apply_retention(Store(spark, store.root), now)
    _vacuum_store(store)

    rollup_totals = union_by_name(
        *(
            store.table(layout).read().groupBy("match_id").sum("engagement_count")
            for layout in ROLLUP_TABLES
        )
    ).toDF("match_id", "total")
    match_totals = rollup_totals.groupBy("match_id").agg(
        F.min("total").alias("rollup_engagements")
    )
    after = _count_rows_and_sessions(store).toDF(
        "match_id", "rows_kept", "sessions_kept"
    )
    match_counts = match_totals.join(before, "match_id", "left").join(
        after, "match_id", "left"
    )
    return match_counts.fillna(0).select(
        "match_id",
        "rows_kept",
        (col("rows") - col("rows_kept")).alias("rows_expired"),
        "sessions_kept",
        (col("sessions") - col("sessions_kept")).alias("sessions_expired"),
        "rollup_engagements",
    )


def serve_sql_views(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORT_TIME,
    match_id: str | None = None,
) -> DataFrame:
    """Register the twelve analytics views for ``spark.sql`` and return their row counts."""
    count_sql = "SELECT '{0}' AS view_name, count(*) AS row_count FROM {0}"
    with _VIEW_NAMES_LOCK:
        views = register_tables_and_views(spark, data_dir, now, match_id)
        return union_by_name(
            *run_concurrently(
                spark, *(partial(spark.sql, count_sql.format(v)) for v in views)
            )
        )


def serve_live_views(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Register the twelve views once over a growing store and return totals at three as-of times.

    Rows up to 30 minutes before ``now`` are loaded, and the views are queried as of that time. The
    remaining rows are then loaded, and the views are queried as of ``now`` and 30 minutes later.
    Reruns on the same store reuse the initial results, because rows from the first load can no
    longer be identified.
    """
    store = Store(spark, out_dir)
    step = timedelta(minutes=30)
    first_load, second_load = feeds.split_feeds_at(now - step)
    feeds.load(store, data_dir, *first_load)
    initial_results = store.table(_INITIAL_VIEW_RESULTS)
    with _VIEW_NAMES_LOCK:
        register_tables_and_views(spark, store.root)
        if not initial_results.exists():
            initial_results.replace(compute_view_totals(spark, now - step))
        feeds.load(store, data_dir, *second_load)
        later_results = union_by_name(
            compute_view_totals(spark, now), compute_view_totals(spark, now + step)
        )
    return union_by_name(
        initial_results.read(), store.save("later_view_answers", later_results)
    )


def stored_data_audit(
    spark: SparkSession, data_dir: str, *, match_id: str | None = None
) -> DataFrame:
    """Audit stored engagements per match for duplicates, unknown values and broken references."""
    engagements = read_table(spark, data_dir, "engagement_events", match_id)
    # Event references are resolved against the events of all matches.
    return audit.stored_data_audit(
        engagements, read_table(spark, data_dir, "match_events")
    )


def rollup_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    repair: bool = False,
) -> DataFrame:
    """Reconcile the engagement rollups with the stored rows by day, optionally repairing drift.

    A store is audited in place. For an export, new files are first ingested into the store at
    ``out_dir``. With ``repair``, days that have drifted are recomputed; days with expired rows are
    left unchanged.
    """
    exported = is_exported(spark, data_dir, ENGAGEMENT_EVENTS.name)
    store = Store(spark, out_dir if exported else data_dir)
    return (repairs.repair_rollups if repair else repairs.audit_rollups)(
        store, data_dir
    )


def _apply_retention(store: Store, now: datetime) -> None:
    """Delete expired rows from every table that has a TTL. Rollups have no TTL."""
    expire_sessions = partial(upkeep.expire_merged, key=SESSION_KEY)
    run_concurrently(
        store.spark,
        *(
            partial(
                expire_sessions if table.layout.merge else upkeep.expire, table, now
            )
            for table in map(store.table, _TTL_LAYOUTS)
            if table.exists()
        ),
    )


def _vacuum_store(store: Store) -> None:
    tables = list(map(store.table, _TTL_LAYOUTS))
    for table in tables:
        table.vacuum(grace=timedelta(0))
    unused = pa.array(
        [folder for table in tables for folder in table.leftovers()], pa.string()
    )
    store.report(
        "unused_folders", store.spark.createDataFrame(pa.table({"folder": unused}))
    )


def _count_rows_and_sessions(store: Store) -> DataFrame:
    """Count the stored engagement ``rows`` and derived ``sessions`` per match."""
    engagements = store.table(ENGAGEMENT_EVENTS).read().select("match_id", "ts")
    tracked_sessions = (
        store.table(sessions.TRACKED_SESSIONS).read().select("match_id", "joined_at")
    )
    counts = count("ts").alias("rows"), count("joined_at").alias("sessions")
    return union_by_name(engagements, tracked_sessions).groupBy("match_id").agg(*counts)


def _get_partition_stats(store: Store) -> DataFrame:
    """Return the row count and oldest timestamp per partition of the four stored tables."""

    def get_table_stats(name: str) -> DataFrame:
        copy_table = store.table(_COPY_LAYOUTS[name])
        table = copy_table if copy_table.exists() else store.table(STORED_TABLES[name])
        partitioning = table.layout.partitioning
        return (
            table.read()
            .groupBy(partitioning.key().alias(partitioning.name))
            .agg(count("*").alias("rows"), F.min(partitioning.source).alias("oldest"))
            .select(lit(name), partitioning.key_text(), "rows", "oldest")
        )

    columns = ("table_name", "partition_key", "rows", "oldest")
    return union_by_name(
        *(get_table_stats(name).toDF(*columns) for name in STORED_TABLES)
    )
