"""Register the stored tables and twelve analytics views for ad hoc SQL.

Each view is a SQL table function, and also a plain view that calls it without arguments::

    SELECT * FROM v_api_health
    SELECT * FROM v_engagement_rate(now => TIMESTAMP '2025-05-31 20:00:00Z', match_id => 'final')

Both reflect the data stored at query time. Spark inlines the functions, so the time and match
predicates are pushed down to the scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from touchline import sql
from touchline.functions.times import HOUR, SECOND, to_micros
from touchline.operators.audience import RATE_WINDOW, REGULATION_MINUTES
from touchline.operators.bitmaps import MINUTE_AUDIENCES
from touchline.operators.impact import FLAGGED_EVENTS, RESPONSE_WINDOW
from touchline.operators.rollups import BY_TYPE
from touchline.operators.sessions import HEARTBEAT_TIMEOUT
from touchline.operators.shaping import union_by_name
from touchline.sources import live_sql
from touchline.sources.fanout import run_concurrently
from touchline.sources.folders import Folder
from touchline.sources.inputs import is_exported
from touchline.sources.layouts import (
    ACTIVE_SESSIONS,
    API_EVENTS,
    ENGAGEMENT_EVENTS,
    SESSION_VERSIONS,
    STORED_TABLES,
    Layout,
)
from touchline.sources.schemas import column_names
from touchline.sources.store import Store
from touchline.sources.versions import SESSION_COLUMNS, SESSION_KEY, VERSION_ORDER
from touchline.vocabulary import KNOWN_DEVICES

_EMPTY_ID_MESSAGE = "match id must not be empty"


class View(NamedTuple):
    """A view's schema, primary measure, source tables and lookback window."""

    columns: str
    measure: str
    tables: tuple[str, ...]
    span: timedelta | None = None
    time: str = "ts"

    @property
    def subject(self) -> str | None:
        """The leading dimension column (``match_id`` or ``endpoint``), if any."""
        first_col = column_names(self.columns)[0]
        return first_col if first_col in ("match_id", "endpoint") else None


_last_hour_view = partial(View, tables=("api_events",), span=HOUR)

VIEWS = {
    "v_request_rate": _last_hour_view(
        "endpoint string, total_requests bigint, requests_per_second double",
        "total_requests",
    ),
    "v_error_rate": _last_hour_view(
        "endpoint string, total_requests bigint, error_count bigint, error_rate_percent double",
        "total_requests",
    ),
    "v_response_times": _last_hour_view(
        """endpoint string, total_requests bigint, avg_ms double, p50_ms double, p95_ms double,
        p99_ms double, max_ms bigint""",
        "total_requests",
    ),
    "v_api_health": _last_hour_view(
        """total_requests bigint, success_2xx bigint, redirect_3xx bigint, client_error_4xx bigint,
        server_error_5xx bigint, error_rate_percent double, avg_response_ms double,
        p95_response_ms double""",
        "total_requests",
    ),
    "v_slow_endpoints": _last_hour_view(
        """endpoint string, method string, request_count bigint, avg_ms double, max_ms bigint,
        slow_rank int""",
        "request_count",
    ),
    "v_concurrent_viewers": View(
        "match_id string, concurrent_viewers bigint, "
        + ", ".join(f"{device}_viewers bigint" for device in KNOWN_DEVICES),
        "concurrent_viewers",
        ("session_versions",),
        HEARTBEAT_TIMEOUT,
        "last_heartbeat",
    ),
    "v_engagement_rate": View(
        """match_id string, total_engagements bigint, unique_engaged_users bigint,
        engagements_per_user double, engagements_per_minute double""",
        "total_engagements",
        ("engagement_events",),
        RATE_WINDOW,
    ),
    "v_peak_engagement": View(
        """match_id string, game_minute int, total_engagements bigint, unique_users bigint,
        busy_rank int""",
        "total_engagements",
        ("minute_totals",),
    ),
    "v_engagement_distribution": View(
        "match_id string, engagement_type string, engagement_count bigint, percentage double",
        "engagement_count",
        ("type_counts",),
    ),
    "v_reaction_breakdown": View(
        "match_id string, reaction_type string, reaction_count bigint",
        "reaction_count",
        ("type_counts",),
    ),
    "v_game_event_impact": View(
        """match_id string, game_event_type string, game_minute int, engagement_triggered bigint,
        users_engaged bigint""",
        "engagement_triggered",
        ("match_events", "engagement_events"),
    ),
    "v_viewer_retention": View(
        """match_id string, game_minute int, active_users bigint, initial_users bigint,
        retention_pct double""",
        "active_users",
        ("engagement_events",),
    ),
}

_LATEST_SESSIONS_SQL = f"""
    SELECT {", ".join(SESSION_COLUMNS)} FROM (
        SELECT {", ".join(SESSION_KEY)}, newest.* FROM (
            SELECT {", ".join(SESSION_KEY)}, max(struct({", ".join(VERSION_ORDER)})) AS newest
            FROM session_versions GROUP BY ALL
        )
    )"""

_ROLLUP_QUERIES = {
    "type_counts": f"SELECT * FROM {BY_TYPE.layout.name}",
    "minute_totals": f"""
        SELECT match_id, game_minute, sum(actions) AS engagement_count, sum(users) AS unique_users
        FROM (
            SELECT match_id, game_minute, sum(engagement_count) AS actions,
                bitmap_count(bitmap_or_agg(users)) AS users
            FROM {MINUTE_AUDIENCES.name} GROUP BY match_id, game_minute, bucket
        )
        GROUP BY ALL""",
}
_RAW_EVENT_QUERIES = {
    "type_counts": "SELECT *, 1L AS engagement_count FROM engagement_events",
    "minute_totals": """
        SELECT match_id, game_minute, count(*) AS engagement_count,
            count(DISTINCT user_id) AS unique_users
        FROM engagement_events GROUP BY ALL""",
}


def register_tables_and_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    match_id: str | None = None,
) -> list[str]:
    """Register the four stored tables and the twelve views, and return the view names.

    ``data_dir`` is an export or a store, whose tables may still be empty. ``active_sessions`` has
    one row per session. The as-of time defaults to ``now``, or to the query time if ``now`` is None.
    If ``match_id`` is set, all match-level tables and views are filtered to that match. Opening a
    store for the first time writes a zero-row file to each table, so it requires write access.
    """
    if match_id == "":
        raise ValueError(_EMPTY_ID_MESSAGE)
    if not Folder(spark, data_dir).has("."):
        raise FileNotFoundError(f"there is no folder {data_dir}")
    layouts = _register_stored_tables(Store(spark, data_dir), match_id)

    def register_view(name: str) -> None:
        spark.sql(
            _build_table_function_sql(
                name, layouts, "NULL" if now is None else to_timestamp_literal(now)
            )
        )
        _create_view(spark, name, f"SELECT * FROM {name}()")

    run_concurrently(spark, *(partial(register_view, name) for name in VIEWS))
    return list(VIEWS)


def compute_view_totals(spark: SparkSession, now: datetime) -> DataFrame:
    """Return each registered view's row count and measure total per match or endpoint at ``now``."""

    def summarize_view(name: str, view: View) -> DataFrame:
        return spark.sql(f"""
            SELECT {to_timestamp_literal(now)} AS as_of, '{name}' AS view_name,
                {view.subject or "''"} AS subject, count(*) AS row_count,
                sum({view.measure}) AS total
            FROM {name}(now => {to_timestamp_literal(now)}) GROUP BY ALL""")

    return union_by_name(
        *run_concurrently(
            spark, *(partial(summarize_view, *entry) for entry in VIEWS.items())
        )
    )


def to_timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL literal. Naive datetimes are rejected as machine-dependent."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP '{timestamp.astimezone(UTC).isoformat()}'"


def _register_stored_tables(store: Store, match_id: str | None) -> dict[str, Layout]:
    """Register the views' source tables and return the layouts of those the store maintains."""
    spark = store.spark
    maintained_tables = _get_maintained_tables(store)

    def register_table(name: str) -> None:
        if name in maintained_tables:
            query = live_sql.stored_table_sql(store, maintained_tables[name])
        else:
            query = live_sql.exported_table_sql(store.root, name)
        if match_id is not None and name != API_EVENTS.name:
            # Hex-encode the ID so it needs no SQL escaping.
            query = f"SELECT * FROM ({query}) WHERE match_id = string(X'{match_id.encode().hex()}')"
        _create_view(
            spark, "session_versions" if name == ACTIVE_SESSIONS.name else name, query
        )

    run_concurrently(
        spark,
        *(partial(register_table, name) for name in STORED_TABLES | maintained_tables),
    )
    count_queries = (
        _ROLLUP_QUERIES
        if MINUTE_AUDIENCES.name in maintained_tables
        else _RAW_EVENT_QUERIES
    )
    derived_views = {ACTIVE_SESSIONS.name: _LATEST_SESSIONS_SQL} | count_queries
    run_concurrently(
        spark, *(partial(_create_view, spark, *view) for view in derived_views.items())
    )
    return maintained_tables


def _get_maintained_tables(store: Store) -> dict[str, Layout]:
    """Return non-exported table layouts by name. Tables may be missing only if none is exported.

    Engagements without rollups, as in an export, are aggregated directly by the views.
    """

    def table_exists(layout: Layout) -> bool:
        return store.table(layout).exists()

    exported = {
        name for name in STORED_TABLES if is_exported(store.spark, store.root, name)
    }
    tables = {
        name: layout for name, layout in STORED_TABLES.items() if name not in exported
    }
    if (
        ACTIVE_SESSIONS.name in tables
        and table_exists(SESSION_VERSIONS)
        and not table_exists(ACTIVE_SESSIONS)
    ):
        tables[ACTIVE_SESSIONS.name] = SESSION_VERSIONS
    if exported and (
        missing := [name for name, layout in tables.items() if not table_exists(layout)]
    ):
        raise FileNotFoundError(f"{store.root} has no table {missing[0]}")
    rollups = (BY_TYPE.layout, MINUTE_AUDIENCES)
    has_engagements = ENGAGEMENT_EVENTS.name in exported or table_exists(
        ENGAGEMENT_EVENTS
    )
    if not has_engagements or all(map(table_exists, rollups)):
        tables |= {layout.name: layout for layout in rollups}
    return tables


def _build_table_function_sql(
    name: str, layouts: Mapping[str, Layout], default_time: str
) -> str:
    """Build the SQL statement that creates a view's table function."""
    view = VIEWS[name]
    filtered_ctes = (
        f"wanted_{table} AS (SELECT * FROM {table} WHERE {_build_filter_predicate(name, layouts.get(table))})"
        for table in view.tables
    )
    body = sql.query(name.removeprefix("v_")).format(
        window=to_micros(RESPONSE_WINDOW),
        flagged_events=FLAGGED_EVENTS,
        regular_minutes=REGULATION_MINUTES,
        **{table: f"wanted_{table}" for table in view.tables},
    )
    parameters = f"now TIMESTAMP DEFAULT {default_time}"
    empty_id_check = ""
    if view.subject == "match_id":
        parameters += ", match_id STRING DEFAULT NULL"
        # A separate branch rejects an empty ID even with no rows. It is optimised away otherwise.
        empty_id_check = f"""UNION ALL SELECT {", ".join("NULL" for _ in column_names(view.columns))}
            WHERE if({name}.match_id = '', raise_error('{_EMPTY_ID_MESSAGE}'), false)"""
    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE ({view.columns})
        RETURN WITH {", ".join(filtered_ctes)} SELECT * FROM (\n{body}\n) {empty_id_check}"""


def _build_filter_predicate(name: str, layout: Layout | None) -> str:
    """Build the SQL predicate that filters a source table by the view's arguments."""
    view, conditions = VIEWS[name], []
    if view.subject == "match_id":
        conditions.append(f"({name}.match_id IS NULL OR match_id = {name}.match_id)")
    if view.span is not None:
        now = f"coalesce({name}.now, current_timestamp())"
        window_start = f"{now} - INTERVAL {view.span // SECOND} SECONDS"
        conditions.append(f"{view.time} > {window_start}")
        if (
            layout is not None
            and (partitioning := layout.partitioning).source == view.time
        ):
            min_partition_key = live_sql.partition_key_sql(partitioning, window_start)
            conditions.append(f"{partitioning.name} >= {min_partition_key}")
    return " AND ".join(conditions)


def _create_view(spark: SparkSession, name: str, statement: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")
