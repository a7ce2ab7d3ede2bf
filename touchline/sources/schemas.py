"""Explicit schemas for the input tables. Schemas are never inferred from files."""

MATCH_EVENTS = """
    event_id string, match_id string, event_type string, team_id int, player_id string,
    game_minute int, metadata string, ts timestamp"""

ENGAGEMENT_EVENTS = """
    event_id string, match_id string, user_id string, session_id string, engagement_type string,
    engagement_subtype string, related_game_event_id string, game_minute int, device_type string,
    platform string, country_code string, content string, metadata string, ts timestamp"""

ACTIVE_SESSIONS = """
    match_id string, user_id string, session_id string, device_type string, platform string,
    country_code string, joined_at timestamp, last_heartbeat timestamp, left_at timestamp,
    total_watch_time_seconds bigint, engagement_count bigint"""

API_EVENTS = """
    event_id string, ts timestamp, endpoint string, method string, status_code int,
    response_time_ms bigint, request_size_bytes bigint, response_size_bytes bigint,
    user_agent string, ip_address string, user_id string, session_id string, extra string"""

REQUESTS = "request_id bigint, received_at timestamp, body string"

TOPIC_RECORDS = """
    topic string, partition_id bigint, record_offset bigint, ts timestamp, record_key binary,
    record_value binary, headers string"""

CONSUMER_FLUSHES = """
    flush_id bigint, topic string, partition_id bigint, first_offset bigint, last_offset bigint,
    flushed_at timestamp, outcome string, duration_ms bigint"""

SERVICE_LOGS = "line_id bigint, instance string, line string"

SENDER_CALLS = """
    call_id bigint, match_id string, endpoint string, sent_at timestamp, event_count int,
    status_code int, latency_ms double"""

ROSTER_FILES = (
    "file_id bigint, match_id string, team_id int, team_name string, csv_text string"
)

METRIC_SAMPLES = "metric string, labels string, ts timestamp, sample_value double"

DASHBOARD_QUERIES = """
    dashboard string, panel string, legend string, kind string, metric string, filter_label string,
    filter_pattern string, group_label string, span_seconds int, quantile_level double,
    divisor_metric string, factor double, fallback double, now_only boolean"""

BY_TABLE = {
    "match_events": MATCH_EVENTS,
    "engagement_events": ENGAGEMENT_EVENTS,
    "active_sessions": ACTIVE_SESSIONS,
    "api_events": API_EVENTS,
    "match_requests": REQUESTS,
    "engagement_requests": REQUESTS,
    "topic_records": TOPIC_RECORDS,
    "consumer_flushes": CONSUMER_FLUSHES,
    "service_logs": SERVICE_LOGS,
    "sender_calls": SENDER_CALLS,
    "roster_files": ROSTER_FILES,
    "metric_samples": METRIC_SAMPLES,
    "service_samples": METRIC_SAMPLES,
    "dashboard_queries": DASHBOARD_QUERIES,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return [column.split()[0] for column in schema.split(",")]
