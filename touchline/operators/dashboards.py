"""Definitions of the five monitoring dashboards, evaluated by :mod:`touchline.operators.panels`."""

from __future__ import annotations

from touchline.operators.monitoring import (
    API_PATH_PREFIX,
    CERTIFICATE_EXPIRY_METRIC,
    ENGAGEMENTS_INGESTED_METRIC,
    EVENTS_INGESTED_METRIC,
    LONG_SPAN,
    MESSAGE_SIZE_METRIC,
    MESSAGES_PRODUCED_METRIC,
    OPEN_CONNECTIONS_METRIC,
    PRODUCE_ERRORS_METRIC,
    QUERY_ERRORS_METRIC,
    REQUEST_DURATION_METRIC,
    REQUESTS_METRIC,
    SHORT_SPAN,
)
from touchline.operators.panels import (
    EACH_SERIES,
    QUANTILES,
    PanelQuery,
    Measure,
    Panel,
    SeriesSelector,
)

_NO_FILTER = ("", "")
_API_FILTER = ("path", f"{API_PATH_PREFIX}.*")
_SERVER_ERROR_FILTER = ("status", "5..")
_HTTP_ERROR_FILTER = ("status", "[45]..")


def _stat_panel(title: str, *queries: PanelQuery) -> Panel:
    return Panel(title, queries, over_time=False)


def _time_series_panel(title: str, *queries: PanelQuery) -> Panel:
    return Panel(title, queries, over_time=True)


def _total_line(
    metric: str, by: str = "", where: tuple[str, str] = _NO_FILTER
) -> PanelQuery:
    return PanelQuery(Measure((SeriesSelector(metric, *where),), by))


def _error_line(*selectors: SeriesSelector) -> PanelQuery:
    return PanelQuery(Measure(selectors), if_absent=0.0)


def _rate_line(
    metric: str, by: str = "", where: tuple[str, str] = _NO_FILTER, legend: str = ""
) -> PanelQuery:
    return PanelQuery(
        Measure((SeriesSelector(metric, *where),), by, SHORT_SPAN), legend
    )


def _mean_line(
    histogram: str, by: str = "", where: tuple[str, str] = _NO_FILTER
) -> PanelQuery:
    total, count = (
        SeriesSelector(f"{histogram}_{suffix}", *where) for suffix in ("sum", "count")
    )
    return PanelQuery(Measure((total,), by, LONG_SPAN, per=(count,)))


def _quantile_lines(
    histogram: str,
    *quantile_names: str,
    by: str = "",
    where: tuple[str, str] = _NO_FILTER,
) -> list[PanelQuery]:
    measure = Measure(
        (SeriesSelector(f"{histogram}_bucket", *where),), by, SHORT_SPAN, buckets=True
    )
    return [
        PanelQuery(measure, legend=name, quantile=QUANTILES[name])
        for name in quantile_names
    ]


def _health_line(job: str) -> PanelQuery:
    return _total_line("up", EACH_SERIES, ("job", job))


def _proxy_request_rate_line(component: str) -> PanelQuery:
    return _rate_line(f"proxy_{component}_requests_total", component)


def _proxy_latency_lines(component: str) -> list[PanelQuery]:
    return _quantile_lines(
        f"proxy_{component}_request_duration_seconds", "p95", by=component
    )


_PERCENTILES = ("p50", "p95", "p99")
_EVENT_RATE = _rate_line(EVENTS_INGESTED_METRIC, legend="events")
_ENGAGEMENT_RATE = _rate_line(ENGAGEMENTS_INGESTED_METRIC, legend="engagements")
_MESSAGE_RATE = _rate_line(MESSAGES_PRODUCED_METRIC, legend="messages")
_BACKEND_HEALTH_PANEL = _stat_panel(
    "Backend health", _total_line("proxy_server_up", EACH_SERIES)
)
_CERTIFICATE_EXPIRY_PANEL = _stat_panel(
    "Days left on certificates",
    PanelQuery(
        Measure(
            (SeriesSelector(CERTIFICATE_EXPIRY_METRIC),), EACH_SERIES, countdown=True
        )
    ),
)
_INGESTION_PANELS = (
    _stat_panel("Events ingested", _total_line(EVENTS_INGESTED_METRIC)),
    _stat_panel("Engagements ingested", _total_line(ENGAGEMENTS_INGESTED_METRIC)),
    _stat_panel("Events by type", _total_line(EVENTS_INGESTED_METRIC, "event_type")),
    _stat_panel(
        "Engagements by type",
        _total_line(ENGAGEMENTS_INGESTED_METRIC, "engagement_type"),
    ),
)

_OVERVIEW_PANELS = (
    _stat_panel("API health", _health_line("api")),
    _stat_panel("Consumer health", _health_line("consumer")),
    _stat_panel("Proxy health", _health_line("proxy")),
    _stat_panel("Store health", _health_line("store")),
    _stat_panel("Monitoring health", _health_line("monitor")),
    _stat_panel(
        "Errors in total",
        _error_line(
            SeriesSelector(PRODUCE_ERRORS_METRIC),
            SeriesSelector(QUERY_ERRORS_METRIC),
            SeriesSelector(REQUESTS_METRIC, *_SERVER_ERROR_FILTER),
        ),
    ),
    _time_series_panel(
        "Proxy requests per second by service", _proxy_request_rate_line("service")
    ),
    _time_series_panel(
        "API requests per second by path",
        _rate_line(REQUESTS_METRIC, "path", _API_FILTER),
    ),
    _time_series_panel("Messages per second", _MESSAGE_RATE),
    _time_series_panel("Rows ingested per second", _EVENT_RATE, _ENGAGEMENT_RATE),
    _time_series_panel("Proxy latency by service", *_proxy_latency_lines("service")),
    _time_series_panel(
        "API latency by path",
        *_quantile_lines(REQUEST_DURATION_METRIC, "p95", by="path", where=_API_FILTER),
    ),
    _time_series_panel(
        "Open connections by entry point",
        _total_line(OPEN_CONNECTIONS_METRIC, "entrypoint"),
    ),
    _BACKEND_HEALTH_PANEL,
    _CERTIFICATE_EXPIRY_PANEL,
)

_API_PANELS = (
    _time_series_panel(
        "Requests per second by path", _rate_line(REQUESTS_METRIC, "path", _API_FILTER)
    ),
    _time_series_panel(
        "Requests per second by instance", _rate_line(REQUESTS_METRIC, "instance")
    ),
    _time_series_panel(
        "Latency by path",
        *_quantile_lines(
            REQUEST_DURATION_METRIC, "p50", "p95", by="path", where=_API_FILTER
        ),
    ),
    _stat_panel(
        "Mean latency", _mean_line(REQUEST_DURATION_METRIC, EACH_SERIES, _API_FILTER)
    ),
    _stat_panel(
        "Failed requests",
        _error_line(SeriesSelector(REQUESTS_METRIC, *_HTTP_ERROR_FILTER)),
    ),
    _stat_panel("Producer errors", _error_line(SeriesSelector(PRODUCE_ERRORS_METRIC))),
    *_INGESTION_PANELS,
    _time_series_panel("Events per second", _EVENT_RATE),
    _time_series_panel("Engagements per second", _ENGAGEMENT_RATE),
)

_ERROR_PERCENT = Measure(
    (SeriesSelector(PRODUCE_ERRORS_METRIC),),
    span=LONG_SPAN,
    per=(SeriesSelector(MESSAGES_PRODUCED_METRIC),),
    scale=100.0,
)
_SIZES_PER_MINUTE = Measure(
    (SeriesSelector(f"{MESSAGE_SIZE_METRIC}_bucket"),),
    "le",
    SHORT_SPAN,
    scale=SHORT_SPAN.total_seconds(),
)
_PRODUCER_PANELS = (
    _stat_panel("Messages produced", _total_line(MESSAGES_PRODUCED_METRIC)),
    _stat_panel("Messages per second now", _MESSAGE_RATE),
    _stat_panel("Errors", _error_line(SeriesSelector(PRODUCE_ERRORS_METRIC))),
    _stat_panel(
        "Errors in percent of messages", PanelQuery(_ERROR_PERCENT, if_absent=0.0)
    ),
    _stat_panel("Mean message size", _mean_line(MESSAGE_SIZE_METRIC)),
    _stat_panel("Mean latency", _mean_line("produce_duration_seconds")),
    _time_series_panel(
        "Messages per second",
        _MESSAGE_RATE,
        _rate_line(MESSAGES_PRODUCED_METRIC, "instance", legend="by instance"),
    ),
    _time_series_panel("Bytes per second", _rate_line(f"{MESSAGE_SIZE_METRIC}_sum")),
    _time_series_panel(
        "Latency", *_quantile_lines("produce_duration_seconds", *_PERCENTILES)
    ),
    _time_series_panel(
        "Messages per minute up to each size", PanelQuery(_SIZES_PER_MINUTE)
    ),
    _time_series_panel(
        "Flow into the topics", _EVENT_RATE, _ENGAGEMENT_RATE, _MESSAGE_RATE
    ),
)

_STORE_PANELS = (
    _stat_panel("Health", _health_line("store")),
    _stat_panel("Query errors", _error_line(SeriesSelector(QUERY_ERRORS_METRIC))),
    _time_series_panel("Query errors per second", _rate_line(QUERY_ERRORS_METRIC)),
    *_INGESTION_PANELS,
    _time_series_panel("Rows ingested per second", _EVENT_RATE, _ENGAGEMENT_RATE),
    _time_series_panel(
        "Events per second by type", _rate_line(EVENTS_INGESTED_METRIC, "event_type")
    ),
    _time_series_panel(
        "Event latency",
        *_quantile_lines("event_ingest_duration_seconds", *_PERCENTILES),
    ),
    _time_series_panel(
        "Engagement latency",
        *_quantile_lines("engagement_ingest_duration_seconds", *_PERCENTILES),
    ),
)

_PROXY_PANELS = (
    _stat_panel("Requests", _total_line("proxy_entrypoint_requests_total")),
    _stat_panel(
        "Requests per second now", _rate_line("proxy_entrypoint_requests_total")
    ),
    _stat_panel(
        "Requests over TLS", _total_line("proxy_entrypoint_requests_tls_total")
    ),
    _stat_panel("Open connections", _total_line(OPEN_CONNECTIONS_METRIC)),
    _stat_panel(
        "Configuration reloads", _total_line("proxy_config_reloads_total", EACH_SERIES)
    ),
    _stat_panel(
        "Last successful reload",
        _total_line("proxy_config_last_reload_success", EACH_SERIES),
    ),
    _time_series_panel(
        "Requests per second by entry point", _proxy_request_rate_line("entrypoint")
    ),
    _time_series_panel("Latency by entry point", *_proxy_latency_lines("entrypoint")),
    _time_series_panel(
        "Requests per second by router", _proxy_request_rate_line("router")
    ),
    _time_series_panel("Latency by router", *_proxy_latency_lines("router")),
    _time_series_panel(
        "Requests per second by service", _proxy_request_rate_line("service")
    ),
    _time_series_panel("Latency by service", *_proxy_latency_lines("service")),
    _time_series_panel(
        "Bytes in per second",
        _rate_line("proxy_service_requests_bytes_total", "service"),
    ),
    _time_series_panel(
        "Bytes out per second",
        _rate_line("proxy_service_responses_bytes_total", "service"),
    ),
    _BACKEND_HEALTH_PANEL,
    _CERTIFICATE_EXPIRY_PANEL,
)

DASHBOARDS = {
    "overview": _OVERVIEW_PANELS,
    "api": _API_PANELS,
    "producer": _PRODUCER_PANELS,
    "store": _STORE_PANELS,
    "proxy": _PROXY_PANELS,
}
