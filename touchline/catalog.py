"""Registry of ready-to-run jobs, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.plans import (
    engagement,
    impact,
    ingest,
    live,
    matches,
    models,
    monitoring,
    service,
    sessions,
    storage,
    topics,
)

_MODULES = (
    ingest,
    topics,
    storage,
    live,
    matches,
    engagement,
    impact,
    sessions,
    service,
    monitoring,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
