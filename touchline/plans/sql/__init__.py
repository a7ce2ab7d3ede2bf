"""Simple DuckDB SQL reference queries that tests compare job output against.

Each ``<job>.sql`` reads views named after the input tables, in a session set to UTC. A placeholder
such as ``{{increases}}`` expands to the contents of ``steps/increases.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_statement(job: str) -> str:
    """Load a job's SQL statement, recursively expanding placeholders for shared steps."""
    template = _SQL_DIR.joinpath(f"{job}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_statement(f"steps/{match[1]}"), template
    )
