"""Spark SQL queries. Table functions must be defined as SQL text, so view definitions live here."""

from importlib.resources import files


def query(name: str) -> str:
    """Load a SQL template by name. Names in braces are placeholders for tables and constants."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
