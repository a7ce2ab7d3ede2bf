"""Reference DuckDB queries that the tests use to verify the output of some jobs."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named SQL statement, which queries a ``documents`` view."""
    return files(__name__).joinpath(f"{name}.sql").read_text()
