"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from touchline.sources.schemas import BY_TABLE


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in BY_TABLE:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(query))


def collect_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, preserving row order, with UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    arrays = [table[name] for name in columns or table.column_names]
    return list(zip(*(array.to_pylist() for array in arrays), strict=True))


def rows(result, *columns):
    """Return the output of :func:`collect_tuples` in a deterministic order."""
    return sorted(collect_tuples(result, *columns), key=_sort_key)


def assert_tables_equal(actual, expected):
    """Assert that columns, types and rows match, within floating-point tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert_rows_equal(actual, collect_tuples(expected))


def assert_rows_equal(actual, expected):
    """Assert that the result contains exactly the expected tuples, in any order."""
    actual_rows = rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def within_sketch_error(estimate, truth):
    """Return whether an approximate distinct count is within 5% or 2 of the exact count."""
    return abs(estimate - truth) <= max(0.05 * truth, 2)


def count_processed_rows(df):
    """Sum the output row counts of all nodes in a collected DataFrame's executed plan."""
    return _sum_plan_metric(df, "numOutputRows")


def count_shuffled_rows(df):
    """Sum the shuffle records written in a collected DataFrame's executed plan."""
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def _sum_plan_metric(df, metric):
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _get_schema_signature(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row):
    non_floats = [repr(str(value)) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
