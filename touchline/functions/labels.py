"""Column expressions for metric series labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    from_json,
    length,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    substring,
    transform,
    try_element_at,
    when,
)

INFINITY = float("inf")

_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_labels(text: Column) -> Column:
    """Parse JSON labels into a map sorted by key, so equal label sets serialize identically."""
    return map_from_entries(
        sort_array(map_entries(from_json(text, "map<string,string>")))
    )


def get_label(name: Column | str) -> Column:
    """Return a label's value from the ``labels`` map column, or '' if it is missing."""
    return coalesce(try_element_at("labels", lit(name)), lit(""))


def format_labels() -> Column:
    """Format the ``labels`` map column as comma-separated ``name=value`` pairs."""
    pairs = transform(
        map_entries("labels"),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    return array_join(pairs, ",")


def in_status_class(status: Column, *first_digits: str) -> Column:
    """Return whether a status label has three characters and starts with one of the given digits."""
    return (length(status) == 3) & substring(status, 1, 1).isin(*first_digits)


def bucket_bound(le: Column) -> Column:
    """Parse a histogram's ``le`` label as a double, or null if it is neither numeric nor '+Inf'."""
    return when(le == "+Inf", INFINITY).when(
        le.rlike(_NUMBER_PATTERN), le.try_cast("double")
    )
