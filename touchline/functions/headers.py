"""Helpers for topic record headers, in the format used by Spark's Kafka connector."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    conv,
    from_json,
    get,
    length,
    lit,
    lpad,
    struct,
    substring,
    transform,
    unbase64,
    unhex,
)


def make_headers(**values: Column) -> Column:
    """Build a headers array in argument order, encoding string values as UTF-8."""
    return array(
        *(
            _make_header(lit(name), value.cast("binary"))
            for name, value in values.items()
        )
    )


def headers_from_json(text: Column) -> Column:
    """Parse headers exported as a JSON array of keys and base64-encoded values."""
    parsed = from_json(text, "array<struct<key: string, value: string>>")
    return transform(
        parsed, lambda header: _make_header(header["key"], unbase64(header["value"]))
    )


def get_header_value(headers: Column, name: str) -> Column:
    """Return the binary value of the first header named ``name``, or null."""
    return get(F.filter(headers, lambda header: header["key"] == name), 0)["value"]


def get_header_byte(headers: Column, name: str) -> Column:
    """Return the first byte (unsigned) of the first non-empty header named ``name``, or null."""
    non_empty = F.filter(headers, lambda header: length(header["value"]) > 0)
    return conv(F.hex(substring(get_header_value(non_empty, name), 1, 1)), 16, 10).cast(
        "int"
    )


def one_byte(number: Column) -> Column:
    """Encode an integer from 0 to 255 as a single raw byte."""
    return unhex(lpad(F.hex(number), 2, "0"))


def _make_header(name: Column, value: Column) -> Column:
    return struct(name.alias("key"), value.alias("value"))
