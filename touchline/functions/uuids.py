"""Helpers for UUID strings. The canonical format is lowercase and hyphenated 8-4-4-4-12."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lower,
    lpad,
    md5,
    regexp_replace,
    substring,
    when,
)

_HYPHENATED_UUID_PATTERN = (
    "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
)


def canonical_uuid(text: Column) -> Column:
    """Normalize a hyphenated, plain hex, braced or URN UUID; return null for any other input."""
    return lower(
        when(text.rlike(rf"(?i)\A{_HYPHENATED_UUID_PATTERN}\z"), text)
        .when(
            text.rlike(rf"(?i)\A\{{{_HYPHENATED_UUID_PATTERN}\}}\z"),
            substring(text, 2, 36),
        )
        .when(
            text.rlike(rf"(?i)\Aurn:uuid:{_HYPHENATED_UUID_PATTERN}\z"),
            substring(text, 10, 36),
        )
        .when(
            text.rlike(r"(?i)\A[0-9a-f]{32}\z"),
            regexp_replace(text, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
        )
    )


def stable_uuid(row_id: Column, content: Column) -> Column:
    """Generate a deterministic version 8 UUID.

    It embeds all 64 bits of ``row_id``, so distinct row IDs never collide. The remaining digits
    are a hash of ``content``, which distinguishes sources with overlapping row IDs.
    """
    hex_digits = concat(
        substring(md5(content), 1, 14), lower(lpad(F.hex(row_id), 16, "0"))
    )
    return regexp_replace(
        hex_digits, "(.{8})(.{4})(.{3})(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
