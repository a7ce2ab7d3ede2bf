"""JSON parsing with strict type validation.

``from_json`` is permissive: it coerces a number or an object into a string field. Messages must
match their declared types, so the few with a string that looks like another JSON type are parsed
a second time as variants, which preserve each value's JSON type.

A *schema* maps field names to ``TEXT``, ``INTEGER``, ``OBJECT`` (free-form, kept as a JSON string),
a nested schema, or a single-element list containing an array's element schema.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping
from functools import cache, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get_json_object,
    is_variant_null,
    json_array_length,
    left,
    length,
    lit,
    map_keys,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from touchline.functions.fence import pushdown_barrier

TEXT = "text"
INTEGER = "integer"
NUMBER = "number"
BOOLEAN = "boolean"
OBJECT = "object"

JsonSchema = Mapping[str, Any]

_SPARK_TYPES = {
    TEXT: StringType(),
    INTEGER: LongType(),
    NUMBER: DoubleType(),
    BOOLEAN: BooleanType(),
    OBJECT: StringType(),
}
_VARIANT_TYPES = dict.fromkeys(_SPARK_TYPES, VariantType())

# Type name prefixes returned by ``schema_of_variant`` for each JSON type.
_VARIANT_TYPE_NAMES = {
    TEXT: ("STRING",),
    INTEGER: ("BIGINT",),
    NUMBER: ("BIGINT", "DECIMAL", "DOUBLE"),
    BOOLEAN: ("BOOLEAN",),
    OBJECT: ("OBJECT",),
}

# Matches non-string JSON values that ``from_json`` has coerced to strings.
_NON_STRING_JSON_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|-?\d+(?:\.\d+)?(?:[Ee][-+]?\d+)?|"?-?Infinity"?)\z)'
)

_TYPE_DEFAULTS = {TEXT: "", INTEGER: 0, OBJECT: "{}"}

_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_messages(df: DataFrame, column: str, schema: JsonSchema) -> DataFrame:
    """Parse a JSON column with ``schema``, adding a ``message`` struct and a ``readable`` flag.

    Input is readable if it is JSON ``null``, or an object in which every schema field has its
    declared type, is null or is missing. Fields outside the schema are ignored.
    """
    parsed, readable = _build_parse_columns(column, json.dumps(schema))
    parsed_df = df.withColumn("message", parsed).withColumn("readable", readable)
    return parsed_df.select(*df.columns, pushdown_barrier("readable", "message"))


@cache
def _build_parse_columns(column: str, spelled_shape: str) -> tuple[Column, Column]:
    """Build the two :func:`parse_messages` columns, cached to avoid rebuilding per micro-batch."""
    schema = json.loads(spelled_shape)
    text = col(column).cast("string")
    message = col("message")
    is_null = ~text.startswith("{") & text.rlike(r"\A[ \t\r\n]*null[ \t\r\n]*\z")
    parsed = _parse_json(when(is_null, "{}").otherwise(text), schema, _SPARK_TYPES)
    # A string in an object field could also start with a brace, either literal or escaped.
    has_quoted_brace = text.contains('"{') | text.contains('"\\u007')
    variants = array(_parse_json(text, schema, _VARIANT_TYPES))
    readable = (
        when(message.isNull() | message[_CORRUPT_RECORD_COLUMN].isNotNull(), False)
        .when(
            ~has_quoted_brace & _all_leaves_match(message, schema, _is_plausible_type),
            True,
        )
        .otherwise(
            forall(
                variants,
                lambda struct: _all_leaves_match(struct, schema, _has_type_or_null),
            )
        )
    )
    return parsed, readable


def extract_fields(message: Column, schema: JsonSchema) -> dict[str, Column]:
    """Return a flat message's fields by name, defaulting null or missing ones to '', 0 or '{}'."""
    return {
        name: coalesce(message[name], lit(_TYPE_DEFAULTS[kind]))
        for name, kind in schema.items()
    }


def members(text: Column, field_types: Mapping[str, str]) -> Column:
    """Extract the given top-level members of a JSON object into a struct.

    Members that are missing or have a different JSON type are null; values are never coerced.
    Input that is not a JSON object is treated as having no members.
    """

    def to_typed_struct(parsed: Column) -> Column:
        values = [
            when(
                _has_type(parsed[name], kind), parsed[name].try_cast(_SPARK_TYPES[kind])
            ).alias(name)
            for name, kind in field_types.items()
        ]
        return when(parsed[_CORRUPT_RECORD_COLUMN].isNull(), F.struct(*values))

    return transform(
        array(_parse_json(text, field_types, _VARIANT_TYPES)), to_typed_struct
    )[0]


def extract_member(text: Column, name: str, kind: str) -> Column:
    """Extract one top-level member of a JSON object, using the same rules as :func:`members`."""
    return members(text, {name: kind})[name]


def has_members(text: Column) -> Column:
    """Return whether ``text`` is a non-empty JSON object. The result is never null."""
    entries = from_json(text, MapType(StringType(), StringType()), _STRICT_JSON_OPTIONS)
    return coalesce(array_size(map_keys(entries)) > 0, lit(False))


def extract_first_value(text: Column) -> Column:
    """Extract the leading JSON value, returning ``text`` unchanged if it has no trailing content.

    Re-serializing would round high-precision numbers and overflow very large ones to 'Infinity'.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(is_single_value, text).otherwise(get_json_object(text, "$"))


def append_json_member(document: Column, name: str, value: Column) -> Column:
    """Append raw JSON as a member of a non-empty ``to_json`` object; a null value is skipped.

    The value is inserted verbatim, since a round trip through a variant would turn 45.0 into 45.
    """
    prefix = left(document, length(document) - 1)
    return coalesce(concat(prefix, lit(f',"{name}":'), value, lit("}")), document)


def _parse_json(
    text: Column, schema: JsonSchema, leaf_types: Mapping[str, DataType]
) -> Column:
    return from_json(
        text,
        _schema(schema, leaf_types).add(_CORRUPT_RECORD_COLUMN, StringType()),
        _STRICT_JSON_OPTIONS,
    )


def _schema(schema: Any, leaf_types: Mapping[str, DataType]) -> Any:
    if isinstance(schema, list):
        return ArrayType(_schema(schema[0], leaf_types))
    if isinstance(schema, Mapping):
        return StructType(
            [StructField(name, _schema(schema[name], leaf_types)) for name in schema]
        )
    return leaf_types[schema]


def _all_leaves_match(
    value: Column, schema: Any, predicate: Callable[[Column, str], Column]
) -> Column:
    if isinstance(schema, list):
        return value.isNull() | forall(
            value, lambda element: _all_leaves_match(element, schema[0], predicate)
        )
    if isinstance(schema, Mapping):
        return reduce(
            operator.and_,
            (_all_leaves_match(value[key], schema[key], predicate) for key in schema),
        )
    return value.isNull() | predicate(value, schema)


def _is_plausible_type(value: Column, kind: str) -> Column:
    if kind == TEXT:
        return ~value.rlike(_NON_STRING_JSON_PATTERN)
    # Integers are the only type that ``from_json`` validates strictly.
    return value.startswith("{") if kind == OBJECT else lit(kind == INTEGER)


def _has_type_or_null(value: Column, kind: str) -> Column:
    return _has_type(value, kind) | is_variant_null(value)


def _has_type(value: Column, kind: str) -> Column:
    actual_type = schema_of_variant(value)
    return reduce(
        operator.or_,
        (actual_type.startswith(name) for name in _VARIANT_TYPE_NAMES[kind]),
    )
