"""Strict parsing of text fields: a field decodes to null unless all of it is one valid value of its type.

Spark's parsers are more lenient. A cast accepts a truncated date such as ``2026-01``, and ``from_json`` stops after
the first value and returns partial results for malformed input. So each format is validated with a regex first.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from vialtrace.functions.arrays import bind_once

NESTED_TYPES = (ArrayType, MapType, StructType)

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TYPE_PATTERNS = {
    DateType(): DATE_PATTERN,
    TimestampType(): DATE_PATTERN
    + r"T\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d(?::?\d\d)?)",
    BooleanType(): "(?i:true|false)",
}

# Possessive quantifiers avoid backtracking, so a log of any length matches in linear time and constant stack space.
JSON_WHITESPACE = r"[ \t\r\n]*+"
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = (
    r'-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN|-?Infinity|"(?:NaN|-?Infinity)"'
)
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": "damaged",
}


def decode(text: Column, data_type: DataType) -> Column:
    """Parse a text field as ``data_type``, returning null if it is not a valid value of that type.

    Nested values are JSON and are never partially parsed: one mistyped or invalid inner value makes the
    whole field null. Nulls and missing keys are allowed, and unknown keys with scalar values are ignored.
    """
    if isinstance(data_type, NESTED_TYPES):
        return bind_once(text, lambda json_text: _decode_json(json_text, data_type))
    if data_type in TYPE_PATTERNS:
        text = _null_unless_matches(text, TYPE_PATTERNS[data_type])
    return text.try_cast(data_type)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _decode_json(text: Column, data_type: DataType) -> Column:
    """Parse JSON inside a wrapper object, since Spark only flags corrupt values (e.g. February 30) for structs."""
    wrapped = concat(
        lit('{"value":'), _null_unless_matches(text, _json_pattern(data_type)), lit("}")
    )
    parsed = from_json(
        wrapped,
        StructType().add("value", data_type).add("damaged", "string"),
        JSON_OPTIONS,
    )
    return bind_once(
        parsed, lambda result: when(result["damaged"].isNull(), result["value"])
    )


def _json_pattern(data_type: DataType) -> str:
    """Build a regex for the JSON form of ``data_type``. A regex suffices because the schema bounds the nesting depth."""
    match data_type:
        case ArrayType():
            pattern = (
                rf"\[{_comma_separated_pattern(_json_pattern(data_type.elementType))}\]"
            )
        case MapType():
            pattern = _object_pattern(
                [f"{JSON_STRING}{JSON_WHITESPACE}:{_json_pattern(data_type.valueType)}"]
            )
        case StructType():
            types_by_key = {
                re.escape(json.dumps(field.name, ensure_ascii=False)): field.dataType
                for field in data_type
            }
            unknown_member = f"(?!{'|'.join(types_by_key)}){JSON_STRING}{JSON_WHITESPACE}:{_nullable_pattern(f'{JSON_STRING}|{JSON_NUMBER}|true|false')}"
            pattern = _object_pattern(
                [
                    *(
                        f"{key}{JSON_WHITESPACE}:{_json_pattern(field_type)}"
                        for key, field_type in types_by_key.items()
                    ),
                    unknown_member,
                ]
            )
        case DateType() | TimestampType():
            pattern = f'"{TYPE_PATTERNS[data_type]}"'
        case BooleanType():
            pattern = "true|false"
        case NumericType():
            pattern = JSON_NUMBER
        case _:
            pattern = JSON_STRING
    return _nullable_pattern(pattern)


def _nullable_pattern(pattern: str) -> str:
    return f"{JSON_WHITESPACE}(?:{pattern}|null){JSON_WHITESPACE}"


def _object_pattern(member_patterns: list[str]) -> str:
    return (
        r"\{"
        + _comma_separated_pattern(f"{JSON_WHITESPACE}(?:{'|'.join(member_patterns)})")
        + r"\}"
    )


def _comma_separated_pattern(item_pattern: str) -> str:
    return f"(?:{item_pattern}(?:,{item_pattern})*+|{JSON_WHITESPACE})"
