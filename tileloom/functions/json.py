"""Strict parsing of JSON objects whose fields may have the wrong type.

Fields are parsed as VARIANT and cast only if they have the expected JSON type, so an invalid value
does not affect other fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def is_json_object(text: str, allow_infinity: bool = False) -> Column:
    """Check whether the text is exactly one JSON object. Never returns null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in
    an array and followed by a sentinel holding its hash, which is only the second element if nothing intervenes.
    """
    value = f"replace({text}, 'Infinity', '1e999')" if allow_infinity else text
    wrapped = (
        f"""concat('[', {value}, ',{{"end_of_text":"', xxhash64({text}), '"}}]')"""
    )
    parsed = f"from_json({wrapped}, 'ARRAY<STRUCT<end_of_text: STRING>>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"size(items) = 2 AND get(items, 0) IS NOT NULL AND get(items, 1).end_of_text = string(xxhash64({text}))"
    return expr(f"exists(array({parsed}), items -> {is_valid}) IS TRUE")


def json_int(value: str) -> Column:
    """Return the value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return _cast_variant(value, "BIGINT", "INT")


def json_number(value: str) -> Column:
    return _cast_variant(value, "BIGINT|DECIMAL|DOUBLE", "DOUBLE")


def json_string(value: str) -> Column:
    return _cast_variant(value, "STRING", "STRING")


def json_boolean(value: str) -> Column:
    return _cast_variant(value, "BOOLEAN", "BOOLEAN")


def json_timestamp(value: str) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, returning null for any other value."""
    iso_pattern = r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
    text = nullif(regexp_extract(json_string(value), iso_pattern, 0), lit(""))
    normalised = regexp_replace(text, iso_pattern, "$1-$2-$3T$4:$5:$6.$7\\0$8")
    return replace(normalised, lit(":."), lit(":00.")).try_cast("timestamp")


def _cast_variant(value: str, json_types: str, sql_type: str) -> Column:
    return expr(
        f"if(schema_of_variant({value}) RLIKE '^({json_types})', try_cast({value} AS {sql_type}), NULL)"
    )
