"""Helpers for parsing CSV records and JSON objects in string columns."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the start of a number that Spark reformats when reading it as a string.
REFORMATTED_NUMBER_PATTERN = r"\s*+(?:-0|-?[0-9]++[.eE])"
# Randomized so that it cannot collide with a key in the input.
SENTINEL_KEY = f"end{uuid.uuid4().hex}"


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, which would parse
    the same text several times. Wrapping it in a generator blocks predicate pushdown.
    """
    return explode(array(expression))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV record into an array of string fields, without trimming or casting.

    ``from_csv`` is unsuitable here: it needs the number of fields in advance and returns null for
    both empty and missing fields.
    """
    tokens = regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(tokens, _unquote)).otherwise(
        split(line, ",")
    )


def first_csv_field(line: Column) -> Column:
    return when(line.startswith('"'), get(split_csv_fields(line), 0)).otherwise(
        substring_index(line, ",", 1)
    )


def _unquote(token: Column) -> Column:
    unquoted = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(token)


def quote_json_numbers(json: Column, keys: Iterable[str]) -> Column:
    """Quote numeric values of ``keys``. Otherwise Spark parses them as doubles and reads 80012E345 as infinity."""
    return regexp_replace(
        json, rf"({_json_key_pattern(keys)})({JSON_NUMBER_PATTERN})", '$1"$2"'
    )


def sanitize_json_decimals(json: Column, keys: Iterable[str]) -> Column:
    """Make the values of ``keys`` safe to parse as decimals.

    String values are invalidated because Spark would read "12,50" as 1250. Very large exponents are
    capped, which gives the same result and avoids minutes of rounding.
    """
    key_pattern = _json_key_pattern(keys)
    strings_invalidated = regexp_replace(json, f'{key_pattern}"', "$0?")
    return regexp_replace(
        strings_invalidated,
        rf"(?<kept>{key_pattern}-?[0-9.]++[eE][+-]?)0*+[0-9]{{5,}}+",
        "${kept}9999",
    )


def _json_key_pattern(keys: Iterable[str]) -> str:
    """Build a regex matching any of ``keys`` up to its value. JSON allows any character of a key to be escaped."""
    key_patterns = (
        "".join(rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in key)
        for key in keys
    )
    return rf'[{{,]\s*+"(?:{"|".join(key_patterns)})"\s*+:\s*+'


def with_json_object(
    df: DataFrame, output_column: str, text: Column, schema: str
) -> DataFrame:
    """Add a column with ``text`` parsed as a struct or map, or null unless it is exactly one JSON object.

    ``from_json`` stops reading after the first value and returns the same struct for malformed input as
    for ``{}``. Parsing an array of the text followed by a sentinel detects both cases, since the sentinel
    is only reached if the text is well-formed. A type mismatch still nulls only the affected field.
    """
    schema_with_sentinel = schema.replace(
        "struct<", f"struct<{SENTINEL_KEY}: string, ", 1
    )
    wrapped = concat(lit("["), text, lit(f',{{"{SENTINEL_KEY}":""}}]'))
    parsed = df.withColumn(
        output_column,
        evaluate_once(
            from_json(wrapped, f"array<{schema_with_sentinel}>", STRICT_JSON_OPTIONS)
        ),
    )
    value = (
        get(output_column, 0)
        if schema_with_sentinel == schema
        else get(output_column, 0).dropFields(SENTINEL_KEY)
    )
    return parsed.withColumn(
        output_column, when(get(output_column, 1)[SENTINEL_KEY].isNotNull(), value)
    )
