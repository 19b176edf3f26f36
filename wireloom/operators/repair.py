"""Leniently reparse messages that the strict parser left incomplete.

Only unambiguous values are repaired. ``03/04/2024`` could be in March or April and ``1,000`` could be
one or a thousand, so both stay null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    lit,
    lower,
    map_filter,
    map_values,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from wireloom.functions.casts import cast_feed_field, is_full_match
from wireloom.functions.text import with_json_object
from wireloom.operators.messages import (
    decode_payload,
    is_missing,
    missing_columns,
    parse_messages,
)
from wireloom.schema import AMOUNT_TYPE, FIELDS, TRANSFER_COLUMNS, Field

YEAR_FIRST_TIME = (
    r"\A *(\d{4})[-/.](\d\d?)[-/.](\d\d?)[ T](\d\d?):(\d\d)(?::[0-5]\d)?Z? *\z"
)
COMMA_THOUSANDS = r"[+-]?\d{1,3}(?:,\d{3})++\.\d++"
DECIMAL_COMMA = r"[+-]?(?:\d{1,3}(?:\.\d{3})++|\d++),\d\d"


def repair_messages(quarantine: DataFrame) -> DataFrame:
    """Reparse each message into a transfer, listing its ``repaired_columns`` and remaining ``bad_columns``.

    Values that the strict parser accepted are never changed.
    """
    messages = quarantine.select(
        "msg_offset", "msg_value", col("msg_value").alias("original")
    )
    decoded = with_json_object(
        decode_payload(messages), "object", col("payload"), "map<string, string>"
    )
    parsed = parse_messages(decoded.withColumnRenamed("original", "msg_value"))
    repairs = {
        f"new_{field.column}": when(
            is_missing(field.column), _extract_field_leniently(field)
        )
        for field in FIELDS
    }
    repaired = parsed.withColumns(repairs).select(
        "msg_offset",
        *(coalesce(f"new_{name}", name).alias(name) for name in TRANSFER_COLUMNS),
        concat_ws(
            ",", *(when(isnotnull(f"new_{n}"), n) for n in TRANSFER_COLUMNS)
        ).alias("repaired_columns"),
    )
    return repaired.withColumn("bad_columns", missing_columns())


def _extract_field_leniently(field: Field) -> Column:
    """Extract a field by normalized key, returning null if matching keys have conflicting non-empty values."""

    def is_candidate(key: Column, text: Column) -> Column:
        return (_normalize_key(key) == _normalize_key(lit(field.message_key))) & (
            text != ""
        )

    candidates = array_distinct(map_values(map_filter("object", is_candidate)))
    values = transform(
        candidates,
        lambda text: cast_feed_field(
            _normalize_value(text, field.sql_type), field.sql_type
        ),
    )
    return when(size(candidates) == 1, get(values, 0))


def _normalize_key(key: Column) -> Column:
    return lower(translate(key, " _-", ""))


def _normalize_value(text: Column, sql_type: str) -> Column:
    """Normalize a string to the feed format. Feed timestamps have minute precision, so seconds are truncated."""
    if sql_type == "timestamp":
        return regexp_replace(
            regexp_replace(text, YEAR_FIRST_TIME, "$1/$2/$3 $4:$5"),
            r"\b(\d[/ :])",
            "0$1",
        )
    if sql_type == "int":
        return regexp_replace(text, r"\.0++ *\z", "")
    if sql_type == AMOUNT_TYPE:
        return (
            when(is_full_match(text, COMMA_THOUSANDS), translate(text, ",", ""))
            .when(is_full_match(text, DECIMAL_COMMA), translate(text, ",.", "."))
            .otherwise(text)
        )
    return text
