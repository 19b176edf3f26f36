"""Safe casts from strings to typed values. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    try_to_timestamp,
    when,
)

from wireloom.schema import AMOUNT_TYPE, TOTAL_TYPE

# Timestamp format of feed messages and CSV extracts. It has no time zone and is interpreted as UTC.
FEED_TIME_FORMAT = "yyyy/MM/dd HH:mm"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]"

INTEGER_PATTERN = r"[+-]?[0-9]++"
MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = rf"{MANTISSA_PATTERN}(?:[eE]{INTEGER_PATTERN})?"
# Rounding a number like 1e-99999999 would stall a task for minutes, so only short exponents are
# evaluated. A number with a longer exponent is treated as either an overflow or zero.
MONEY_PATTERN = rf"{MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?"
ZERO_OR_UNDERFLOW_PATTERN = rf"(?:[+-]?(?:0++\.?0*+|\.0++)[eE]{INTEGER_PATTERN}|{MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}+)"


def is_full_match(text: Column, pattern: str, padding: str = " ") -> Column:
    """Check whether the entire string matches ``pattern``, ignoring leading and trailing ``padding``."""
    return text.rlike(rf"\A{padding}*+{pattern}{padding}*+\z")


def feed_time(text: Column) -> Column:
    """Parse a timestamp, requiring a valid date and time in exactly the feed format."""
    has_valid_year = (octet_length(text) == len(FEED_TIME_FORMAT)) & (text >= "0001")
    return when(
        has_valid_year,
        try_to_timestamp(concat(text, lit("Z")), lit(f"{FEED_TIME_FORMAT}X")),
    )


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or a UTC offset."""
    return coalesce(
        *(
            try_to_timestamp(text, lit(ISO_TIME_FORMAT + offset_format))
            for offset_format in ("XXX", "X")
        )
    )


def bank_id(text: Column) -> Column:
    """Parse a bank id as a 32-bit integer, so that ``010`` and ``10`` are the same bank."""
    return text.try_cast("int")


def amount(text: Column) -> Column:
    """Parse an amount with up to 13 integer digits, rounding half away from zero to cents."""
    return _parse_money(text, AMOUNT_TYPE, padding=r"\s")


def stored_total(text: Column) -> Column:
    """Parse a total stored as a floating-point string, rounding to cents. ``nan`` and ``inf`` become null."""
    return _parse_money(text, TOTAL_TYPE, padding=" ")


def label(text: Column) -> Column:
    """Parse a case-insensitive boolean: 1, t, true, y and yes are true; 0, f, false, n and no are false."""
    return text.try_cast("boolean")


def cast_feed_field(text: Column, sql_type: str) -> Column:
    """Cast a feed field to ``sql_type``. String fields are returned unchanged."""
    parsers = {
        "timestamp": feed_time,
        "int": bank_id,
        AMOUNT_TYPE: amount,
        "boolean": label,
    }
    return text if sql_type == "string" else parsers[sql_type](text)


def _parse_money(text: Column, sql_type: str, padding: str) -> Column:
    rounded = when(is_full_match(text, MONEY_PATTERN, padding), text.try_cast(sql_type))
    return coalesce(
        rounded,
        when(
            is_full_match(text, ZERO_OR_UNDERFLOW_PATTERN, padding),
            lit(0).cast(sql_type),
        ),
    )
