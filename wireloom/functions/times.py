"""UTC calendar arithmetic on microseconds since the epoch."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(epoch_micros: Column, period_micros: int) -> Column:
    """Return the index of the period containing a timestamp. Exact floor division keeps it correct before 1970."""
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def day_number(ts: Column | str) -> Column:
    return period_number(unix_micros(ts), DAY)


def hour_number(ts: Column | str) -> Column:
    return period_number(unix_micros(ts), HOUR)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(day_number(ts).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    return pmod(hour_number(ts), lit(24))


def hour_start(ts: Column | str) -> Column:
    return timestamp_micros(hour_number(ts) * HOUR)


def shift_timestamp(ts: Column | str, offset_micros: int) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + offset_micros)
