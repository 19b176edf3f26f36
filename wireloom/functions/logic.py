"""Helpers for combining column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Explode each input row into one row per record in a single pass. String values are column names."""
    return inline(array(*(_to_struct(record) for record in records)))


def _to_struct(record: Mapping[str, Column | str]) -> Column:
    columns = {
        name: col(value) if isinstance(value, str) else value
        for name, value in record.items()
    }
    return struct(*(column.alias(name) for name, column in columns.items()))
