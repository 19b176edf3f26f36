"""Skew-safe lookback aggregates over each key's rows in time order.

Regular keys use a plain window, which costs one shuffle. Hot keys are pre-aggregated to one row per
timestamp and windowed by day, and the results are joined back to the original rows.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from wireloom.functions.logic import coalesce_zero
from wireloom.functions.times import DAY, period_number
from wireloom.operators.skew import find_hot_keys, sized_lookup
from wireloom.runtime.scratch import materialize

STRICTLY_BEFORE = -1


@dataclass(frozen=True, eq=False)
class Measure:
    """A per-key aggregate of ``value`` over a time window relative to the current row.

    ``since`` and ``until`` are inclusive offsets in microseconds, zero or negative. If ``since`` is
    ``None``, the window starts at the key's first row.
    """

    key: tuple[str, ...]
    value: Column
    aggregate: Callable[[str], Column]
    since: int | None
    until: int


def total(
    value: Column, by: Sequence[str], since: int | None = None, until: int = 0
) -> Measure:
    """Define a measure for the sum of ``value`` over the window, or 0 if the window is empty."""
    return Measure(tuple(by), value, F.sum, since, until)


def max_before(value: Column, by: Sequence[str]) -> Measure:
    """Define a measure for the maximum of ``value`` over strictly earlier timestamps.

    For an as-of join, pass a struct whose first field is the timestamp.
    """
    return Measure(tuple(by), value, F.max, None, STRICTLY_BEFORE)


def over_time(rows: DataFrame, ts: str, **measures: Measure) -> DataFrame:
    """Add a column for each named measure. ``ts`` must not be null, and ``rows`` is read more than once."""
    measures_by_key: dict[tuple[str, ...], dict[str, Measure]] = defaultdict(dict)
    for name, measure in measures.items():
        measures_by_key[measure.key][name] = measure
    inputs = rows.withColumns(
        {"_time": unix_micros(ts), **{name: m.value for name, m in measures.items()}}
    )
    result = inputs
    for key, key_measures in measures_by_key.items():
        result = _compute_measures(result, inputs, key, key_measures)
    return result.drop("_time")


def with_time_measures_by_shared_key(
    rows: DataFrame, ts: str, shared_key: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like ``over_time``, for measures whose keys all include ``shared_key``.

    Regular keys need only one shuffle for all measures.
    """
    hot_keys = find_hot_keys(rows, shared_key)
    regular_rows = rows.where(~hot_keys.matches(*shared_key)).repartition(*shared_key)
    regular_rows = regular_rows.withColumns(
        {"_time": unix_micros(ts), **{name: m.value for name, m in measures.items()}}
    )
    regular_rows = regular_rows.withColumns(
        {
            name: _build_window_columns(m.key, {name: m})[name]
            for name, m in measures.items()
        }
    ).drop("_time")
    if not hot_keys:
        return regular_rows
    return regular_rows.unionByName(
        over_time(
            materialize(rows.where(hot_keys.matches(*shared_key))), ts, **measures
        )
    )


def _compute_measures(
    rows: DataFrame,
    inputs: DataFrame,
    key: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    hot_keys = find_hot_keys(inputs, key)
    if not hot_keys:
        return rows.withColumns(_build_window_columns(key, measures))
    is_hot = hot_keys.matches(*key)
    precomputed_cols = {name: f"_known_{name}" for name in measures}
    precomputed = _compute_measures_per_timestamp(
        inputs.where(is_hot), key, measures
    ).withColumnsRenamed(precomputed_cols)
    # Hot-key rows use precomputed values and only pass through the window. The salt distributes even exact duplicates.
    salt = when(is_hot, xxhash64("_time", spark_partition_id()))
    salted = sized_lookup(rows, precomputed, [*key, "_time"]).withColumn("_salt", salt)
    window_exprs = _build_window_columns([*key, "_salt"], measures)
    measure_exprs = {
        name: when(is_hot, col(precomputed_cols[name])).otherwise(window_exprs[name])
        for name in measures
    }
    return salted.withColumns(measure_exprs).drop("_salt", *precomputed_cols.values())


def _build_window_columns(
    partition_cols: Sequence[str], measures: Mapping[str, Measure]
) -> dict[str, Column]:
    """Build a window expression for each measure.

    Spark recomputes a sliding frame for every row, so bounded windows use the difference of two running totals.
    """
    window = Window.partitionBy(*partition_cols).orderBy("_time")

    def aggregate_up_to(name: str, offset: int) -> Column:
        aggregate = measures[name].aggregate
        value = aggregate(name).over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce_zero(value) if aggregate is F.sum else value

    return {
        name: (
            aggregate_up_to(name, m.until)
            if m.since is None
            else aggregate_up_to(name, m.until) - aggregate_up_to(name, m.since - 1)
        )
        for name, m in measures.items()
    }


def _compute_measures_per_timestamp(
    rows: DataFrame, key: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the measures for each key and timestamp, using windows partitioned by day.

    Each day's partition also gets copies of the earlier days in which a frame boundary may fall, plus
    one carry-forward row that aggregates everything before those days.
    """
    agg_exprs = [
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    ]
    per_timestamp = rows.groupBy(*key, "_time").agg(*agg_exprs)
    event_day = period_number(col("_time"), DAY)
    overlap_days = -(
        min(
            0, *(m.until + 1 if m.since is None else m.since for m in measures.values())
        )
        // DAY
    )
    exploded = per_timestamp.withColumn(
        "_day", explode(sequence(event_day, event_day + overlap_days))
    )
    if any(measure.since is None for measure in measures.values()):
        preceding_window = (
            Window.partitionBy(*key)
            .orderBy("_day")
            .rangeBetween(Window.unboundedPreceding, -overlap_days - 1)
        )
        carry_forward = {
            name: measure.aggregate(name).over(preceding_window)
            for name, measure in measures.items()
        }
        daily = rows.groupBy(*key, event_day.alias("_day")).agg(*agg_exprs)
        exploded = exploded.unionByName(
            daily.withColumns(
                {
                    "_time": (col("_day") - overlap_days) * DAY + STRICTLY_BEFORE,
                    **carry_forward,
                }
            )
        )
    windowed = exploded.withColumns(_build_window_columns([*key, "_day"], measures))
    return windowed.where(col("_day") == event_day).drop("_day")
