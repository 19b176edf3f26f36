"""Ranks, running aggregates and medians that avoid sorting a large group in a single task.

The order of rows that tie on ``order`` is nondeterministic.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from wireloom.functions.logic import coalesce_zero
from wireloom.operators.skew import find_hot_keys, lookup
from wireloom.runtime.scratch import broadcast_if_small, materialize
from wireloom.runtime.session import get_shuffle_partitions


def top_k(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``position``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= k)


def running_totals(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running sum of each value, including the current row. Summing 1 gives row numbers."""
    return _running_aggregate(rows, key, order, values, F.sum, _add_offset)


def running_max(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running maximum of each value, including the current row."""
    return _running_aggregate(rows, key, order, values, F.max, greatest)


def running_totals_in_ranges(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add running totals for keys found by ``find_hot_keys``, or for the whole table if ``key`` is empty."""
    return _scan(rows, key, order, values, F.sum, Window.currentRow, _add_offset)


def running_max_in_ranges(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Like ``running_totals_in_ranges``, but add the running maximum of each value."""
    return _scan(rows, key, order, values, F.max, Window.currentRow, greatest)


def with_preceding_max(
    rows: DataFrame, order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the maximum of each value over all preceding rows of the table."""
    return _scan(rows, [], order, values, F.max, -1, greatest)


def with_median(
    rows: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's exact lower median of ``value_col``. Not for hot keys, as each group is sorted in one task."""
    window = Window.partitionBy(*key).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = row_number().over(window) == _median_position(
        count("*").over(full_window)
    )
    return rows.withColumn(output_col, when(is_median, col(value_col))).withColumn(
        output_col, F.max(output_col).over(full_window)
    )


def histogram_medians(
    histogram: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of each hot key from a histogram of ``value_col`` and ``count``.

    There are fewer hot keys than shuffle partitions, so a table with one row per hot key can be broadcast.
    """
    cumulative = running_totals_in_ranges(
        histogram.select(*key, value_col, "count"),
        key,
        [value_col],
        reached=col("count"),
    )
    median_positions = histogram.groupBy(*key).agg(
        _median_position(F.sum("count")).alias("middle")
    )
    upper_half = lookup(cumulative, broadcast(median_positions), key).where(
        col("reached") >= col("middle")
    )
    return broadcast_if_small(
        upper_half.groupBy(*key).agg(F.min(value_col).alias(output_col))
    )


def _median_position(size: Column) -> Column:
    return shiftright(size + 1, 1)


def _add_offset(near: Column, far: Column) -> Column:
    return near + coalesce_zero(far)


def _running_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates, using a plain window for regular keys and a range-partitioned scan for hot keys."""
    hot_keys = find_hot_keys(rows, key)
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    regular_rows = rows.where(~hot_keys.matches(*key)).withColumns(
        {name: aggregate(values[name]).over(window) for name in values}
    )
    if not hot_keys:
        return regular_rows
    hot_rows = _scan(
        rows.where(hot_keys.matches(*key)),
        key,
        order,
        values,
        aggregate,
        Window.currentRow,
        merge,
    )
    return regular_rows.unionByName(hot_rows)


def _scan(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    frame_end: int,
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run a parallel prefix scan: aggregate within range partitions, then merge in offsets from preceding ranges.

    The ranges are materialized because Spark samples their bounds, and both consumers must see the
    same partitioning. The offsets are broadcast: their row count is at most ranges plus groups, and
    both are bounded by the number of shuffle partitions, since only hot keys take this path.
    """
    n_ranges = get_shuffle_partitions(rows.sparkSession)
    by_range = rows.repartitionByRange(n_ranges, *key, *order)
    group = struct(*key) if key else lit(0)
    ranges = materialize(
        by_range.withColumns({"_group": group, "_range": spark_partition_id()})
    )
    offset_cols = {name: f"_far_{name}" for name in values}

    summaries = ranges.groupBy("_group", "_range").agg(
        *(aggregate(values[name]).alias(offset_cols[name]) for name in values)
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = summaries.withColumns(
        {name: aggregate(name).over(offset_window) for name in offset_cols.values()}
    )

    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    repartitioned = ranges.repartitionById(n_ranges, "_range")
    local_aggregates = repartitioned.withColumns(
        {name: aggregate(value).over(local_window) for name, value in values.items()}
    )
    merged = {name: merge(col(name), col(offset_cols[name])) for name in values}
    joined = local_aggregates.join(broadcast(offsets), ["_group", "_range"])
    return joined.withColumns(merged).drop("_group", "_range", *offset_cols.values())
