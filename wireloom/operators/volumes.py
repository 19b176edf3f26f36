"""Volumes by bank, day, currency and payment format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from wireloom.functions.accounts import is_valid_account
from wireloom.functions.logic import any_of, explode_records, coalesce_zero
from wireloom.functions.times import utc_date
from wireloom.operators.skew import find_hot_keys
from wireloom.runtime.scratch import self_cleaning
from wireloom.schema import SENDER_KEY, TOTAL_TYPE

# Maps each cube dimension to the bit set in the ``rolled_up`` grouping ID when that dimension is rolled up.
CUBE_BITS = {"transfer_date": 4, "payment_currency": 2, "payment_format": 1}


def compute_net_settlement(transfers: DataFrame) -> DataFrame:
    """Compute the net settlement per bank pair, day and currency. A positive ``net`` means ``bank_a`` owes."""
    payments = transfers.dropna(subset=["ts", "amount_paid", "payment_currency"])
    is_a_to_b = col("from_bank") < col("to_bank")
    a_to_b = coalesce_zero(F.sum(when(is_a_to_b, col("amount_paid"))))
    b_to_a = coalesce_zero(F.sum(when(~is_a_to_b, col("amount_paid"))))
    return (
        payments.where(col("from_bank") != col("to_bank"))
        .groupBy(
            utc_date("ts").alias("settle_date"),
            "payment_currency",
            least("from_bank", "to_bank").alias("bank_a"),
            greatest("from_bank", "to_bank").alias("bank_b"),
        )
        .agg(
            a_to_b.alias("a_to_b"),
            b_to_a.alias("b_to_a"),
            (a_to_b - b_to_a).alias("net"),
            count("*").alias("n_transfers"),
        )
    )


@self_cleaning
def cube(transfers: DataFrame) -> DataFrame:
    """Aggregate volume, distinct senders and labels by day, currency and format, with all subtotals.

    ``rolled_up`` is a grouping ID with one bit set per rolled-up dimension. Amounts are not additive
    across currencies, so ``total_paid`` is null when currency is rolled up.

    Spark's ``cube`` would shuffle eight copies of every row for the distinct count. To avoid that expansion,
    each sender is counted only at its first occurrence in each cell, which makes the counts additive.
    """
    dated = transfers.withColumn("transfer_date", utc_date("ts"))
    measures = {
        "n_transfers": count("*"),
        "total_paid": F.sum("amount_paid"),
        "n_laundering": count_if("is_laundering"),
        "n_labelled": count("is_laundering"),
    }
    volumes = dated.groupBy(*CUBE_BITS).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    first_counts = _count_first_occurrences(
        dated.where(is_valid_account(*SENDER_KEY)).select(*SENDER_KEY, *CUBE_BITS)
    )
    cell_key = ("rolled_up", *CUBE_BITS)
    sender_counts = first_counts.select(_subtotal_cells(), "firsts").select(
        *cell_key, get("firsts", "rolled_up").alias("count")
    )
    combined = volumes.select(_subtotal_cells(), *measures).unionByName(
        sender_counts, allowMissingColumns=True
    )
    is_single_currency = col("rolled_up").bitwiseAND(CUBE_BITS["payment_currency"]) == 0
    return combined.groupBy(*cell_key).agg(
        F.sum("n_transfers").alias("n_transfers"),
        coalesce_zero(F.sum("count")).alias("n_senders"),
        when(is_single_currency, F.sum("total_paid").cast(TOTAL_TYPE)).alias(
            "total_paid"
        ),
        F.sum("n_laundering").alias("n_laundering"),
        try_divide(F.sum("n_laundering"), F.sum("n_labelled")).alias(
            "laundering_share"
        ),
    )


def compute_daily_z_scores(transfers: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the z-score of each bank's daily outgoing transfer count against a trailing baseline.

    Inactive days count as zero. Each active day's count is exploded into the baselines of the following
    days, so no date spine is needed and an outlier date decades away adds only a few rows.
    """
    valid_transfers = transfers.dropna(subset=["ts", "from_bank"])
    daily_counts = valid_transfers.groupBy(
        "from_bank", utc_date("ts").alias("day")
    ).count()
    exploded = daily_counts.withColumn(
        "age", explode(sequence(lit(0), lit(baseline_days)))
    )
    baseline_count = when(col("age") > 0, col("count").cast("decimal(16,0)"))
    daily_stats = exploded.groupBy(
        "from_bank", date_add("day", "age").alias("transfer_date")
    ).agg(
        coalesce_zero(F.sum(when(col("age") == 0, col("count")))).alias("n_transfers"),
        F.sum(baseline_count).cast("decimal(18,0)").alias("sum"),
        F.sum(baseline_count * baseline_count).alias("squares"),
    )
    # Use exact integer arithmetic so that constant counts give a standard deviation of exactly zero.
    variance_numerator = col("squares") * baseline_days - col("sum") * col("sum")
    mean = col("sum").cast("double") / baseline_days
    stddev = sqrt(
        variance_numerator.cast("double") / (baseline_days * (baseline_days - 1))
    )
    max_date = valid_transfers.agg(utc_date(F.max("ts"))).scalar()
    return daily_stats.where(
        col("sum").isNotNull() & (col("transfer_date") <= max_date)
    ).select(
        "from_bank",
        "transfer_date",
        "n_transfers",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        try_divide(col("n_transfers") - mean, stddev).alias("z_score"),
    )


def _count_first_occurrences(df: DataFrame) -> DataFrame:
    """Count, per finest-grain cell, the senders whose first row in each subtotal falls in that cell.

    The counts are returned as the ``firsts`` array, indexed by ``rolled_up``. Every grouping set is a prefix
    of one of the three rotations of the dimensions, so three sorts per sender are enough.
    Hot sender keys are first deduplicated to one row per cell.
    """
    if hot_keys := find_hot_keys(df, SENDER_KEY):
        df = df.where(~hot_keys.matches(*SENDER_KEY)).union(
            df.where(hot_keys.matches(*SENDER_KEY)).distinct()
        )
    dimensions, is_first = list(CUBE_BITS), {}
    for rotation in range(len(dimensions)):
        sort_columns = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy(*SENDER_KEY).orderBy(*sort_columns)
        change_flags = [row_number().over(window) == 1]
        change_flags += [
            ~lag(name).over(window).eqNullSafe(col(name)) for name in sort_columns
        ]
        for prefix_len in range(len(change_flags)):
            is_first.setdefault(
                sum(CUBE_BITS[name] for name in sort_columns[prefix_len:]),
                any_of(change_flags[: prefix_len + 1]),
            )
    flag_columns = {
        f"is_first_{grouping_id}": is_first[grouping_id]
        for grouping_id in sorted(is_first)
    }
    return (
        df.withColumns(flag_columns)
        .groupBy(*CUBE_BITS)
        .agg(array(*map(count_if, flag_columns)).alias("firsts"))
    )


def _subtotal_cells() -> Column:
    """Explode a row into one cube cell per grouping set."""
    return explode_records(
        {
            "rolled_up": lit(grouping_id),
            **{
                name: lit(None) if grouping_id & bit else name
                for name, bit in CUBE_BITS.items()
            },
        }
        for grouping_id in range(2 ** len(CUBE_BITS))
    )
