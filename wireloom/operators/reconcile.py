"""Reconcile sets of transfers. Transfers have no ID, so they are matched on all eleven columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from wireloom.functions.logic import coalesce_zero
from wireloom.functions.times import utc_date
from wireloom.operators.messages import is_unreadable
from wireloom.operators.skew import replicate
from wireloom.schema import TOTAL_TYPE, TRANSFER_COLUMNS


def find_missing_transfers(extracted: DataFrame, history: DataFrame) -> DataFrame:
    """Return the extracted transfers missing from history, with one row per missing occurrence.

    Only history within the extracts' time range is compared. Every extracted transfer must have a non-null ``ts``.
    """
    min_ts, max_ts = (
        extracted.agg(aggregate("ts")).scalar() for aggregate in (F.min, F.max)
    )
    counts = _count_occurrences(
        extracted, history.where(col("ts").between(min_ts, max_ts))
    )
    return replicate(
        counts.select(
            *TRANSFER_COLUMNS, (col("in_csv") - col("in_history")).alias("n")
        ),
        "n",
    )


def reconcile_daily(extracted: DataFrame, history: DataFrame) -> DataFrame:
    """Count one-to-one matches and each source's unmatched transfers, per day and sending bank."""
    matched = least("in_csv", "in_history")
    only_csv = col("in_csv") - matched
    return (
        _count_occurrences(extracted, history)
        .groupBy(utc_date("ts").alias("transfer_date"), "from_bank")
        .agg(
            F.sum(matched).alias("n_matched"),
            F.sum(only_csv).alias("n_only_csv"),
            F.sum(col("in_history") - matched).alias("n_only_history"),
            coalesce_zero(F.sum(col("amount_paid") * only_csv))
            .cast(TOTAL_TYPE)
            .alias("paid_only_csv"),
        )
    )


def find_duplicates(transfers: DataFrame) -> DataFrame:
    """Return duplicated transfers and the excess amounts that their duplicates add to the totals."""
    counts = (
        transfers.where(~is_unreadable())
        .groupBy(*TRANSFER_COLUMNS)
        .agg(count("*").alias("n_copies"))
    )
    n_duplicates = col("n_copies") - 1
    return counts.where(n_duplicates > 0).withColumns(
        {
            "excess_paid": (col("amount_paid") * n_duplicates).cast(TOTAL_TYPE),
            "excess_received": (col("amount_received") * n_duplicates).cast(TOTAL_TYPE),
        }
    )


def _count_occurrences(extracted: DataFrame, history: DataFrame) -> DataFrame:
    """Count each distinct transfer in both sources with one aggregation, avoiding a many-to-many join."""
    combined = extracted.select(*TRANSFER_COLUMNS, lit(True).alias("is_csv")).union(
        history.select(*TRANSFER_COLUMNS, lit(False))
    )
    return combined.groupBy(*TRANSFER_COLUMNS).agg(
        count_if("is_csv").alias("in_csv"), count_if(~col("is_csv")).alias("in_history")
    )
