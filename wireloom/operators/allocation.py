"""FIFO allocation of receipts to payments, without row-by-row iteration.

An account's receipts form consecutive intervals on a cumulative amount axis. Each payment consumes the
next interval on that axis, with bounds derived from two running sums and a running maximum. One more
ordered pass finds the overlaps between receipt and payment intervals, which are the allocations.
Regular keys are shuffled once for all passes, while hot keys are range-partitioned in each pass.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, least, lit, struct, when

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.functions.logic import explode_records, coalesce_zero
from wireloom.operators.ordered import running_max_in_ranges, running_totals_in_ranges
from wireloom.operators.sides import (
    AMOUNT_COLUMNS,
    CURRENCY_COLUMNS,
    explode_sides,
    is_sent,
)
from wireloom.operators.skew import find_hot_keys
from wireloom.runtime.scratch import materialize, self_cleaning
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    GRAND_TOTAL_TYPE,
    RECEIVER_KEY,
    SENDER_KEY,
    TOTAL_TYPE,
)

BALANCE_KEY = (*ACCOUNT_KEY_COLUMNS, "currency")
# Payments sort first on timestamp ties because they can only consume strictly earlier receipts.
ENTRY_ORDER = ("ts", "is_receipt", "other_bank", "other_account")
INTERVAL_ORDER = ("begin", "is_receipt")


@self_cleaning
def oldest_first(transfers: DataFrame) -> DataFrame:
    """Allocate receipts to payments in FIFO order per account and currency, with one row per matched pair.

    Amounts not funded by an earlier receipt get a row with a null receipt; later receipts do not offset them.
    Unspent amounts get a row with a null payment.
    """
    sides = _get_positive_sides(transfers)
    hot_keys = find_hot_keys(sides, BALANCE_KEY)
    allocations = _allocate_regular_keys(sides.where(~hot_keys.matches(*BALANCE_KEY)))
    if hot_keys:
        allocations = allocations.union(
            _allocate_hot_keys(sides.where(hot_keys.matches(*BALANCE_KEY)))
        )
    return allocations.where(col("amount") > 0).select(
        *BALANCE_KEY,
        col("receipt.ts").alias("received_ts"),
        col("receipt.other_bank").alias("payer_bank"),
        col("receipt.other_account").alias("payer_account"),
        col("payment.ts").alias("paid_ts"),
        col("payment.other_bank").alias("payee_bank"),
        col("payment.other_account").alias("payee_account"),
        col("amount").cast(TOTAL_TYPE),
    )


def _allocate_regular_keys(sides: DataFrame) -> DataFrame:
    """Compute allocations for keys that fit in one task, using windows that share a partitioning."""
    entry_window = _running_window(ENTRY_ORDER)
    entries = _aggregate_entries(sides.repartition(*BALANCE_KEY))
    running_totals = entries.withColumns(
        {
            name: F.sum(value).over(entry_window)
            for name, value in _running_total_increments().items()
        }
    )
    is_last = (
        lead("amount")
        .over(Window.partitionBy(*BALANCE_KEY).orderBy(*ENTRY_ORDER))
        .isNull()
    )
    intervals = _with_interval(
        running_totals.withColumns(
            {"lacked": F.max(_overdraft()).over(entry_window), "is_last": is_last}
        )
    )

    received, paid = col("received"), col("paid")
    entry_fields = {
        name: col(name) for name in (*ENTRY_ORDER, "amount", "begin", "end")
    }
    unspent_fields = dict.fromkeys(entry_fields, lit(None)) | {
        "is_receipt": lit(False),
        "begin": least(paid - col("lacked"), received).cast(GRAND_TOTAL_TYPE),
        "end": when(col("is_last"), received).cast(GRAND_TOTAL_TYPE),
    }
    all_intervals = intervals.select(
        *BALANCE_KEY, explode_records([entry_fields, unspent_fields])
    ).where(isnotnull("end"))
    interval_window = _running_window(INTERVAL_ORDER)
    return _build_allocations(
        all_intervals.withColumns(
            {
                name: F.max(value).over(interval_window)
                for name, value in _interval_starts().items()
            }
        )
    )


def _allocate_hot_keys(sides: DataFrame) -> DataFrame:
    """Compute allocations for keys that are too large for one task."""
    entries = materialize(_aggregate_entries(sides))
    running_totals = running_totals_in_ranges(
        entries, BALANCE_KEY, ENTRY_ORDER, **_running_total_increments()
    )
    with_shortfall = running_max_in_ranges(
        materialize(running_totals), BALANCE_KEY, ENTRY_ORDER, lacked=_overdraft()
    )
    intervals = materialize(
        _with_interval(with_shortfall).select(*entries.columns, "begin", "end")
    )
    unspent = intervals.groupBy(*BALANCE_KEY).agg(
        coalesce_zero(F.max(when(~col("is_receipt"), col("end")))).alias("begin"),
        F.max("end").alias("end"),
        lit(False).alias("is_receipt"),
    )
    all_intervals = intervals.unionByName(unspent, allowMissingColumns=True)
    return _build_allocations(
        running_max_in_ranges(
            all_intervals, BALANCE_KEY, INTERVAL_ORDER, **_interval_starts()
        )
    )


def _get_positive_sides(transfers: DataFrame) -> DataFrame:
    valid_transfers = transfers.where(col("ts").isNotNull() & has_distinct_accounts())
    other_bank, other_account = zip(RECEIVER_KEY, SENDER_KEY)
    sides = explode_sides(
        valid_transfers,
        "ts",
        currency=CURRENCY_COLUMNS,
        amount=AMOUNT_COLUMNS,
        other_bank=other_bank,
        other_account=other_account,
    )
    positive_sides = sides.where(
        col("currency").isNotNull() & (col("amount") > 0)
    ).withColumn("is_receipt", ~is_sent())
    return positive_sides.select(*BALANCE_KEY, *ENTRY_ORDER, "amount")


def _aggregate_entries(sides: DataFrame) -> DataFrame:
    """Sum each balance key's receipts and payments by timestamp and counterparty."""
    return sides.groupBy(*BALANCE_KEY, *ENTRY_ORDER).agg(
        F.sum("amount").alias("amount")
    )


def _running_total_increments() -> dict[str, Column]:
    """Return an entry's contribution to the ``received`` and ``paid`` running totals."""
    conditions = {"received": col("is_receipt"), "paid": ~col("is_receipt")}
    return {
        name: coalesce_zero(when(condition, col("amount")))
        for name, condition in conditions.items()
    }


def _overdraft() -> Column:
    """Return payments minus receipts before an entry. Its running maximum is the cumulative shortfall, ``lacked``."""
    received, paid = (
        col(name) - increment for name, increment in _running_total_increments().items()
    )
    return paid - received


def _with_interval(entries: DataFrame) -> DataFrame:
    """Add each entry's ``begin`` and ``end`` offsets on the cumulative receipts axis."""
    received = col("received")
    uncapped_end = when(col("is_receipt"), received).otherwise(
        col("paid") - col("lacked")
    )
    bounds = {
        "begin": uncapped_end - col("amount"),
        "end": least(uncapped_end, received),
    }
    return entries.withColumns(
        {name: value.cast(GRAND_TOTAL_TYPE) for name, value in bounds.items()}
    )


def _interval_starts() -> dict[str, Column]:
    """Return the ``receipt`` or ``payment`` whose interval starts at a row. A final sentinel payment covers unspent funds."""
    conditions = {"receipt": col("is_receipt"), "payment": ~col("is_receipt")}
    return {
        name: when(condition & (col("end") > col("begin")), _counterparty_struct())
        for name, condition in conditions.items()
    }


def _build_allocations(intervals: DataFrame) -> DataFrame:
    """Emit two rows per interval: the receipt-payment overlap that starts with it, and its unfunded amount."""
    length = col("end") - col("begin")
    overlap = least(coalesce_zero("receipt.end"), coalesce_zero("payment.end")) - col(
        "begin"
    )
    shortfall = when(~col("is_receipt"), col("amount") - length)
    funded = {
        "receipt": "receipt",
        "payment": "payment",
        "amount": when(length > 0, overlap),
    }
    return intervals.select(
        *BALANCE_KEY,
        explode_records(
            [
                funded,
                {
                    "receipt": lit(None),
                    "payment": _counterparty_struct(),
                    "amount": shortfall,
                },
            ]
        ),
    )


def _counterparty_struct() -> Column:
    return struct("end", "ts", "other_bank", "other_account")


def _running_window(order_by: tuple[str, ...]) -> WindowSpec:
    return (
        Window.partitionBy(*BALANCE_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
