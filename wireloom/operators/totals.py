"""Inflow and outflow totals by account and by bank.

Totals are exact decimal sums over the full history. Amounts are summed without currency conversion, so
inflows and outflows may not balance; use ``currency.roll_up_euro_totals`` for comparable totals in euros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split, trim, when

from wireloom.functions import casts
from wireloom.functions.accounts import (
    KEY_SEPARATOR,
    account_key,
    extract_bank_from_key,
)
from wireloom.functions.logic import explode_records, coalesce_zero
from wireloom.operators.sides import AMOUNT_COLUMNS, explode_sides
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    GRAND_TOTAL_TYPE,
    TOTAL_TYPE,
    TransferSide,
)

TOTAL_KEY = ("direction", "account_key")
MERGED_TOTALS_SCHEMA = f"direction string, account_key string, old_total {GRAND_TOTAL_TYPE}, added_total {TOTAL_TYPE}, new_total decimal(36,2)"


def sum_by_key(
    df: DataFrame, key_columns: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Sum a column by key. Map-side partial aggregation keeps hot keys from causing skew."""
    return df.groupBy(*key_columns).agg(F.sum(value_column).alias(output_column))


def sum_by_account(transfers: DataFrame, side: TransferSide) -> DataFrame:
    return sum_by_key(transfers, side.key, side.amount, side.total)


def sum_by_bank(transfers: DataFrame, side: TransferSide) -> DataFrame:
    return sum_by_key(transfers, [side.bank], side.amount, side.total)


def sum_by_account_key(transfers: DataFrame, side: TransferSide) -> DataFrame:
    """Sum the given side's amounts by ``account_key``, omitting accounts with only null amounts."""
    flows = transfers.where(col(side.amount).isNotNull()).withColumn(
        "account_key", account_key(*side.key)
    )
    return sum_by_key(flows, ["account_key"], side.amount, side.total)


def to_keyed_flows(transfers: DataFrame) -> DataFrame:
    """Return ``direction``, ``account_key`` and ``amount`` for each transfer side with a non-null amount."""
    flows = explode_sides(transfers, amount=AMOUNT_COLUMNS).where(
        col("amount").isNotNull()
    )
    return flows.select(
        "direction", account_key(*ACCOUNT_KEY_COLUMNS).alias("account_key"), "amount"
    )


def parse_stored_totals(lines: DataFrame) -> DataFrame:
    """Parse ``bank+account<TAB>total`` lines into ``direction``, ``account_key``, ``bank`` and ``total``.

    Truncated lines and lines with a non-numeric bank or total are dropped. An empty bank is parsed as null.
    """
    parts = split("line_text", "\t")
    parsed = lines.where(size(parts) == 2).select(
        "direction",
        explode_records(
            [{"account_key": get(parts, 0), "total": casts.stored_total(get(parts, 1))}]
        ),
    )
    key = col("account_key")
    bank_text = trim(extract_bank_from_key(key))
    bank = when(
        casts.is_full_match(bank_text, casts.INTEGER_PATTERN), casts.bank_id(bank_text)
    )
    is_valid = (
        key.contains(KEY_SEPARATOR)
        & ((bank_text == "") | bank.isNotNull())
        & col("total").isNotNull()
    )
    return parsed.where(is_valid).select(*TOTAL_KEY, bank.alias("bank"), "total")


def roll_up_to_banks(account_totals: DataFrame, side: TransferSide) -> DataFrame:
    """Roll up parsed account totals to bank level without rescanning the transfers."""
    return sum_by_key(
        account_totals.withColumnRenamed("bank", side.bank),
        [side.bank],
        "total",
        side.total,
    )


def upsert_totals(stored_totals: DataFrame, flows: DataFrame) -> DataFrame:
    """Merge new flows into stored totals, returning ``old_total``, ``added_total`` and their sum per key."""
    combined = stored_totals.select(*TOTAL_KEY, "total").unionByName(
        flows, allowMissingColumns=True
    )
    merged = combined.groupBy(*TOTAL_KEY).agg(
        F.sum("total").cast(GRAND_TOTAL_TYPE).alias("old_total"),
        F.sum("amount").alias("added_total"),
    )
    return merged.withColumn(
        "new_total", coalesce_zero("old_total") + coalesce_zero("added_total")
    )
