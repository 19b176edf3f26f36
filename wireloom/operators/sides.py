"""Explode transfers into sender and receiver rows, and aggregate them by direction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from wireloom.functions.accounts import is_valid_account
from wireloom.functions.logic import explode_records
from wireloom.schema import ACCOUNT_KEY_COLUMNS, OUTBOUND, SIDES

AMOUNT_COLUMNS = tuple(side.amount for side in SIDES)
CURRENCY_COLUMNS = tuple(side.currency for side in SIDES)


def explode_sides(
    transfers: DataFrame,
    *shared_cols: str,
    **side_cols: tuple[Column | str, Column | str]
) -> DataFrame:
    """Explode each transfer into two rows with ``direction``, ``bank`` and ``account``, in a single scan.

    ``shared_cols`` are copied to both rows. Each keyword argument maps an output column to a
    ``(sender, receiver)`` pair of values.
    """
    records = (
        {
            "direction": lit(side.direction),
            "bank": side.bank,
            "account": side.account,
            **{name: values[i] for name, values in side_cols.items()},
        }
        for i, side in enumerate(SIDES)
    )
    return transfers.select(*shared_cols, explode_records(records))


def explode_account_sides(
    transfers: DataFrame,
    *shared_cols: str,
    **side_cols: tuple[Column | str, Column | str]
) -> DataFrame:
    """Like ``explode_sides``, but drop rows without a valid account."""
    return explode_sides(transfers, *shared_cols, **side_cols).where(
        is_valid_account(*ACCOUNT_KEY_COLUMNS)
    )


def is_sent() -> Column:
    return col("direction") == OUTBOUND.direction


def side_counts() -> list[Column]:
    """Return the aggregate expressions for ``n_sent`` and ``n_received``."""
    return [
        count_if(is_sent()).alias("n_sent"),
        count_if(~is_sent()).alias("n_received"),
    ]


def sum_sent(value_col: str) -> Column:
    return F.sum(when(is_sent(), col(value_col)))


def sum_received(value_col: str) -> Column:
    return F.sum(when(~is_sent(), col(value_col)))
