"""Column expressions for validating accounts and for building and parsing account keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, substring_index, translate

from wireloom.schema import RECEIVER_KEY, SENDER_KEY

# Stored totals identify an account by its bank and account strings, joined with this separator.
KEY_SEPARATOR = "+"


def is_valid_account(bank_column: str, account_column: str) -> Column:
    """Check that the bank is non-null and the account is non-null and non-empty. Never returns null."""
    return (
        col(bank_column).isNotNull()
        & col(account_column).isNotNull()
        & (col(account_column) != "")
    )


def has_both_accounts() -> Column:
    return is_valid_account(*SENDER_KEY) & is_valid_account(*RECEIVER_KEY)


def is_self_transfer() -> Column:
    return col("from_bank").eqNullSafe(col("to_bank")) & col("from_account").eqNullSafe(
        col("to_account")
    )


def has_distinct_accounts() -> Column:
    """Check that a transfer's sender and receiver are valid, distinct accounts."""
    return has_both_accounts() & ~is_self_transfer()


def account_key(bank_column: str, account_column: str) -> Column:
    """Build a ``bank+account`` key that is safe to write as a TSV field. Null parts become empty strings."""
    parts = (
        col(bank_column).cast("string"),
        lit(KEY_SEPARATOR),
        translate(account_column, "\t\r\n", "   "),
    )
    return concat_ws("", *parts)


def extract_bank_from_key(key: Column) -> Column:
    """Return the bank part of an account key. The account part may itself contain the separator."""
    return substring_index(key, KEY_SEPARATOR, 1)
