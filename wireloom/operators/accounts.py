"""Per-account views of the transfer history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collate,
    count,
    desc,
    lit,
    struct,
)

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.functions.logic import coalesce_zero
from wireloom.operators.ordered import running_totals_in_ranges, top_k
from wireloom.operators.sides import (
    AMOUNT_COLUMNS,
    CURRENCY_COLUMNS,
    explode_account_sides,
    side_counts,
    sum_received,
    sum_sent,
)
from wireloom.operators.skew import lookup
from wireloom.operators.timeline import over_time, total
from wireloom.runtime.scratch import materialize
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    PAIR_KEY,
    RECEIVER_KEY,
    SENDER_KEY,
    TOTAL_TYPE,
)

POSITION_KEY = (*ACCOUNT_KEY_COLUMNS, "currency")
PADDING = " \t\r\n\N{NO-BREAK SPACE}"
DIMENSION_SCHEMA = (
    "account_id bigint, bank int, account string, first_seen timestamp, last_seen timestamp, "
    "n_sent bigint, n_received bigint, is_new boolean"
)


def compute_net_positions(transfers: DataFrame) -> DataFrame:
    """Compute the total paid, total received and net amount per account and currency."""
    positions = (
        _sides_with_amounts(transfers)
        .groupBy(*POSITION_KEY)
        .agg(
            *side_counts(),
            coalesce_zero(sum_sent("amount")).alias("total_paid"),
            coalesce_zero(sum_received("amount")).alias("total_received"),
        )
    )
    return positions.withColumn("net", col("total_received") - col("total_paid"))


def build_ledger(transfers: DataFrame) -> DataFrame:
    """Build a signed entry for each party to a transfer, with its per-currency running balance through that timestamp."""
    entries = explode_account_sides(
        transfers.where(col("ts").isNotNull()),
        "ts",
        currency=CURRENCY_COLUMNS,
        amount=(-col("amount_paid"), "amount_received"),
        other_bank=("to_bank", "from_bank"),
        other_account=("to_account", "from_account"),
    ).dropna(subset=["currency", "amount"])
    ledger = over_time(entries, "ts", balance=total(col("amount"), by=POSITION_KEY))
    return ledger.select(
        *POSITION_KEY,
        "ts",
        "direction",
        "amount",
        "other_bank",
        "other_account",
        col("balance").cast(TOTAL_TYPE),
    )


def get_top_accounts(transfers: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` accounts by total amount for each direction and currency."""
    totals = (
        _sides_with_amounts(transfers)
        .groupBy("direction", *POSITION_KEY)
        .agg(F.sum("amount").alias("total"))
    )
    top_accounts = top_k(
        totals, ["direction", "currency"], [desc("total"), *ACCOUNT_KEY_COLUMNS], k
    )
    return top_accounts.select(
        "direction", "currency", "position", *ACCOUNT_KEY_COLUMNS, "total"
    )


def get_top_payees(transfers: DataFrame, k: int = 3) -> DataFrame:
    """Return each sender's ``k`` most frequent payees, with their share of its transfers."""
    pairs = (
        transfers.where(has_distinct_accounts())
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("n_transfers"), F.max("ts").alias("last_ts"))
    )
    sender_counts = (
        transfers.where(has_distinct_accounts()).groupBy(*SENDER_KEY).count()
    )
    top_payees = top_k(pairs, SENDER_KEY, [desc("n_transfers"), *RECEIVER_KEY], k).join(
        sender_counts, list(SENDER_KEY)
    )
    share = col("n_transfers") / col("count")
    return top_payees.select(
        *SENDER_KEY,
        "position",
        *RECEIVER_KEY,
        "n_transfers",
        share.alias("share"),
        "last_ts",
    )


def find_spelling_variants(transfers: DataFrame) -> DataFrame:
    """Find accounts within a bank that differ only in case, padding or Unicode form, with their most frequent spelling."""
    spellings = materialize(
        explode_account_sides(transfers)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(count("*").alias("n_uses"))
    )
    join_key = ("bank", "loose_account")
    spellings = spellings.withColumn(
        "loose_account", collate(btrim("account", lit(PADDING)), "UNICODE_CI")
    )
    variant_groups = spellings.groupBy(*join_key).agg(
        F.min(struct(-col("n_uses"), "account"))["account"].alias("usual_account"),
        count("*").alias("n_spellings"),
    )
    return lookup(
        spellings, variant_groups.where(col("n_spellings") > 1), join_key, "inner"
    ).drop("loose_account")


def upsert_account_dimension(
    dimension: DataFrame, transfers: DataFrame, mark_new: bool
) -> DataFrame:
    """Upsert the accounts in ``transfers`` into the account dimension.

    Existing accounts keep their id and flag. New accounts have ``is_new`` set to ``mark_new`` and
    get the next sequential ids in account key order, so id assignment is deterministic.
    """
    updates = explode_account_sides(
        transfers,
        first_seen=("ts", "ts"),
        last_seen=("ts", "ts"),
        n_sent=(lit(1), lit(0)),
    )
    updates = updates.withColumn("n_received", 1 - col("n_sent")).drop("direction")
    accounts = materialize(
        dimension.unionByName(updates, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            F.max("account_id").alias("account_id"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_sent").alias("n_sent"),
            F.sum("n_received").alias("n_received"),
            coalesce(F.max("is_new"), lit(mark_new)).alias("is_new"),
        )
    )
    is_existing = col("account_id").isNotNull()
    max_id = dimension.agg(coalesce_zero(F.max("account_id"))).scalar()
    new_accounts = running_totals_in_ranges(
        accounts.where(~is_existing), [], ACCOUNT_KEY_COLUMNS, account_id=lit(1)
    )
    return accounts.where(is_existing).unionByName(
        new_accounts.withColumn("account_id", col("account_id") + max_id)
    )


def _sides_with_amounts(transfers: DataFrame) -> DataFrame:
    return explode_account_sides(
        transfers, currency=CURRENCY_COLUMNS, amount=AMOUNT_COLUMNS
    ).dropna(subset=["currency", "amount"])
