"""Mergeable, bounded-size sketches for approximate distinct counts and quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from wireloom.functions.accounts import has_both_accounts
from wireloom.functions.times import utc_date
from wireloom.schema import RECEIVER_KEY, SENDER_KEY

# 2**14 registers cap a sketch at about 8 KB, with a standard error of 0.8%.
REGISTER_BITS = 14
SKETCH_SCHEMA = "from_bank int, transfer_date date, n_transfers bigint, senders binary, receivers binary"
SKETCH_KEYS = {"senders": SENDER_KEY, "receivers": RECEIVER_KEY}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_daily_account_sketches(transfers: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of senders and receivers per sending bank and day."""
    valid_transfers = transfers.where(col("ts").isNotNull() & has_both_accounts())
    return valid_transfers.groupBy(
        "from_bank", utc_date("ts").alias("transfer_date")
    ).agg(
        count("*").alias("n_transfers"),
        *(
            hll_sketch_agg(xxhash64(*key), REGISTER_BITS).alias(name)
            for name, key in SKETCH_KEYS.items()
        ),
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per bank and day from the sketches. Rows with a null date roll up all days."""
    all_days = sketches.groupBy("from_bank").agg(
        F.sum("n_transfers").alias("n_transfers"),
        *(hll_union_agg(name).alias(name) for name in SKETCH_KEYS),
    )
    estimates = [
        hll_sketch_estimate(name).alias(f"approx_{name}") for name in SKETCH_KEYS
    ]
    combined = sketches.unionByName(all_days, allowMissingColumns=True)
    return combined.select("from_bank", "transfer_date", "n_transfers", *estimates)


def compute_amount_quantiles(transfers: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate quantiles of ``amount_paid`` per currency and format."""
    payments = transfers.where(col("amount_paid").isNotNull())
    stats = payments.groupBy("payment_currency", "payment_format").agg(
        count("*").alias("n_transfers"),
        F.min("amount_paid").alias("min_paid"),
        F.max("amount_paid").alias("max_paid"),
        percentile_approx(
            "amount_paid", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_exprs = {name: get("quantiles", i) for i, name in enumerate(QUANTILES)}
    return stats.withColumns(quantile_exprs).drop("quantiles")
