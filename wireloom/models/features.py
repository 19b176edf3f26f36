"""Point-in-time transfer features. None of them depends on a later transfer or on any label."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    greatest,
    least,
    lit,
    log10,
    log1p,
    nvl,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from wireloom.functions.accounts import has_both_accounts, is_self_transfer
from wireloom.functions.logic import coalesce_zero
from wireloom.functions.times import DAY, HOUR, SECOND, hour_of_day, period_number
from wireloom.operators.currency import with_euros
from wireloom.operators.ordered import running_totals
from wireloom.operators.skew import find_hot_keys, salted_lookup
from wireloom.operators.timeline import (
    STRICTLY_BEFORE,
    Measure,
    max_before,
    over_time,
    with_time_measures_by_shared_key,
    total,
)
from wireloom.runtime.scratch import materialize
from wireloom.schema import OUTBOUND, PAIR_KEY, RECEIVER_KEY, SENDER_KEY

# Baselines only use transfers at least this old, as they must when a stream is scored against stored history.
BASELINE_LAG = DAY
BURST_DECAY_TIME = 4 * HOUR
LARGE_LOG_AMOUNT = math.log1p(1e7)
# A timestamp later than any transfer's, in microseconds.
MAX_TIME_SENTINEL = 2**60
# Fixed-point scale: sizes are summed as integers, so that sums do not depend on the order of addition.
SIZE_STEPS = 1000


def compute_graph_features(transfers: DataFrame) -> DataFrame:
    """Compute port numbers, time gaps and rolling counts, the usual inputs of models on a transfer multigraph.

    A port number is a neighbour's rank among the account's neighbours, ordered by time of first transfer.
    """
    valid_df = transfers.where(col("ts").isNotNull() & has_both_accounts())
    valid_df = valid_df.select("ts", *PAIR_KEY, "amount_paid", "is_laundering")
    ports = materialize(valid_df.groupBy(*PAIR_KEY).agg(F.min("ts").alias("first_ts")))
    ports = materialize(
        running_totals(ports, SENDER_KEY, ["first_ts", *RECEIVER_KEY], out_port=lit(1))
    )
    ports = running_totals(
        ports, RECEIVER_KEY, ["first_ts", *SENDER_KEY], in_port=lit(1)
    )
    ts_micros, one = unix_micros("ts"), lit(1)
    features_df = over_time(
        valid_df,
        "ts",
        last_sent=max_before(ts_micros, by=SENDER_KEY),
        sender_count_24h=total(one, by=SENDER_KEY, since=-DAY, until=STRICTLY_BEFORE),
        pair_count_before=total(one, by=PAIR_KEY, until=STRICTLY_BEFORE),
        last_received=max_before(ts_micros, by=RECEIVER_KEY),
        receiver_count_24h=total(
            one, by=RECEIVER_KEY, since=-DAY, until=STRICTLY_BEFORE
        ),
    )
    return salted_lookup(
        features_df, ports, PAIR_KEY, find_hot_keys(valid_df, PAIR_KEY)
    ).select(
        *valid_df.columns,
        "out_port",
        "in_port",
        period_number(ts_micros - col("last_sent"), SECOND).alias("sender_gap_seconds"),
        period_number(ts_micros - col("last_received"), SECOND).alias(
            "receiver_gap_seconds"
        ),
        "sender_count_24h",
        "receiver_count_24h",
        "pair_count_before",
    )


def with_size(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``size``, the log of the amount paid in euros, or in its original currency if that has no exchange rate."""
    size = log_amount(coalesce("paid_eur", "amount_paid"))
    return (
        with_euros(transfers, rates, (OUTBOUND,))
        .withColumn("size", size)
        .drop("paid_eur")
    )


def log_amount(amount: Column) -> Column:
    """Return ``log1p`` of a positive amount, otherwise 0. Outliers are compressed further to limit their influence."""
    log_value = log1p(greatest(amount.cast("double"), lit(0.0)))
    return when(
        log_value > LARGE_LOG_AMOUNT,
        LARGE_LOG_AMOUNT + log1p(log_value - LARGE_LOG_AMOUNT),
    ).otherwise(log_value)


def transfer_features() -> dict[str, Column]:
    """Return the row-level features of a transfer. Requires the ``size`` column."""
    amount_paid = col("amount_paid").cast("double")
    return {
        "size": col("size"),
        "starts_with_nine": log10(amount_paid) % 1 >= math.log10(9),
        "is_whole_amount": amount_paid % 1 == 0,
        "is_conversion": col("payment_currency") != col("receiving_currency"),
        "is_within_bank": col("from_bank") == col("to_bank"),
        "is_self_transfer": is_self_transfer(),
        "nearness_to_midnight": cos(hour_of_day("ts") * (math.tau / 24)),
    }


def baseline_features() -> dict[str, Column]:
    """Return features that compare a transfer with its sender's baseline.

    Requires the columns from ``with_sender_history`` or from a join with ``build_baseline_tables``.
    """
    mean_size = try_divide("sent_size", "sent_count") / SIZE_STEPS
    return {
        "is_new_payee": coalesce_zero("pair_count") == 0,
        "payee_familiarity": log1p(coalesce_zero("pair_count")),
        "sender_experience": log1p(coalesce_zero("sent_count")),
        "size_for_sender": _clamp(coalesce_zero(col("size") - mean_size), -3, 3),
    }


def burst_features() -> dict[str, Column]:
    """Return features for the recency and amount similarity of a low-activity sender's previous payment.

    Requires the columns from ``with_sender_history``.
    """
    scaled_gap = (unix_micros("ts") - unix_micros("last_sent.ts")) / BURST_DECAY_TIME
    burst_score = exp(-scaled_gap) / sqrt(1 + col("sent_count"))
    size_similarity = 1 - _clamp(F.abs(col("size") - col("last_sent.size")), 0, 1)
    return {"haste": burst_score, "hasty_repeat": burst_score * size_similarity}


def with_sender_history(history: DataFrame) -> DataFrame:
    """Add the sender's previous payment, and its baselines as of ``BASELINE_LAG`` before each transfer.

    A transfer with a null timestamp is compared with all timestamped ones, as a streaming message is.
    """
    return with_sender_baselines(
        history, last_sent=max_before(struct("ts", "size"), by=SENDER_KEY)
    )


def with_sender_baselines(history: DataFrame, **extra_measures: Measure) -> DataFrame:
    """Add the baseline columns of ``with_sender_history``, and any extra per-sender measures."""
    timestamped_df = history.withColumn(
        "moment", nvl("ts", timestamp_micros(lit(MAX_TIME_SENTINEL)))
    )
    return with_time_measures_by_shared_key(
        timestamped_df, "moment", SENDER_KEY, **_habits(), **extra_measures
    ).drop("moment")


def build_baseline_tables(history: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Aggregate all of ``history`` into baseline lookup tables for later transfers, one per join key."""
    aggregates_by_key = defaultdict(list)
    for name, measure in _habits().items():
        aggregates_by_key[measure.key].append(F.sum(measure.value).alias(name))
    return {
        key: history.groupBy(*key).agg(*aggregates)
        for key, aggregates in aggregates_by_key.items()
    }


def _habits() -> dict[str, Measure]:
    one = lit(1)
    return {
        "pair_count": total(one, by=PAIR_KEY, until=-BASELINE_LAG),
        "sent_count": total(one, by=SENDER_KEY, until=-BASELINE_LAG),
        "sent_size": total(
            (col("size") * SIZE_STEPS).cast("int"), by=SENDER_KEY, until=-BASELINE_LAG
        ),
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
