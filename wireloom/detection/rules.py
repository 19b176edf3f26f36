"""Account-level alert rules."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from wireloom.functions.accounts import (
    is_valid_account,
    is_self_transfer,
    has_distinct_accounts,
)
from wireloom.functions.logic import explode_records
from wireloom.functions.times import DAY, day_number, shift_timestamp
from wireloom.operators.ordered import histogram_medians, with_median
from wireloom.operators.sides import (
    CURRENCY_COLUMNS,
    explode_account_sides,
    explode_sides,
    is_sent,
)
from wireloom.operators.skew import find_hot_keys, sized_lookup
from wireloom.operators.timeline import max_before, over_time, total
from wireloom.runtime.scratch import materialize
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    AMOUNT_TYPE,
    PAIR_KEY,
    RECEIVER_KEY,
    SENDER_KEY,
    TOTAL_TYPE,
    TRANSFER_COLUMNS,
)

SENDER_CURRENCY_KEY = (*SENDER_KEY, "payment_currency")
# A payment is a pass-through if it forwards at least this fraction of a receipt within this time window.
PASS_THROUGH_MIN_RATIO = Decimal("0.9")
PASS_THROUGH_WINDOW = DAY


def filter_timed_links(transfers: DataFrame) -> DataFrame:
    """Return transfers that have a timestamp and are between two distinct accounts."""
    return transfers.where(col("ts").isNotNull() & has_distinct_accounts())


def detect_structuring(
    transfers: DataFrame,
    reporting_limit: int = 10_000,
    margin: int = 1_000,
    min_payments: int = 3,
) -> DataFrame:
    """Return the peak 24-hour window of each sender with ``min_payments`` or more just under the reporting limit."""
    amount_paid = col("amount_paid")
    near_limit = transfers.where(
        is_valid_account(*SENDER_KEY)
        & (amount_paid >= reporting_limit - margin)
        & (amount_paid < reporting_limit)
    )
    deduplicated = near_limit.dropna(subset=["ts", "payment_currency"]).dropDuplicates(
        list(TRANSFER_COLUMNS)
    )
    rolling_totals = over_time(
        materialize(deduplicated.select(*SENDER_CURRENCY_KEY, "ts", "amount_paid")),
        "ts",
        payments=total(lit(1), by=SENDER_CURRENCY_KEY, since=1 - DAY),
        amount=total(amount_paid, by=SENDER_CURRENCY_KEY, since=1 - DAY),
    )
    peaks = rolling_totals.groupBy(*SENDER_CURRENCY_KEY).agg(
        F.max("payments").alias("peak_count"),
        F.min(struct(-col("payments"), "ts", "amount")).alias("peak"),
        count("*").alias("n_near_limit"),
    )
    return peaks.where(col("peak_count") >= min_payments).select(
        *SENDER_CURRENCY_KEY,
        "peak_count",
        col("peak.ts").alias("peak_end"),
        col("peak.amount").cast(TOTAL_TYPE).alias("peak_amount"),
        "n_near_limit",
    )


def detect_fan_in_out(transfers: DataFrame, min_counterparties: int = 6) -> DataFrame:
    """Find accounts that pay, or are paid by, at least ``min_counterparties`` distinct accounts within 24 hours.

    A counterparty is active for 24 hours after a transfer. Trimming those intervals so that they never
    overlap turns the sliding distinct count into a running sum of +1 and -1, which avoids collecting
    sets of counterparties. All of a pair's transfers on the same date collapse into one interval.
    """
    daily_intervals = (
        filter_timed_links(transfers)
        .groupBy(*PAIR_KEY, day_number("ts").alias("day"))
        .agg(
            F.min("ts").alias("first"),
            shift_timestamp(F.max("ts"), DAY).alias("leaves"),
        )
    )
    previous_end = lag("leaves").over(Window.partitionBy(*PAIR_KEY).orderBy("day"))
    interval_start = greatest("first", previous_end)
    intervals = materialize(
        daily_intervals.select(
            *PAIR_KEY,
            interval_start.alias("enters"),
            "leaves",
            previous_end.isNull().alias("is_new"),
        )
    )
    group_key = (*ACCOUNT_KEY_COLUMNS, "direction")
    start_event = {"ts": "enters", "step": lit(1), "is_new": "is_new"}
    end_event = {"ts": "leaves", "step": lit(-1), "is_new": lit(False)}
    events = explode_sides(intervals, "enters", "leaves", "is_new").select(
        *group_key, explode_records([start_event, end_event])
    )
    running_counts = over_time(events, "ts", in_view=total(col("step"), by=group_key))
    peaks = (
        running_counts.where(
            col("is_new") | ((col("step") > 0) & (col("in_view") >= min_counterparties))
        )
        .groupBy(*group_key)
        .agg(
            F.max("in_view").alias("peak_counterparties"),
            F.min(struct(-col("in_view"), "ts"))["ts"].alias("peak_end"),
            count_if("is_new").alias("all_counterparties"),
        )
    )
    return peaks.where(col("peak_counterparties") >= min_counterparties)


def detect_pass_throughs(transfers: DataFrame) -> DataFrame:
    """Find payments that forward nearly all of the sender's most recent receipt in the same currency.

    Receipts and payments share one timeline per account, so the as-of match needs no join.
    """
    null_value = lit(None)
    events = explode_sides(
        filter_timed_links(transfers),
        "ts",
        currency=CURRENCY_COLUMNS,
        amount=("amount_paid", "amount_received"),
        to_bank=("to_bank", null_value),
        to_account=("to_account", null_value),
    ).where(col("currency").isNotNull() & (col("amount") > 0))
    receipt = when(~is_sent(), struct("ts", "amount"))
    with_funding = over_time(
        events, "ts", funding=max_before(receipt, by=(*ACCOUNT_KEY_COLUMNS, "currency"))
    )
    funding_amount = col("funding.amount")
    is_within_window = col("ts") <= shift_timestamp("funding.ts", PASS_THROUGH_WINDOW)
    return with_funding.where(
        is_sent()
        & is_within_window
        & col("amount").between(
            funding_amount * lit(PASS_THROUGH_MIN_RATIO), funding_amount
        )
    ).select(
        "ts",
        col("bank").alias("from_bank"),
        col("account").alias("from_account"),
        *RECEIVER_KEY,
        col("amount").alias("amount_paid"),
        col("currency").alias("payment_currency"),
        col("funding.ts").alias("funded_ts"),
        funding_amount.alias("funded_amount"),
    )


def detect_reactivations(
    transfers: DataFrame, dormant_days: int = 14, min_transfers: int = 3
) -> DataFrame:
    """Find accounts that reactivate after ``dormant_days`` with at least ``min_transfers`` transfers in 24 hours.

    A dormant period always spans different dates, so reactivations are detected from one row per account
    and active date. Only the few transfers that follow a reactivation are then deduplicated and counted.
    """
    timestamped = transfers.where(col("ts").isNotNull())
    daily_activity = (
        explode_account_sides(timestamped, "ts")
        .groupBy(*ACCOUNT_KEY_COLUMNS, day_number("ts").alias("day"))
        .agg(F.min("ts").alias("wake_ts"), F.max("ts").alias("last"))
    )
    gaps = daily_activity.withColumn(
        "quiet_since",
        lag("last").over(Window.partitionBy(*ACCOUNT_KEY_COLUMNS).orderBy("day")),
    )
    reactivation_key = (*ACCOUNT_KEY_COLUMNS, "wake_ts", "quiet_since")
    was_dormant = col("wake_ts") >= shift_timestamp("quiet_since", dormant_days * DAY)
    reactivations = gaps.where(was_dormant).select(*reactivation_key)
    activity = explode_account_sides(timestamped, *TRANSFER_COLUMNS).where(
        is_sent() | ~is_self_transfer()
    )
    is_first_day = col("ts").between(
        col("wake_ts"), shift_timestamp("wake_ts", DAY - 1)
    )
    first_day_activity = sized_lookup(
        activity, reactivations, ACCOUNT_KEY_COLUMNS, "inner"
    ).where(is_first_day)
    transfer_counts = (
        first_day_activity.distinct()
        .groupBy(*reactivation_key)
        .agg(count("*").alias("n_transfers"), count_if(is_sent()).alias("n_sent"))
    )
    return transfer_counts.where(col("n_transfers") >= min_transfers)


def detect_payment_outliers(
    transfers: DataFrame, mad_threshold: int = 10, min_payments: int = 10
) -> DataFrame:
    """Find payments over ``mad_threshold`` median absolute deviations above the sender's median in that currency.

    Medians are exact, and senders with fewer than ``min_payments`` payments are skipped.
    """
    amount_paid = col("amount_paid")
    payments = transfers.where(
        is_valid_account(*SENDER_KEY)
        & col("payment_currency").isNotNull()
        & (amount_paid > 0)
    )
    hot_keys = find_hot_keys(payments, SENDER_CURRENCY_KEY)
    with_stats = _with_small_group_medians(
        payments.where(~hot_keys.matches(*SENDER_CURRENCY_KEY)), min_payments
    )
    if hot_keys:
        with_stats = with_stats.unionByName(
            _with_large_group_medians(
                payments.where(hot_keys.matches(*SENDER_CURRENCY_KEY)), min_payments
            )
        )
    mad = col("median_deviation")
    return with_stats.where(
        (mad > 0) & (amount_paid > col("median_paid") + mad_threshold * mad)
    )


def _with_small_group_medians(payments: DataFrame, min_payments: int) -> DataFrame:
    amount_window = Window.partitionBy(*SENDER_CURRENCY_KEY).orderBy("amount_paid")
    group_size = count("*").over(
        amount_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    eligible_payments = (
        payments.withColumn("size", group_size)
        .where(col("size") >= min_payments)
        .drop("size")
    )
    deviations = _with_deviation(
        with_median(
            eligible_payments, SENDER_CURRENCY_KEY, "amount_paid", "median_paid"
        )
    )
    return with_median(
        deviations, SENDER_CURRENCY_KEY, "deviation", "median_deviation"
    ).drop("deviation")


def _with_large_group_medians(payments: DataFrame, min_payments: int) -> DataFrame:
    key = list(SENDER_CURRENCY_KEY)
    histogram = materialize(payments.groupBy(*key, "amount_paid").count())
    eligible_groups = (
        histogram.groupBy(*key)
        .agg(F.sum("count").alias("size"))
        .where(col("size") >= min_payments)
    )
    medians = histogram_medians(histogram, key, "amount_paid", "median_paid")
    median_deviations = histogram_medians(
        _with_deviation(histogram.join(medians, key)),
        key,
        "deviation",
        "median_deviation",
    )
    # Small enough to broadcast: one row per hot key.
    return payments.join(
        broadcast(
            eligible_groups.select(*key).join(medians, key).join(median_deviations, key)
        ),
        key,
    )


def _with_deviation(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "deviation", F.abs(col("amount_paid") - col("median_paid")).cast(AMOUNT_TYPE)
    )
