"""Alert rules for the live feed."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, unix_date, xxhash64

from wireloom.functions.accounts import (
    is_valid_account,
    is_self_transfer,
    has_distinct_accounts,
)
from wireloom.functions.times import utc_date
from wireloom.operators.currency import with_euros
from wireloom.operators.facts import with_window_bounds
from wireloom.operators.ordered import running_totals
from wireloom.operators.sides import explode_account_sides, is_sent
from wireloom.operators.skew import lookup, sized_lookup
from wireloom.runtime.scratch import materialize
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    AMOUNT_TYPE,
    GRAND_TOTAL_TYPE,
    OUTBOUND,
    PAIR_KEY,
    PAIR_SCHEMA,
    SENDER_KEY,
)
from wireloom.sinks.sliced import SlicedTable
from wireloom.sinks.tables import AppendTable
from wireloom.streaming.event_time import CLOCK, in_true_time, with_watermark
from wireloom.streaming.static_tables import StaticLookupTable, relevant_to


def detect_velocity_alerts(
    transfers: DataFrame,
    min_transfers: int = 5,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Flag senders with at least ``min_transfers`` transfers in a sliding window, once the window closes."""
    valid_transfers = with_watermark(transfers.where(is_valid_account(*SENDER_KEY)))
    window_counts = valid_transfers.groupBy(
        F.window(CLOCK, window, slide), *SENDER_KEY
    ).agg(
        count("*").alias("n_transfers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return in_true_time(
        with_window_bounds(window_counts.where(col("n_transfers") >= min_transfers)),
        "window_start",
        "window_end",
    )


def build_watchlist(history: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of labelled laundering transfers per account, as sender or receiver."""
    laundering_transfers = history.where("is_laundering").withColumn(
        "is_self", is_self_transfer()
    )
    sides = explode_account_sides(laundering_transfers, "ts", "is_self").where(
        is_sent() | ~col("is_self")
    )
    return sides.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
        count("*").alias("n_labelled"), F.max("ts").alias("last_labelled_ts")
    )


class WatchlistMonitor:
    """Raises one alert for each side of a message whose account is in ``build_watchlist(history)``."""

    ALERT_SCHEMA = (
        f"msg_offset bigint, side string, bank int, account string, ts timestamp, amount_paid {AMOUNT_TYPE}, "
        "payment_currency string, n_labelled bigint, last_labelled_ts timestamp"
    )

    def __init__(self, history: DataFrame, alerts_path: str):
        self._watched = StaticLookupTable(build_watchlist(history), ACCOUNT_KEY_COLUMNS)
        self.alerts = AppendTable(history.sparkSession, alerts_path, self.ALERT_SCHEMA)

    def take(self, transfers: DataFrame, batch_id: int) -> None:
        detail_columns = ("msg_offset", "ts", "amount_paid", "payment_currency")
        sides = explode_account_sides(
            transfers, *detail_columns, side=(lit("sender"), lit("receiver"))
        )
        self.alerts.append(self._watched.lookup(sides, "inner"), batch_id)


class DailyLimitMonitor:
    """Raises one alert per sender per day, on the message that brings the daily total to or above the limit.

    Totals are stored in a table because per-key streaming state would route all of a hot key's
    messages through one task. Each batch reads only its own date partitions, and only payments from
    senders who reach the limit in that batch are sorted by ``arrival_order``.
    """

    KEY = (*SENDER_KEY, "transfer_date")
    KEY_SCHEMA = "from_bank int, from_account string, transfer_date date"
    SUM_SCHEMA = f"running_eur {GRAND_TOTAL_TYPE}, n_transfers bigint"

    def __init__(
        self,
        rates: DataFrame,
        alerts_path: str,
        totals_path: str,
        arrival_order: Sequence[str],
        limit: Decimal = Decimal(10_000),
    ):
        spark = rates.sparkSession
        self._rates = rates
        self._arrival_order = arrival_order
        self._limit = limit
        totals_schema = f"{self.KEY_SCHEMA}, eur {GRAND_TOTAL_TYPE}, n bigint"
        self._added = SlicedTable(
            spark, totals_path, totals_schema, slice_of=unix_date("transfer_date")
        )
        alert_schema = (
            f"{self.KEY_SCHEMA}, msg_offset bigint, ts timestamp, {self.SUM_SCHEMA}"
        )
        self.alerts = AppendTable(spark, alerts_path, alert_schema)

    def payments(self, transfers: DataFrame) -> DataFrame:
        """Build the input stream for ``take``: positive payments in euros with a valid sender and timestamp."""
        eur_transfers = with_euros(
            transfers.where(is_valid_account(*SENDER_KEY)).dropna(subset=["ts"]),
            self._rates,
            (OUTBOUND,),
        )
        positive_payments = eur_transfers.where(col("paid_eur") > 0).withColumn(
            "transfer_date", utc_date("ts")
        )
        return positive_payments.select(
            *self.KEY, *self._arrival_order, "ts", "paid_eur"
        )

    def take(self, payments: DataFrame, batch_id: int) -> None:
        """Write a batch's alerts and totals. Prior totals cover only earlier batches, so retries are idempotent."""
        batch_totals = materialize(
            payments.groupBy(*self.KEY).agg(
                F.sum("paid_eur").alias("eur"), count("*").alias("n")
            )
        )
        prior_batches = relevant_to(
            batch_totals,
            self._added.read_slices_of(batch_totals, before=batch_id),
            self.KEY,
        )
        prior_totals = prior_batches.groupBy(*self.KEY).agg(
            F.sum("eur").alias("before_eur"), F.sum("n").alias("before_n")
        )
        totals = batch_totals.join(prior_totals, list(self.KEY), "left").fillna(0)
        before_eur = col("before_eur")
        breaches = totals.where(
            (before_eur < self._limit) & (before_eur + col("eur") >= self._limit)
        )
        self.alerts.append(
            self._crossings(payments, breaches.drop("eur", "n")), batch_id
        )
        self._added.append(batch_totals, batch_id)

    def _crossings(self, payments: DataFrame, prior_totals: DataFrame) -> DataFrame:
        candidates = sized_lookup(payments, prior_totals, self.KEY, "inner")
        cumulative_df = running_totals(
            candidates, self.KEY, self._arrival_order, eur=col("paid_eur"), n=lit(1)
        )
        running_eur = col("before_eur") + col("eur")
        breaches = cumulative_df.where(
            (running_eur >= self._limit) & (running_eur - col("paid_eur") < self._limit)
        )
        return breaches.withColumns(
            {
                "running_eur": running_eur.cast(GRAND_TOTAL_TYPE),
                "n_transfers": col("before_n") + col("n"),
            }
        )


class NewPayeeMonitor:
    """Raises an alert the first time a sender known from the history pays a new payee.

    The alert table also serves as deduplication state for reported pairs. Like the known pairs, it is
    bucketed by sender, and each batch reads only the buckets it touches.
    """

    ALERT_BUCKETS = 16
    DETAILS = ("ts", "amount_paid", "payment_currency")
    ALERT_SCHEMA = (
        f"{PAIR_SCHEMA}, msg_offset bigint, ts timestamp, amount_paid {AMOUNT_TYPE}, payment_currency string, "
        "known_payees bigint"
    )

    def __init__(
        self, history: DataFrame, alerts_path: str, arrival_order: Sequence[str]
    ):
        self._known = StaticLookupTable(
            history.where(has_distinct_accounts()).select(*PAIR_KEY).distinct(),
            SENDER_KEY,
        )
        self._first = F.min(struct(*arrival_order, *self.DETAILS)).alias("first")
        bucket = pmod(xxhash64(*SENDER_KEY), lit(self.ALERT_BUCKETS))
        self.alerts = SlicedTable(
            history.sparkSession, alerts_path, self.ALERT_SCHEMA, bucket
        )

    def take(self, transfers: DataFrame, batch_id: int) -> None:
        transfers_by_pair = transfers.where(has_distinct_accounts()).groupBy(*PAIR_KEY)
        first_payments = materialize(
            transfers_by_pair.agg(self._first).select(*PAIR_KEY, "first.*")
        )
        known_pairs = self._known.relevant_to(first_payments)
        reported_pairs = relevant_to(
            first_payments,
            self.alerts.read_slices_of(first_payments, before=batch_id).select(
                *PAIR_KEY
            ),
            PAIR_KEY,
        )
        payee_counts = known_pairs.groupBy(*SENDER_KEY).agg(
            count("*").alias("known_payees")
        )
        new_pairs = first_payments.join(
            known_pairs.unionByName(reported_pairs), list(PAIR_KEY), "left_anti"
        )
        self.alerts.append(
            lookup(new_pairs, payee_counts, SENDER_KEY, "inner"), batch_id
        )
