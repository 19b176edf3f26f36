"""Conversion to euros at the exchange rate effective on the transfer date."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from wireloom.functions.logic import coalesce_zero
from wireloom.functions.times import utc_date
from wireloom.operators.sides import (
    AMOUNT_COLUMNS,
    CURRENCY_COLUMNS,
    explode_sides,
    sum_received,
    sum_sent,
)
from wireloom.operators.skew import SizedTable
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    GRAND_TOTAL_TYPE,
    INBOUND,
    OUTBOUND,
    SIDES,
    TOTAL_TYPE,
    TransferSide,
)

EURO = "Euro"
EURO_COLUMNS = {OUTBOUND: "paid_eur", INBOUND: "received_eur"}
EURO_VALUES = tuple(EURO_COLUMNS.values())


def build_rate_calendar(rates: DataFrame) -> DataFrame:
    """Build daily rates for each currency from its first quote to its last, which is flagged ``is_last``.

    Non-positive rates are ignored, the latest publication for each day is used, and days without a
    quote are forward-filled.
    """
    quotes = (
        rates.where(col("eur_per_unit") > 0)
        .groupBy("currency", "rate_date")
        .agg(
            F.max(struct("published_at", "eur_per_unit"))["eur_per_unit"].alias("rate")
        )
        .withColumn(
            "next_date",
            lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date")),
        )
    )
    effective_dates = sequence(
        "rate_date", coalesce(date_sub("next_date", 1), "rate_date")
    )
    return quotes.select(
        "currency",
        explode(effective_dates).alias("rate_date"),
        "rate",
        col("next_date").isNull().alias("is_last"),
    )


def with_euros(
    transfers: DataFrame, rates: DataFrame, sides: tuple[TransferSide, ...] = SIDES
) -> DataFrame:
    """Add ``paid_eur`` and ``received_eur``, rounded to cents, or null if the amount or rate is missing.

    The rate calendar turns the as-of join into equi-joins. Its size depends on currencies and days, not
    transfer volume, so it can normally be broadcast and the transfers are not shuffled.
    Otherwise, hot currency and date keys are salted.
    """
    calendar = SizedTable.of(build_rate_calendar(rates).dropna(subset=["currency"]))
    converted = dated = transfers.withColumn("_date", utc_date("ts"))
    effective_rate = coalesce(
        "_rate", when(col("_date") > col("_final_date"), col("_final_rate"))
    )
    for side in sides:
        daily_rates = calendar.named(side.currency, "_date", "_rate", "_is_last")
        latest_rates = calendar.where("is_last").named(
            side.currency, "_final_date", "_final_rate", "_is_last"
        )
        rate = when(col(side.currency) == EURO, 1).otherwise(effective_rate)
        with_daily_rate = daily_rates.lookup(
            converted, [side.currency, "_date"], origin=dated
        ).drop("_is_last")
        converted = (
            latest_rates.lookup(with_daily_rate, [side.currency], origin=dated)
            .withColumn(EURO_COLUMNS[side], (col(side.amount) * rate).cast(TOTAL_TYPE))
            .drop("_rate", "_final_date", "_final_rate", "_is_last")
        )
    return converted.drop("_date")


def compute_rate_coverage(
    transfers: DataFrame, rates: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Report the number of amounts to convert and the effective rate's age per foreign currency and day.

    A rate is ``current`` for ``max_age_days`` after its date, then ``stale``. The default covers a long weekend.
    Counts are pre-aggregated, so the window holds at most two rows per currency and day.
    """
    sides = explode_sides(
        transfers, "ts", currency=CURRENCY_COLUMNS, amount=AMOUNT_COLUMNS
    )
    foreign_sides = sides.where(
        col("amount").isNotNull() & ~col("currency").eqNullSafe(EURO)
    )
    daily_counts = foreign_sides.groupBy(
        "currency", utc_date("ts").alias("transfer_date")
    ).agg(count("*").alias("n_amounts"))
    quotes = (
        rates.where(col("eur_per_unit") > 0).select("currency", "rate_date").distinct()
    )
    timeline = daily_counts.unionByName(
        quotes.withColumn("transfer_date", col("rate_date")), allowMissingColumns=True
    )
    effective_date = F.max("rate_date").over(
        Window.partitionBy("currency").orderBy("transfer_date")
    )
    age = datediff("transfer_date", "rate_date")
    status = (
        when(age <= max_age_days, "current")
        .when(age > max_age_days, "stale")
        .otherwise("missing")
    )
    coverage = timeline.withColumn("rate_date", effective_date).where(
        col("n_amounts").isNotNull()
    )
    return coverage.withColumns({"rate_age_days": age, "status": status})


def roll_up_euro_totals(converted: DataFrame) -> DataFrame:
    """Roll up euros paid and received per account, per bank and overall, counting sides that had no rate."""
    sides = explode_sides(converted, amount=AMOUNT_COLUMNS, eur=EURO_VALUES)
    account_totals = sides.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
        sum_sent("eur").alias("paid"),
        sum_received("eur").alias("received"),
        count_if(col("amount").isNotNull() & col("eur").isNull()).alias("unconverted"),
    )
    sums = [F.sum(name).alias(name) for name in ("paid", "received", "unconverted")]
    bank_totals = account_totals.groupBy("bank").agg(*sums)
    rollup = (
        account_totals.withColumn("level", lit("account"))
        .unionByName(
            bank_totals.withColumn("level", lit("bank")), allowMissingColumns=True
        )
        .unionByName(
            bank_totals.agg(*sums).withColumn("level", lit("all")),
            allowMissingColumns=True,
        )
    )
    paid, received = (
        coalesce_zero(name).cast(GRAND_TOTAL_TYPE) for name in ("paid", "received")
    )
    return rollup.select(
        "level",
        *ACCOUNT_KEY_COLUMNS,
        paid.alias("paid_eur"),
        received.alias("received_eur"),
        (received - paid).alias("net_eur"),
        coalesce_zero("unconverted").alias("n_unconverted"),
    )


def find_off_market_conversions(
    converted: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find conversions where ``received_eur`` deviates from ``paid_eur`` by more than the relative ``tolerance``."""
    paid = col("paid_eur")
    gap = col("received_eur") - paid
    conversions = converted.where(
        (col("payment_currency") != col("receiving_currency")) & (paid > 0)
    )
    return conversions.where(F.abs(gap) > paid * lit(tolerance)).withColumns(
        {"gap_eur": gap, "gap_share": gap.cast("double") / paid.cast("double")}
    )
