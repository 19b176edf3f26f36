"""Baseline forecast of hourly transfer counts per currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sum_distinct,
    timestamp_micros,
    when,
)

from wireloom.functions.logic import coalesce_zero
from wireloom.functions.times import HOUR, hour_number
from wireloom.runtime.scratch import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def forecast_last_week(
    transfers: DataFrame, decay: float = 0.85, prior: float = 100.0
) -> DataFrame:
    """Forecast the last seven days of the history from all earlier weeks, and return forecasts with actuals.

    Each week has ``decay`` times the weight of the following week.

    The baseline is the currency's weekly volume, distributed by the weekday and hour-of-day seasonality
    of all currencies combined. It is blended with the currency's observed count for that hour of the
    week, which dominates once the expected weighted count exceeds ``prior`` transfers.
    """
    valid_transfers = transfers.dropna(subset=["ts", "payment_currency"])
    hourly = materialize(
        valid_transfers.groupBy(
            "payment_currency", hour_number("ts").alias("hour")
        ).count()
    )
    last_hour = hourly.agg(coalesce_zero(F.max("hour"))).first()[0]
    start_hour = (last_hour // HOURS_PER_DAY + 1) * HOURS_PER_DAY - HOURS_PER_WEEK
    offset = col("hour") - start_hour
    slot = col("slot")
    calendar = {
        "weekday": floor(slot / HOURS_PER_DAY),
        "hour_of_day": slot % HOURS_PER_DAY,
    }
    slot_counts = hourly.withColumns(
        {
            "age": -floor(offset / HOURS_PER_WEEK),
            "slot": pmod(offset, lit(HOURS_PER_WEEK)),
        }
    )
    history = slot_counts.where(col("age") > 0)
    weight = F.pow(
        decay, col("age") - history.agg(coalesce_zero(F.min("age"))).first()[0]
    )

    def count_where(condition: Column, factor: Column | int = 1) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count") * factor)))

    training = history.withColumns({**calendar, "count": col("count") * weight})
    volume, effective_weeks = training.agg(F.sum("count"), sum_distinct(weight)).first()
    currency_volumes = training.groupBy("payment_currency").agg(
        F.sum("count").alias("volume")
    )
    grid = currency_volumes.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).withColumns(calendar)
    for date_part in calendar:
        # Safe to broadcast: at most 7 weekday rows or 24 hour rows.
        shares = training.groupBy(date_part).agg(
            (F.sum("count") / (volume or 1)).alias(f"{date_part}_share")
        )
        grid = grid.join(broadcast(shares), date_part, "left")
    observed = slot_counts.groupBy("payment_currency", "slot").agg(
        count_where(col("age") == 0).alias("actual"),
        count_where(col("age") == 1).alias("week_ago"),
        count_where(col("age") > 0, weight).alias("seen"),
    )
    expected = (
        col("volume")
        * coalesce_zero("weekday_share")
        * coalesce_zero("hour_of_day_share")
    )
    forecast = (
        expected
        / (effective_weeks or 1)
        * (coalesce_zero("seen") + prior)
        / (expected + prior)
    )
    return grid.join(observed, ["payment_currency", "slot"], "left").select(
        "payment_currency",
        timestamp_micros((slot.cast("bigint") + start_hour) * HOUR).alias("hour_start"),
        coalesce_zero("actual").alias("actual_count"),
        coalesce_zero("week_ago").alias("week_ago_count"),
        forecast.alias("forecast"),
    )
