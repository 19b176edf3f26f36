"""Data profiling: column statistics, late arrivals and feature drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    length,
    lit,
    log,
    unix_micros,
    when,
)

from wireloom.functions.logic import explode_records, coalesce_zero
from wireloom.functions.times import HOUR, MINUTE, hour_number, hour_of_day, utc_date
from wireloom.operators.ordered import with_preceding_max
from wireloom.runtime.scratch import materialize
from wireloom.schema import AMOUNT_TYPE, FIELDS, Field

DELAY_MINUTES = (0, 15, 60, 180, 360, 1440)
DRIFT_INPUT_COLUMNS = ("ts", "from_bank", "payment_currency", "payment_format")
# Added to every bucket's count to keep the drift finite when a bucket appears in only one dataset.
SMOOTHING = 0.5


def profile_columns(transfers: DataFrame) -> DataFrame:
    """Compute each column's null, empty and distinct counts, top value frequency and maximum string length."""
    unpivoted = transfers.select(
        explode_records(_to_value_columns(field) for field in FIELDS)
    )
    value_counts = unpivoted.groupBy("column_name", "text", "number").count()
    # Placeholder rows ensure that all eleven columns are reported even if the input is empty.
    placeholders = transfers.sparkSession.range(0, 1, 1, 1).select(
        explode_records(
            {"column_name": lit(field.column), "count": lit(0)} for field in FIELDS
        )
    )
    is_null = col("text").isNull() & col("number").isNull()
    count = col("count")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(is_null, count)).alias("n_null"),
            coalesce_zero(F.sum(when(col("text") == "", count))).alias("n_empty"),
            count_if(~is_null).alias("n_distinct"),
            coalesce_zero(F.max(when(~is_null, count))).alias("top_count"),
            F.max(length("text")).alias("max_length"),
        )
    )


def profile_lateness(
    parsed: DataFrame, delay_minutes: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Count late and dropped messages per arrival date and watermark delay.

    A message is late if its event time is before the watermark: the maximum event time of earlier
    arrivals, minus the delay. It is dropped from the hourly facts only if its entire hour is before the watermark.
    """
    events = materialize(
        parsed.dropna(subset=["ts"]).select(
            "msg_offset", "ts", utc_date("broker_ts").alias("day")
        )
    )
    with_max_ts = with_preceding_max(events, ["msg_offset"], lead=unix_micros("ts"))
    agg_exprs = [F.count("*").alias("n_messages")]
    for delay in delay_minutes:
        watermark = col("lead") - delay * MINUTE
        agg_exprs.append(
            count_if(unix_micros("ts") < watermark).alias(f"behind_{delay}")
        )
        agg_exprs.append(
            count_if((hour_number("ts") + 1) * HOUR <= watermark).alias(
                f"dropped_{delay}"
            )
        )
    per_delay = (
        {
            "broker_date": "day",
            "delay_minutes": lit(delay),
            "n_messages": "n_messages",
            "n_behind": f"behind_{delay}",
            "n_dropped": f"dropped_{delay}",
        }
        for delay in delay_minutes
    )
    return with_max_ts.groupBy("day").agg(*agg_exprs).select(explode_records(per_delay))


def compute_feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of four features between two sets of transfers, by bucket."""
    buckets = {
        "payment_format": col("payment_format"),
        "payment_currency": col("payment_currency"),
        "from_bank": col("from_bank").cast("string"),
        "hour": hour_of_day("ts").cast("string"),
    }
    features = explode_records(
        {"feature": lit(name), "bucket": bucket} for name, bucket in buckets.items()
    )
    combined = history.select(features, lit(False).alias("is_live")).union(
        live.select(features, lit(True))
    )
    counts = materialize(
        combined.groupBy("feature", "bucket").agg(
            count_if(~col("is_live")).alias("history_count"),
            count_if("is_live").alias("live_count"),
        )
    )
    smoothed_history = col("history_count") + SMOOTHING
    smoothed_live = col("live_count") + SMOOTHING
    # Both broadcast tables have only four rows, one per feature.
    count_totals = counts.groupBy("feature").agg(
        F.sum(smoothed_history).alias("old_mass"),
        F.sum(smoothed_live).alias("new_mass"),
    )
    p = smoothed_history / col("old_mass")
    q = smoothed_live / col("new_mass")
    bucket_psi = counts.join(broadcast(count_totals), "feature").select(
        *counts.columns, ((q - p) * log(q / p)).alias("drift")
    )
    feature_psi = bucket_psi.groupBy("feature").agg(
        F.sum("drift").alias("feature_drift")
    )
    return bucket_psi.join(broadcast(feature_psi), "feature")


def _to_value_columns(field: Field) -> dict[str, Column]:
    """Represent a field as a string or a bigint, so all columns unpivot to one schema without string formatting."""
    value = col(field.column)
    if field.sql_type == "string":
        text, number = value, lit(None)
    else:
        text = lit(None)
        number = {"timestamp": unix_micros(value), AMOUNT_TYPE: value * 100}.get(
            field.sql_type, value
        )
    return {
        "column_name": lit(field.column),
        "text": text.cast("string"),
        "number": number.cast("bigint"),
    }
