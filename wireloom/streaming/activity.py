"""Streaming aggregations of account activity: running totals, sessions and heavy hitters."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, session_window, when

from wireloom.functions.accounts import is_valid_account
from wireloom.functions.logic import coalesce_zero
from wireloom.operators.ordered import top_k
from wireloom.operators.sides import (
    AMOUNT_COLUMNS,
    explode_sides,
    side_counts,
    sum_received,
    sum_sent,
)
from wireloom.schema import ACCOUNT_KEY_COLUMNS, SENDER_KEY
from wireloom.streaming.event_time import CLOCK, in_true_time, with_watermark

SUMMARY_SCHEMA = "direction string, bank int, account string, weight bigint"
HEAVY_HITTERS_SCHEMA = (
    "direction string, bank int, account string, approx_count bigint, n_messages bigint"
)
# Misra-Gries k: a summary has fewer than k counters per direction and undercounts by at most 1/k of the total.
SUMMARY_RESOLUTION = 1000


def aggregate_account_totals(transfers: DataFrame) -> DataFrame:
    """Aggregate sent and received message counts and amounts per account over the whole feed."""
    return (
        explode_sides(transfers, amount=AMOUNT_COLUMNS)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            *side_counts(),
            sum_sent("amount").alias("total_paid"),
            sum_received("amount").alias("total_received"),
        )
    )


def sessionize_by_sender(transfers: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Group each sender's transfers into sessions that close when inactivity exceeds ``gap``.

    Feed timestamps have minute granularity and partial aggregation combines equal timestamps, so even
    a hot key shuffles at most one row per minute per task.
    """
    valid_transfers = with_watermark(transfers.where(is_valid_account(*SENDER_KEY)))
    sessions = valid_transfers.groupBy(*SENDER_KEY, session_window(CLOCK, gap)).agg(
        count("*").alias("n_transfers"), F.sum("amount_paid").alias("total_paid")
    )
    bounds = [
        col(f"session_window.{bound}").alias(f"session_{bound}")
        for bound in ("start", "end")
    ]
    return in_true_time(
        sessions.select(*SENDER_KEY, *bounds, "n_transfers", "total_paid"),
        "session_start",
        "session_end",
    )


def merge_summary(
    summary: DataFrame, sides: DataFrame, resolution: int = SUMMARY_RESOLUTION
) -> DataFrame:
    """Merge a batch of ``direction``, ``bank``, ``account`` rows into a Misra-Gries summary.

    The weight at rank ``resolution`` is subtracted from every counter, and non-positive counters are dropped
    (Agarwal et al., "Mergeable Summaries", 2012). A row with a null account holds its direction's exact total.
    """
    weighted_df = summary.unionByName(sides.withColumn("weight", lit(1)))
    weight_sum = F.sum("weight").alias("weight")
    counters = (
        weighted_df.where(col("account").isNotNull())
        .groupBy("direction", *ACCOUNT_KEY_COLUMNS)
        .agg(weight_sum)
    )
    top_counters = top_k(
        counters, ["direction"], [desc("weight"), *ACCOUNT_KEY_COLUMNS], resolution
    )
    decrement = F.max(when(col("position") == resolution, col("weight"))).over(
        Window.partitionBy("direction")
    )
    retained_counters = (
        top_counters.withColumn("weight", col("weight") - coalesce_zero(decrement))
        .where(col("weight") > 0)
        .drop("position")
    )
    totals = summary.where(col("account").isNull()).unionByName(
        sides.withColumn("weight", lit(1))
    )
    return retained_counters.unionByName(
        totals.groupBy("direction").agg(weight_sum), allowMissingColumns=True
    )


def find_heavy_hitters(
    summary: DataFrame,
    min_share: Decimal = Decimal("0.005"),
    resolution: int = SUMMARY_RESOLUTION,
) -> DataFrame:
    """Return accounts that may reach ``min_share`` of their direction's messages, allowing for undercounting."""
    n_messages = F.max(when(col("account").isNull(), col("weight"))).over(
        Window.partitionBy("direction")
    )
    counters = summary.withColumn("n_messages", n_messages).where(
        col("account").isNotNull()
    )
    adjusted_min_share = min_share - Decimal(1) / resolution
    heavy_hitters = counters.where(
        col("weight") >= col("n_messages") * lit(adjusted_min_share)
    )
    return heavy_hitters.withColumnRenamed("weight", "approx_count")
