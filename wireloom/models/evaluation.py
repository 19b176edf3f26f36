"""Time-based train/test splitting and classification metrics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from wireloom.functions.logic import coalesce_zero
from wireloom.operators.ordered import running_totals_in_ranges


def compute_training_cutoff(
    transfers: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> Column:
    """Return the exact ``train_fraction`` quantile of the non-null transfer timestamps as a literal column."""
    timestamped_df = transfers.where(col("ts").isNotNull())
    cumulative_counts = running_totals_in_ranges(
        timestamped_df.groupBy("ts").count(), [], ["ts"], reached=col("count")
    )
    reaches_fraction = (
        col("reached") * train_fraction.denominator
        >= timestamped_df.agg(count("*")).scalar() * train_fraction.numerator
    )
    cutoff_micros = (
        cumulative_counts.where(reaches_fraction)
        .agg(unix_micros(F.min("ts")))
        .first()[0]
    )
    return timestamp_micros(lit(cutoff_micros).cast("bigint"))


def compute_quality_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and average precision of the labelled rows."""
    labelled_df = scored_df.dropna(subset=["is_laundering", "score"])
    counts_by_score = labelled_df.groupBy((-col("score")).alias("level")).agg(
        count_if("is_laundering").alias("true"),
        count_if(~col("is_laundering")).alias("false"),
    )
    curve = running_totals_in_ranges(
        counts_by_score,
        [],
        ["level"],
        hits=col("true"),
        alarms=col("true") + col("false"),
    )
    positives = col("true").cast("double")
    negatives = col("false").cast("double")
    return curve.agg(
        coalesce_zero(F.max("alarms")).alias("n_labelled"),
        coalesce_zero(F.sum("true")).alias("n_laundering"),
        try_divide(
            F.sum(negatives * (col("hits") - positives / 2)),
            F.sum(positives) * F.sum(negatives),
        ).alias("roc_auc"),
        try_divide(
            F.sum(positives * col("hits") / col("alarms")), F.sum(positives)
        ).alias("average_precision"),
    )


def compute_threshold_metrics(scored_df: DataFrame, steps: int = 100) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for alerting at or above each threshold.

    Unlabelled rows count only as alerts. Thresholds are the multiples of ``1 / steps`` at which the
    alerts change, so the unpartitioned window has few rows.
    """
    label = col("is_laundering")
    bins = (
        scored_df.dropna(subset=["score"])
        .groupBy((floor(col("score") * steps) / steps).alias("threshold"))
        .agg(
            count("*").alias("n_alerts"),
            count_if(label).alias("true_positives"),
            count_if(~label).alias("false_positives"),
        )
    )
    at_or_above_window = Window.orderBy(desc("threshold"))
    below_window = at_or_above_window.rowsBetween(1, Window.unboundedFollowing)
    counts = {
        name: F.sum(name).over(at_or_above_window)
        for name in ("n_alerts", "true_positives", "false_positives")
    }
    tp, fp, fn = map(col, ("true_positives", "false_positives", "false_negatives"))
    return bins.withColumns(
        {**counts, "false_negatives": coalesce_zero(F.sum(tp).over(below_window))}
    ).withColumns(
        {
            "alert_precision": try_divide(tp, tp + fp),
            "alert_recall": try_divide(tp, tp + fn),
            "f1": try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
