"""Hourly facts: transfer counts per sender-receiver pair and UTC hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from wireloom.functions.logic import coalesce_zero
from wireloom.operators.quality import (
    VALID,
    Expectation,
    MinAtLeast,
    NotNull,
    flag_rows,
)
from wireloom.schema import FACT_KEY, FACT_KEY_SCHEMA, PAIR_KEY

# The fact window duration, and the minimum count allowed for any fact in a valid batch.
WINDOW = "1 hour"
MIN_COUNT = 1

FACT_INPUT_COLUMNS = ("ts", *PAIR_KEY)
MERGED_FACT_SCHEMA = f"{FACT_KEY_SCHEMA}, count bigint, added_count bigint, outcome string, soundness int"


def count_by_window_and_pair(
    transfers: DataFrame, ts_col: str = "ts", window: str = WINDOW
) -> DataFrame:
    """Count transfers per tumbling window and account pair. Null keys are grouped; null timestamps are dropped."""
    return with_window_bounds(
        transfers.groupBy(F.window(ts_col, window), *PAIR_KEY).count()
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return df.select(*bounds, "*").drop("window")


def mark_valid(facts: DataFrame) -> DataFrame:
    return facts.withColumn("soundness", lit(VALID))


def with_batch_metadata(facts: DataFrame, batch_id: int) -> DataFrame:
    """Add ``batch_id`` and mark the facts as valid, pending quality checks."""
    return mark_valid(facts.withColumn("batch_id", lit(batch_id).cast("bigint")))


def fact_expectations(
    facts: DataFrame, count_col: str = "count", min_count: int = MIN_COUNT
) -> list[Expectation]:
    """Return the fact table's expectations: no nulls in any column and no count below ``min_count``."""
    return [
        *(NotNull(name) for name in facts.columns),
        MinAtLeast(count_col, min_count),
    ]


def validate_counts(counts: DataFrame) -> DataFrame:
    """Validate counts that are not part of a batch, flagging each row with the fact expectations it fails."""
    return flag_rows(mark_valid(counts), fact_expectations(counts))


def mark_unchanged(counts: DataFrame) -> DataFrame:
    """Mark counts as unchanged, matching the output schema of ``upsert_facts``."""
    return counts.withColumns(
        {"added_count": lit(0).cast("bigint"), "outcome": lit("kept")}
    )


def upsert_facts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the counts in ``updates`` to ``existing``, labelling each fact as kept, inserted or updated."""
    combined = existing.select(*FACT_KEY, col("count").alias("old")).unionByName(
        updates.select(*FACT_KEY, col("count").alias("new")), allowMissingColumns=True
    )
    old_count = F.sum("old")
    added_count = F.sum("new")
    return combined.groupBy(*FACT_KEY).agg(
        (coalesce_zero(old_count) + coalesce_zero(added_count)).alias("count"),
        coalesce_zero(added_count).alias("added_count"),
        when(added_count.isNull(), "kept")
        .when(old_count.isNull(), "inserted")
        .otherwise("updated")
        .alias("outcome"),
    )


def get_latest_facts(batches: DataFrame) -> DataFrame:
    """Deduplicate facts by hour and account pair, keeping the latest batch's row and counting the copies.

    Ties within a batch go to the highest count, then the latest window end. ``conflicting`` flags differing counts.
    """
    grouped = batches.groupBy("window_start", *PAIR_KEY).agg(
        F.max(struct("batch_id", "transfer_count", "window_end")).alias("kept"),
        count("*").alias("n_copies"),
        (~F.min("transfer_count").eqNullSafe(F.max("transfer_count"))).alias(
            "conflicting"
        ),
    )
    return grouped.select(
        "window_start",
        "kept.window_end",
        *PAIR_KEY,
        "kept.transfer_count",
        "kept.batch_id",
        "n_copies",
        "conflicting",
    )
