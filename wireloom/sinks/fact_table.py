"""An hourly fact table maintained by batch loads, deduplication, backfills, streaming and late-arriving files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, max_by, min_by, struct

from wireloom.functions.times import utc_date
from wireloom.operators import facts, quality
from wireloom.operators.landing import parse_landing
from wireloom.operators.quality import blank_to_null
from wireloom.runtime.scratch import materialize, short_lived_scratch
from wireloom.schema import FACT_SCHEMA, PAIR_KEY
from wireloom.sinks.tables import DailyTable

KEY = ("window_start", *PAIR_KEY)


class FactTable:
    """A date-partitioned fact table in which each step rewrites only the partitions it has rows for.

    Steps commit their input IDs with the data and skip inputs that are already recorded, so reruns are
    idempotent, even after an interruption. ``last_step`` is the step that last set a fact's count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._days = DailyTable(
            spark,
            path,
            f"{FACT_SCHEMA}, last_step string",
            day=utc_date("window_start"),
        )

    def read(self) -> DataFrame:
        return self._days.read().drop("batch_id")

    def load(self, batches: DataFrame) -> None:
        """Validate and append fact batches. Rows with a null ``window_start`` are quarantined as ``unplaced``."""
        new_batches = self._unseen(batches, "load", col("batch_id"))
        if new_batches.isEmpty():
            return
        cleaned_df = facts.mark_valid(blank_to_null(new_batches.drop("file_name")))
        flagged_df = quality.flag_invalid(
            cleaned_df, facts.fact_expectations(cleaned_df), ["batch_id"]
        )
        new_facts = flagged_df.dropna(subset="window_start").withColumn(
            "last_step", lit("load")
        )
        existing_df = self._days.read(self._days.days_of(new_facts))
        self._days.commit(
            existing_df.unionByName(new_facts),
            merged=new_batches,
            unplaced=flagged_df.where(isnull("window_start")),
        )

    def repair(self, affected_facts: DataFrame) -> None:
        """Deduplicate the partitions of ``affected_facts``, preferring the latest batch, then the highest count."""
        key_counts = (
            self._days.read(self._days.days_of(affected_facts)).groupBy(*KEY).count()
        )
        if partition_dates := self._days.days_of(key_counts.where(col("count") > 1)):
            latest_row = F.max(
                struct("batch_id", "count", "window_end", "soundness", "last_step")
            ).alias("row")
            self._days.commit(
                self._days.read(partition_dates)
                .groupBy(*KEY)
                .agg(latest_row)
                .select(*KEY, "row.*")
            )

    def backfill(self, transfers: DataFrame) -> None:
        """Overwrite each partition that ``transfers`` covers at most once, so reruns preserve later updates."""
        new_transfers = self._unseen(
            transfers.dropna(subset="ts"), "backfill", utc_date("ts")
        )
        if not new_transfers.isEmpty():
            self._days.commit(
                _validate_and_tag_facts(
                    facts.count_by_window_and_pair(blank_to_null(new_transfers)),
                    "backfill",
                ),
                merged=new_transfers,
            )

    def add_batch(self, counts: DataFrame, batch_id: int) -> None:
        """Merge the counts from one streaming micro-batch."""
        new_counts = self._unseen(counts, "stream", lit(batch_id))
        self._add(blank_to_null(new_counts.drop("file_name")), "stream", new_counts)

    def add_landed(self, lines: DataFrame) -> None:
        """Merge transfer counts from unprocessed landing files, regardless of how late they arrive."""
        new_lines = self._unseen(lines, "late", col("file_name"))
        self._add(
            facts.count_by_window_and_pair(
                blank_to_null(parse_landing(new_lines, facts.FACT_INPUT_COLUMNS))
            ),
            "late",
            new_lines,
        )

    def _add(self, counts: DataFrame, step: str, inputs: DataFrame) -> None:
        """Upsert ``counts``, incrementing existing facts while preserving their ``window_end`` and ``soundness``."""
        with short_lived_scratch(self.spark):
            updates = materialize(_validate_and_tag_facts(counts, step))
            if not (partition_dates := self._days.days_of(updates)):
                return
            existing_df = self._days.read(partition_dates).withColumn(
                "is_stored", lit(True)
            )
            merged_df = (
                existing_df.unionByName(updates.withColumn("is_stored", lit(False)))
                .groupBy(*KEY)
                .agg(
                    F.sum("count").alias("count"),
                    min_by("last_step", "is_stored").alias("last_step"),
                    *(
                        max_by(name, "is_stored").alias(name)
                        for name in ("window_end", "batch_id", "soundness")
                    ),
                )
            )
            self._days.commit(merged_df, merged=inputs)

    def _unseen(self, df: DataFrame, step: str, input_id: Column) -> DataFrame:
        return self._days.unseen(
            df.withColumn("file_name", concat(lit(f"{step}/"), input_id.cast("string")))
        )


def _validate_and_tag_facts(counts: DataFrame, step: str) -> DataFrame:
    return facts.validate_counts(counts).withColumns(
        {"batch_id": lit(None).cast("bigint"), "last_step": lit(step)}
    )
