"""Jobs that validate and backfill the transfer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wireloom.operators import accounts, profiling, reconcile
from wireloom.operators.extracts import parse_typed_records
from wireloom.runtime import folders
from wireloom.runtime.scratch import materialize, create_scratch_dir
from wireloom.schema import TRANSFER_SCHEMA
from wireloom.sinks.tables import AppendTable
from wireloom.sources import dataset


def merge_csv_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a stored copy of the history with transfers from the extracts that the live consumers missed.

    Duplicate rows are matched one-to-one, so merging the same extracts is idempotent. Lines without a
    valid timestamp are written to ``rejected_lines``. Returns the merged history with each row's ``origin``.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    history = AppendTable(
        spark, f"{output_dir}/merged_history", f"{TRANSFER_SCHEMA}, origin string"
    )
    if not history.commits():
        history.append(
            dataset.transfers(spark, data_dir).withColumn("origin", lit("history"))
        )
    is_rejected = col("ts").isNull()
    records = parse_typed_records(dataset.csv_lines(spark, data_dir))
    records = materialize(
        records.withColumn("line_text", when(is_rejected, col("line_text")))
    )
    with folders.replacing(spark, f"{output_dir}/rejected_lines") as staging_dir:
        records.where(is_rejected).select(
            "file_name", "line_no", "line_text"
        ).write.parquet(staging_dir)
    missing = reconcile.find_missing_transfers(
        records.where(~is_rejected), history.read()
    )
    history.append(missing.withColumn("origin", lit("backfill")))
    return history.read()


def reconcile_csv_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, extract-only and history-only transfers per day and sending bank."""
    extracted = parse_typed_records(dataset.csv_lines(spark, data_dir))
    return reconcile.reconcile_daily(extracted, dataset.transfers(spark, data_dir))


def repeated_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transfers in the history and how much they inflate the totals."""
    return reconcile.find_duplicates(dataset.transfers(spark, data_dir))


def account_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely spelling variants of the same account, which split its totals across several keys."""
    return accounts.find_spelling_variants(dataset.transfers(spark, data_dir))


def transfer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the history for nulls, empty strings, cardinality, skew and maximum length."""
    return profiling.profile_columns(dataset.transfers(spark, data_dir))
