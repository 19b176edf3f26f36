"""End-to-end pipeline from CSV extracts to the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from wireloom.functions.logic import coalesce_zero
from wireloom.operators.quality import INVALID
from wireloom.operators.sides import explode_sides, is_sent
from wireloom.plans import files, ingestion, totals, warehouse
from wireloom.runtime.scratch import create_scratch_dir
from wireloom.schema import TOTAL_TYPE


def csv_to_warehouse_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the CSV extracts, land the messages, load the hourly facts and write all totals.

    Each step is idempotent and reads upstream output from ``output_dir``, so a rerun completes an
    interrupted run. Late-arriving extracts are counted in full, regardless of the age of their
    transfers. Returns per-bank control totals computed from the outputs.
    """
    work_dir = output_dir or create_scratch_dir(spark)
    files.feed_csv_to_messages(spark, data_dir, work_dir)
    landed = ingestion.stream_land_json(spark, work_dir, work_dir)
    facts = warehouse.stream_merge_hourly_facts(spark, work_dir, work_dir)
    totals.keyed_account_totals_out(spark, work_dir, work_dir)
    totals.keyed_account_totals_in(spark, work_dir, work_dir)
    paid = totals.bank_rollup_out(spark, work_dir, work_dir)
    received = totals.bank_rollup_in(spark, work_dir, work_dir)
    return _build_control_totals(landed, facts, paid, received)


def _build_control_totals(
    landed: DataFrame, facts: DataFrame, paid: DataFrame, received: DataFrame
) -> DataFrame:
    dfs = [
        explode_sides(landed).select("bank", "direction"),
        facts.select(col("from_bank").alias("bank"), "count", "soundness"),
        paid.withColumnRenamed("from_bank", "bank"),
        received.withColumnRenamed("to_bank", "bank"),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
        .groupBy("bank")
        .agg(
            count_if(is_sent()).alias("landed_sent"),
            F.sum("total_paid").cast(TOTAL_TYPE).alias("total_paid"),
            F.sum("total_received").cast(TOTAL_TYPE).alias("total_received"),
            coalesce_zero(F.sum("count")).alias("fact_transfers"),
            coalesce_zero(F.sum(when(col("soundness") == INVALID, col("count")))).alias(
                "unsound_transfers"
            ),
        )
    )
