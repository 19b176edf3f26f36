"""Readers for the inputs in a data directory.

Any input can be a Parquet table named ``<name>.parquet``. The three text inputs can also be raw
files: CSV extracts in ``extracts/`` (falling back to ``sorted_extracts/``), JSON lines in ``landing/``,
and keyed totals in ``account_total_in/`` and ``account_total_out/``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wireloom import schema
from wireloom.runtime import folders
from wireloom.sources.feed import FolderFeed
from wireloom.sources.text_files import (
    list_matching_files,
    read_lines,
    read_numbered_lines,
    read_lines_with_position,
)

SORTED_EXTRACTS = "sorted_extracts"


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transfer history."""
    return spark.read.schema(schema.TRANSFER_SCHEMA).parquet(
        f"{data_dir}/transfers.parquet"
    )


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published euro exchange rates, including corrections."""
    return spark.read.schema(schema.RATE_SCHEMA).parquet(f"{data_dir}/fx_rates.parquet")


def fact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batches of hourly counts awaiting validation."""
    return spark.read.schema(schema.FACT_BATCH_SCHEMA).parquet(
        f"{data_dir}/fact_batches.parquet"
    )


def feed(data_dir: str) -> FolderFeed:
    """Return the data directory's live message feed."""
    return FolderFeed(f"{data_dir}/transfer_messages.parquet")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV extracts as numbered lines."""
    table_path = f"{data_dir}/csv_lines.parquet"
    if folders.exists(spark, table_path):
        return spark.read.schema(schema.LINE_SCHEMA).parquet(table_path)
    extracts_dir = f"{data_dir}/extracts"
    sorted_dir = f"{data_dir}/{SORTED_EXTRACTS}"
    has_only_sorted = folders.exists(spark, sorted_dir) and not folders.exists(
        spark, extracts_dir
    )
    return read_numbered_lines(spark, sorted_dir if has_only_sorted else extracts_dir)


def landing_lines(
    spark: SparkSession,
    data_dir: str,
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read lines from the landing directory. Lines from raw files have no ``line_no`` yet.

    ``file_filter`` filters rows by ``file_name``. Raw files that it excludes are never opened.
    """
    table_path = f"{data_dir}/landing_lines.parquet"
    landing_dir = f"{data_dir}/landing"
    if folders.exists(spark, table_path):
        lines = spark.read.schema(schema.LINE_SCHEMA).parquet(table_path)
        return file_filter(lines) if file_filter else lines
    return (
        read_lines_with_position(
            spark, list_matching_files(spark, landing_dir, file_filter)
        )
        if file_filter
        else read_lines(spark, landing_dir)
    )


def account_total_lines(
    spark: SparkSession,
    data_dir: str,
    sides: Sequence[schema.TransferSide] = schema.SIDES,
) -> DataFrame:
    """Read the stored account totals for one or both directions as unparsed lines."""
    directions = [side.direction for side in sides]
    table_path = f"{data_dir}/account_total_lines.parquet"
    if folders.exists(spark, table_path):
        return (
            spark.read.schema(schema.TOTAL_LINE_SCHEMA)
            .parquet(table_path)
            .where(col("direction").isin(directions))
        )
    direction_dfs = (
        read_lines(spark, f"{data_dir}/account_total_{direction}").select(
            lit(direction).alias("direction"), "*"
        )
        for direction in directions
    )
    return reduce(DataFrame.union, direction_dfs)
