"""Reports on the transfer history."""

from pyspark.sql import DataFrame, SparkSession

from wireloom.operators import accounts, allocation, currency, sketches, volumes
from wireloom.runtime.scratch import create_scratch_dir
from wireloom.sinks.tables import MergeTable
from wireloom.sources import dataset


def convert_transfers_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add paid and received amounts in euros, using the FX rates in effect on each transfer date."""
    return currency.with_euros(
        dataset.transfers(spark, data_dir), dataset.fx_rates(spark, data_dir)
    )


def totals_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up paid and received euro totals by account, by bank and overall, counting amounts with no FX rate."""
    return currency.roll_up_euro_totals(convert_transfers_to_eur(spark, data_dir))


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amounts per currency and day, and classify their FX rate as current, stale or missing."""
    return currency.compute_rate_coverage(
        dataset.transfers(spark, data_dir), dataset.fx_rates(spark, data_dir)
    )


def off_market_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency conversions that gained or lost more than 5% at the day's rates."""
    return currency.find_off_market_conversions(
        convert_transfers_to_eur(spark, data_dir)
    )


def account_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net position (received minus paid) for each account and currency."""
    return accounts.compute_net_positions(dataset.transfers(spark, data_dir))


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger with signed entries for both parties to each transfer and running balances per currency."""
    return accounts.build_ledger(dataset.transfers(spark, data_dir))


def allocate_payments_to_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each payment to receipts in FIFO order to trace its source of funds."""
    return allocation.oldest_first(dataset.transfers(spark, data_dir))


def top_accounts_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 accounts by total amount for each direction and currency."""
    return accounts.get_top_accounts(dataset.transfers(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's three most frequent payees and their share of its transfers."""
    return accounts.get_top_payees(dataset.transfers(spark, data_dir))


def interbank_net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net settlement amount for each bank pair and currency."""
    return volumes.compute_net_settlement(dataset.transfers(spark, data_dir))


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, senders and laundering labels in a cube over day, currency and payment format."""
    return volumes.cube(dataset.transfers(spark, data_dir))


def bank_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each bank's daily outgoing transfer count against the prior week to detect spikes and outages."""
    return volumes.compute_daily_z_scores(dataset.transfers(spark, data_dir))


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each bank's distinct senders and payees per day and overall, from stored daily sketches."""
    table = MergeTable(
        spark,
        f"{output_dir or create_scratch_dir(spark)}/account_sketches",
        sketches.SKETCH_SCHEMA,
    )
    table.commit(
        sketches.build_daily_account_sketches(dataset.transfers(spark, data_dir))
    )
    return sketches.estimate_distinct_accounts(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate payment amount quantiles per currency and format to help tune alert thresholds."""
    return sketches.compute_amount_quantiles(dataset.transfers(spark, data_dir))
