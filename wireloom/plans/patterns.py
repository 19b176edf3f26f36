"""Batch jobs that detect laundering patterns in the transfer history."""

from pyspark.sql import DataFrame, SparkSession

from wireloom.detection import alerts, backtest, chains, layering, rules
from wireloom.runtime.scratch import materialize, create_scratch_dir
from wireloom.sinks.tables import MergeTable
from wireloom.sources import dataset


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with three or more payments of at least 9,000 but under 10,000 within 24 hours."""
    return rules.detect_structuring(dataset.transfers(spark, data_dir))


def fan_in_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that pay, or are paid by, six or more distinct counterparties within 24 hours."""
    return rules.detect_fan_in_out(dataset.transfers(spark, data_dir))


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that forward 90% to 100% of the sender's latest receipt within 24 hours."""
    return rules.detect_pass_throughs(dataset.transfers(spark, data_dir))


def dormant_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that reactivate with three or more transfers in 24 hours after at least two weeks of inactivity."""
    return rules.detect_reactivations(dataset.transfers(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the sender's median payment in that currency."""
    return rules.detect_payment_outliers(dataset.transfers(spark, data_dir))


def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that flow from one source account to one target through three or more parallel intermediaries."""
    return chains.scatter_gathers(dataset.transfers(spark, data_dir))


def time_ordered_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of two to four time-ordered transfers that return funds to the original sender."""
    return chains.cycles(dataset.transfers(spark, data_dir))


def layered_scheme_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    criteria: layering.LayeringCriteria = layering.LayeringCriteria(),
) -> DataFrame:
    """Detect layering schemes that split, merge and forward funds across accounts, without using labels.

    Returns one row per case. The supporting transfers are committed alongside the cases as ``evidence``.
    """
    transfers_df = dataset.transfers(spark, data_dir)
    rates_df = dataset.fx_rates(spark, data_dir)
    scheme_transfers_df = layering.scheme_transfers(transfers_df, rates_df, criteria)
    cases_df = materialize(layering.summarize_schemes(scheme_transfers_df, criteria))
    table = MergeTable(
        spark,
        f"{output_dir or create_scratch_dir(spark)}/layered_schemes",
        cases_df.schema,
    )
    table.commit(
        cases_df, evidence=scheme_transfers_df.join(cases_df, "case_id", "left_semi")
    )
    return table.read()


def alert_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts from four rules by account, so accounts that trigger several rules can be reviewed first."""
    return alerts.summarize_alerts_by_account(
        alerts.alerts_by_rule(dataset.transfers(spark, data_dir))
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the account-level precision and recall of four alert rules against the labels."""
    transfers_df = dataset.transfers(spark, data_dir)
    return backtest.confusion_by_rule(transfers_df, alerts.alerts_by_rule(transfers_df))
