"""Streaming jobs that monitor account activity and raise alerts. Each returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wireloom.detection.rules import PASS_THROUGH_WINDOW, filter_timed_links
from wireloom.operators.sides import (
    AMOUNT_COLUMNS,
    CURRENCY_COLUMNS,
    explode_account_sides,
)
from wireloom.schema import ACCOUNT_KEY_COLUMNS, PAIR_KEY, SENDER_KEY
from wireloom.sinks.tables import AppendTable
from wireloom.sources import dataset
from wireloom.streaming import activity, alerts, matching
from wireloom.streaming.job import BACKLOG_SUBSCRIPTION, StreamJob, Subscription
from wireloom.streaming.recent import WatermarkedBatch, RecentTransferBuffer

PAYMENT_COLUMNS = ("ts", "amount_paid", "payment_currency")


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Upsert running message counts and paid and received totals for each account."""
    job = StreamJob(spark, "running_totals", data_dir, output_dir, subscription)
    return job.upsert(
        activity.aggregate_account_totals(job.transfers([*PAIR_KEY, *AMOUNT_COLUMNS])),
        ACCOUNT_KEY_COLUMNS,
    )


def stream_account_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Sessionize transfers by sender, appending each session once it closes after more than 30 minutes of inactivity."""
    job = StreamJob(spark, "account_sessions", data_dir, output_dir, subscription)
    return job.append(
        activity.sessionize_by_sender(job.transfers(["ts", *SENDER_KEY, "amount_paid"]))
    )


def stream_heavy_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Track heavy hitters (accounts with at least 0.5% of messages sent or received) using bounded state.

    Counts are underestimated by at most 0.1% of all messages. Results are published after every micro-batch.
    """
    job = StreamJob(spark, "heavy_accounts", data_dir, output_dir, subscription)
    summary_table = AppendTable(
        spark, job.path("heavy_account_summaries"), activity.SUMMARY_SCHEMA
    )
    heavy_hitters_table = AppendTable(spark, job.path(), activity.HEAVY_HITTERS_SCHEMA)

    def update_heavy_hitters(batch_df: DataFrame, batch_id: int) -> None:
        summary_table.append(
            activity.merge_summary(
                summary_table.read_newest(before=batch_id), batch_df
            ),
            batch_id,
        )
        heavy_hitters_table.append(
            activity.find_heavy_hitters(summary_table.read_commits(batch_id)), batch_id
        )

    job.for_each_batch(
        explode_account_sides(job.transfers(PAIR_KEY)), update_heavy_hitters
    )
    return heavy_hitters_table.read_newest()


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Alert on senders with five or more transfers in a one-hour window that slides every 15 minutes."""
    job = StreamJob(spark, "velocity_alerts", data_dir, output_dir, subscription)
    return job.append(alerts.detect_velocity_alerts(job.transfers(["ts", *SENDER_KEY])))


def stream_round_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Match each transfer to reverse transfers of the same amount and currency within two hours."""
    job = StreamJob(spark, "round_trips", data_dir, output_dir, subscription)
    return _run_rule_with_lookback(
        job,
        matching.round_trips,
        matching.ROUND_TRIP_MAX_GAP,
        matching.ROUND_TRIP_SCHEMA,
    )


def stream_pass_through_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Alert on payments that forward 90% to 100% of the sender's latest receipt within 24 hours.

    A payment is evaluated once the one-hour watermark passes it, when no earlier receipt can still arrive.
    """
    job = StreamJob(spark, "pass_through_alerts", data_dir, output_dir, subscription)
    return _run_rule_with_lookback(
        job,
        matching.settled_pass_throughs,
        PASS_THROUGH_WINDOW,
        matching.PASS_THROUGH_SCHEMA,
    )


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Alert on messages whose sender or receiver appears in historical transfers labelled as laundering.

    The watchlist is built once at startup, so picking up new labels requires a restart.
    """
    job = StreamJob(spark, "watchlist_alerts", data_dir, output_dir, subscription)
    monitor = alerts.WatchlistMonitor(dataset.transfers(spark, data_dir), job.path())
    job.for_each_batch(job.transfers([*PAIR_KEY, *PAYMENT_COLUMNS]), monitor.take)
    return monitor.alerts.read()


def stream_daily_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Alert once per sender and day, on the first message at which the daily running total reaches 10,000 euros."""
    job = StreamJob(spark, "daily_limit_alerts", data_dir, output_dir, subscription)
    rates_df = dataset.fx_rates(spark, data_dir)
    monitor = alerts.DailyLimitMonitor(
        rates_df, job.path(), job.path("daily_sums"), job.arrival_order
    )
    job.for_each_batch(
        monitor.payments(job.transfers([*SENDER_KEY, *PAYMENT_COLUMNS])), monitor.take
    )
    return monitor.alerts.read()


def stream_new_payee_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Alert on the first payment to each new payee, for senders that appear in the transfer history."""
    job = StreamJob(spark, "new_payee_alerts", data_dir, output_dir, subscription)
    monitor = alerts.NewPayeeMonitor(
        dataset.transfers(spark, data_dir), job.path(), job.arrival_order
    )
    job.for_each_batch(job.transfers([*PAIR_KEY, *PAYMENT_COLUMNS]), monitor.take)
    return monitor.alerts.read()


def _run_rule_with_lookback(
    job: StreamJob,
    rule: Callable[[WatermarkedBatch], DataFrame],
    reach: int,
    output_schema: str,
) -> DataFrame:
    """Apply ``rule`` to each micro-batch with a lookback window of ``reach`` and append the matches."""
    links_df = filter_timed_links(
        job.transfers(["ts", *PAIR_KEY, *AMOUNT_COLUMNS, *CURRENCY_COLUMNS])
    ).drop("broker_ts")
    lookback_buffer = RecentTransferBuffer(
        job.spark, job.path(f"{job.name}_recent"), links_df.schema, reach
    )
    output_table = AppendTable(job.spark, job.path(), output_schema)
    job.for_each_batch(
        links_df,
        lambda batch_df, batch_id: output_table.append(
            rule(lookback_buffer.advance(batch_df, batch_id)), batch_id
        ),
    )
    return output_table.read()
