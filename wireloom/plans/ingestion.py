"""Jobs that ingest the live feed and monitor its data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wireloom.operators import landing, profiling, repair
from wireloom.operators.messages import parse_messages
from wireloom.schema import TRANSFER_COLUMNS, TRANSFER_SCHEMA
from wireloom.sinks.console import print_preview
from wireloom.sinks.tables import AppendTable
from wireloom.sources import dataset
from wireloom.sources.text_files import read_lines
from wireloom.streaming import hygiene
from wireloom.streaming.job import BACKLOG_SUBSCRIPTION, StreamJob, Subscription


def stream_parse_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Parse the feed into typed transfers, printing the first rows of each micro-batch to the console.

    Spark's console sink would collect each full batch on the driver, so batches are written to a table
    and only a preview is printed. Returns the table, with one row per message, including malformed ones.
    """
    job = StreamJob(spark, "parsed_transfers", data_dir, output_dir, subscription)
    table = AppendTable(spark, job.path(), TRANSFER_SCHEMA)

    def write_and_preview_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
        print_preview(table.read_commits(batch_id), f"Batch {batch_id}")

    job.run(job.transfers().writeStream.foreachBatch(write_and_preview_batch))
    return table.read()


def stream_land_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Land each message as one typed JSON line, exactly once across restarts. Returns the landed rows."""
    job = StreamJob(spark, "landing", data_dir, output_dir, subscription)
    writer = landing.with_landing_names(job.transfers()).writeStream.format("json")
    job.run(writer.options(path=job.path(), **landing.WRITE_OPTIONS))
    return landing.parse_landing(read_lines(spark, job.path())).select(
        *TRANSFER_COLUMNS
    )


def quarantine_bad_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Quarantine messages with a null or empty field and write the rest to ``clean_transfers``.

    Returns the quarantine table, which retains each raw payload so that it can be repaired and replayed.
    """
    job = StreamJob(spark, "quarantine", data_dir, output_dir, subscription)
    clean_table = AppendTable(spark, job.path("clean_transfers"), hygiene.CLEAN_SCHEMA)
    quarantine_table = AppendTable(spark, job.path(), hygiene.QUARANTINE_SCHEMA)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        clean_table.append(batch.where(col("reason").isNull()), batch_id)
        quarantine_table.append(batch.where(col("reason").isNotNull()), batch_id)

    job.for_each_batch(hygiene.validate_messages(job.messages()), route_batch)
    return quarantine_table.read()


def repair_quarantined_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the quarantine table and recover values that were rejected only for their formatting.

    Reparses keys with different casing, timestamps in other year-first formats and amounts with commas.
    Returns one transfer per quarantined message; those with no remaining ``bad_columns`` are fully repaired.
    """
    return repair.repair_messages(quarantine_bad_messages(spark, data_dir, output_dir))


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Deduplicate the feed's transfers by their parsed values, dropping those without a timestamp."""
    job = StreamJob(spark, "distinct_transfers", data_dir, output_dir, subscription)
    deduplicator = hygiene.TransferDeduplicator(spark, job.path())
    job.for_each_batch(job.transfers(), deduplicator.take)
    return deduplicator.passed.read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Upsert the feed's total, invalid and late message counts per arrival hour."""
    job = StreamJob(spark, "feed_health", data_dir, output_dir, subscription)
    return job.upsert(hygiene.compute_hourly_health(job.transfers()), ["hour_start"])


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that the hourly facts would drop under each of several watermark delays."""
    return profiling.profile_lateness(
        parse_messages(dataset.feed(data_dir).read(spark), ["ts"])
    )


def live_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the feed's format, currency, bank and hour distributions relative to the history."""
    live_transfers = parse_messages(
        dataset.feed(data_dir).read(spark), profiling.DRIFT_INPUT_COLUMNS
    )
    return profiling.compute_feature_drift(
        dataset.transfers(spark, data_dir), live_transfers
    )
