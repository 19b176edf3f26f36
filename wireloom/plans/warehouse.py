"""Jobs that load and maintain the warehouse: the hourly fact table and the account dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wireloom.functions.times import utc_date
from wireloom.operators import accounts, facts, quality
from wireloom.operators.landing import parse_landing
from wireloom.operators.quality import blank_to_null
from wireloom.runtime.scratch import broadcast_if_small, materialize, create_scratch_dir
from wireloom.schema import FACT_KEY_SCHEMA, FACT_SCHEMA
from wireloom.sinks.fact_table import FactTable
from wireloom.sinks.jdbc import Database, JdbcTable
from wireloom.sinks.tables import AppendTable, DailyTable, MergeTable
from wireloom.sources import dataset
from wireloom.sources.feed import FolderFeed, replay_by_day
from wireloom.streaming.facts import closed_hours, fact_loader, fact_merger
from wireloom.streaming.job import BACKLOG_SUBSCRIPTION, StreamJob, Subscription

FACT_TABLE = "fact_transaction"
MAINTAINED_TABLE = f"warehouse/{FACT_TABLE}"


def maintain_one_fact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Run the batch load, deduplication, backfill, streaming merge and late-file merge on one hourly fact table.

    Each step skips input that is already processed, so a rerun resumes an interrupted run
    or brings the table up to date. Returns the table, with one row per hour and account pair.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    table = FactTable(spark, f"{output_dir}/{MAINTAINED_TABLE}")
    batches = dataset.fact_batches(spark, data_dir).withColumnRenamed(
        "transfer_count", "count"
    )
    table.load(batches)
    table.repair(batches)
    table.backfill(dataset.transfers(spark, data_dir))
    stream_merge_hourly_facts(spark, data_dir, output_dir, subscription)
    table.add_landed(dataset.landing_lines(spark, data_dir))
    return table.read()


def stream_merge_hourly_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Merge the feed's closed hourly windows into the maintained fact table, incrementing counts for late messages."""
    job = StreamJob(spark, "open_hours", data_dir, output_dir, subscription)
    table = FactTable(spark, job.path(MAINTAINED_TABLE))
    job.for_each_batch(
        job.transfers(facts.FACT_INPUT_COLUMNS), fact_merger(table, job.path())
    )
    return table.read()


def stream_load_hourly_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
    database: Database | None = None,
) -> DataFrame:
    """Count the feed's transfers per hour and account pair, then validate and load each closed window.

    Writes to ``database`` over JDBC if given, otherwise to a Parquet directory. The latest windows are still
    open, so they are loaded only after later transfers advance the watermark. Returns the table.
    """
    job = StreamJob(spark, FACT_TABLE, data_dir, output_dir, subscription)
    if database:
        table = JdbcTable(spark, database, FACT_TABLE, FACT_SCHEMA, split_by="to_bank")
    else:
        table = AppendTable(spark, job.path(), FACT_SCHEMA)
    job.for_each_batch(
        closed_hours(job.transfers(facts.FACT_INPUT_COLUMNS)), fact_loader(table)
    )
    return table.read()


def stream_facts_with_restarts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the hourly facts one arrival date at a time, restarting the streaming query for each date.

    Open windows and the watermark are restored from the checkpoint, and late messages for a window closed
    on an earlier date are dropped. ``closed_on`` is the arrival date of the messages that closed a fact's window.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    replay_feed = FolderFeed(f"{output_dir}/deliveries")
    job = StreamJob(
        spark,
        f"{FACT_TABLE}_by_delivery",
        data_dir,
        output_dir,
        Subscription(replay_feed),
    )
    schema = f"{FACT_KEY_SCHEMA}, count bigint, batch_id bigint, closed_on date, soundness int"
    table = AppendTable(spark, job.path(), schema)
    for arrival_date in replay_by_day(dataset.feed(data_dir).read(spark), replay_feed):
        hourly_counts = closed_hours(job.transfers(facts.FACT_INPUT_COLUMNS))
        job.for_each_batch(
            hourly_counts.withColumn("closed_on", lit(arrival_date)), fact_loader(table)
        )
    return table.read().drop("batch_id")


def fact_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result and failing row count of each data quality check, per batch of hourly facts."""
    batches = facts.mark_valid(blank_to_null(dataset.fact_batches(spark, data_dir)))
    return quality.build_validation_report(
        batches, facts.fact_expectations(batches, "transfer_count"), ["batch_id"]
    )


def fact_soundness_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the pending fact batches and append all their rows, flagging the invalid ones.

    A null invalidates its row; a count below 1 invalidates its whole batch. Batches that are already
    loaded are skipped. Returns the table.
    """
    table = AppendTable(
        spark,
        f"{output_dir or create_scratch_dir(spark)}/{FACT_TABLE}_validated",
        FACT_SCHEMA,
    )
    pending = dataset.fact_batches(spark, data_dir).withColumnRenamed(
        "transfer_count", "count"
    )
    if table.commits():
        pending = pending.join(
            broadcast_if_small(table.read().select("batch_id").distinct()),
            "batch_id",
            "left_anti",
        )
    batches = facts.mark_valid(blank_to_null(pending))
    table.append(
        quality.flag_invalid(batches, facts.fact_expectations(batches), ["batch_id"])
    )
    return table.read()


def backfill_hourly_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill hourly facts from the full history in one batch, so no transfer is dropped as late.

    Only the date partitions that the history covers are overwritten. Returns the table.
    """
    path = f"{output_dir or create_scratch_dir(spark)}/{FACT_TABLE}_backfilled"
    table = DailyTable(
        spark,
        path,
        f"{FACT_KEY_SCHEMA}, count bigint, soundness int",
        day=utc_date("window_start"),
    )
    counts = blank_to_null(
        facts.count_by_window_and_pair(dataset.transfers(spark, data_dir))
    )
    table.commit(facts.validate_counts(counts))
    return table.read()


def upsert_late_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert counts of newly landed transfers, including late arrivals, into the historical hourly facts.

    Only date partitions with new transfers are read and rewritten, and no landing file is applied twice.
    ``added_count`` and ``outcome`` record how a fact changed in the latest merge of its partition.
    """
    path = f"{output_dir or create_scratch_dir(spark)}/{FACT_TABLE}_merged"
    table = DailyTable(
        spark, path, facts.MERGED_FACT_SCHEMA, day=utc_date("window_start")
    )
    if not table.commits():
        history_counts = facts.count_by_window_and_pair(
            blank_to_null(dataset.transfers(spark, data_dir))
        )
        table.commit(facts.validate_counts(facts.mark_unchanged(history_counts)))
    new_lines = dataset.landing_lines(spark, data_dir, table.unseen)
    if not new_lines.isEmpty():
        updates = materialize(
            facts.count_by_window_and_pair(
                blank_to_null(parse_landing(new_lines, facts.FACT_INPUT_COLUMNS))
            )
        )
        table.commit(
            facts.validate_counts(
                facts.upsert_facts(table.read(table.days_of(updates)), updates)
            ),
            merged=new_lines,
        )
    return table.read()


def repair_replayed_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild a fact table without the duplicates caused by replays, keeping the latest row per fact.

    Rows with a null ``window_start`` belong to no window and are quarantined as ``unplaced``.
    """
    batches = dataset.fact_batches(spark, data_dir)
    has_window_start = col("window_start").isNotNull()
    latest_facts = facts.get_latest_facts(batches.where(has_window_start))
    table = MergeTable(
        spark,
        f"{output_dir or create_scratch_dir(spark)}/{FACT_TABLE}_repaired",
        latest_facts.schema,
    )
    table.commit(latest_facts, unplaced=batches.where(~has_window_start))
    return table.read()


def account_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the account dimension from the history, then upsert from new landing files with stable surrogate keys."""
    table = MergeTable(
        spark,
        f"{output_dir or create_scratch_dir(spark)}/dim_account",
        accounts.DIMENSION_SCHEMA,
    )
    if not table.commits():
        table.commit(
            accounts.upsert_account_dimension(
                table.read(), dataset.transfers(spark, data_dir), mark_new=False
            )
        )
    new_lines = dataset.landing_lines(spark, data_dir, table.unseen)
    if not new_lines.isEmpty():
        new_transfers = parse_landing(new_lines, facts.FACT_INPUT_COLUMNS)
        table.commit(
            accounts.upsert_account_dimension(
                table.read(), new_transfers, mark_new=True
            ),
            merged=new_lines,
        )
    return table.read()
