"""Individual pipeline steps exposed as jobs for inspecting intermediate results.

Steps that parse a value return the raw string alongside it to help debug nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    substring_index,
    to_json,
    window,
)

from wireloom.functions import accounts, casts
from wireloom.operators import extracts, facts, messages, quality, totals
from wireloom.operators.landing import parse_landing
from wireloom.operators.sides import AMOUNT_COLUMNS, explode_sides
from wireloom.plans import ingestion, warehouse
from wireloom.runtime.scratch import create_scratch_dir, create_empty_df
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    FACT_SCHEMA,
    INBOUND,
    PAIR_KEY,
    TRANSFER_SCHEMA,
)
from wireloom.sinks.console import PREVIEW_ROWS
from wireloom.sinks.jdbc import Database
from wireloom.sinks.tables import AppendTable
from wireloom.sources import dataset
from wireloom.sources.feed import FolderFeed, replay_by_day
from wireloom.streaming.facts import closed_hours, fact_loader
from wireloom.streaming.job import BACKLOG_SUBSCRIPTION, StreamJob, Subscription


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string, or null if it is not valid UTF-8."""
    return messages.decode_payload(dataset.feed(data_dir).read(spark).drop("broker_ts"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's known fields as compact JSON, or null if the payload is not a JSON object."""
    return messages.decode_fields(decode_payload(spark, data_dir)).withColumn(
        "fields", to_json("fields")
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's eleven string fields into columns named after the feed's JSON keys."""
    return messages.flatten_fields(
        messages.decode_fields(decode_payload(spark, data_dir))
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename each message's eleven string fields to match the transfer schema."""
    return messages.normalize_names(flatten_struct(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw and parsed timestamp."""
    return _select_raw_and_parsed(spark, data_dir, "ts")


def cast_bank_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's bank IDs as raw strings and as integers."""
    return _select_raw_and_parsed(spark, data_dir, "from_bank", "to_bank")


def cast_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's amounts as raw strings and as decimals rounded to cents."""
    return _select_raw_and_parsed(spark, data_dir, "amount_received", "amount_paid")


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's laundering label as a raw string and as a boolean."""
    return _select_raw_and_parsed(spark, data_dir, "is_laundering")


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the whole feed as one batch, keeping each message's offset and arrival timestamp."""
    return messages.parse_messages(dataset.feed(data_dir).read(spark))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each line of the CSV extracts as a JSON message without publishing it."""
    return messages.decode_payload(
        extracts.as_messages(dataset.csv_lines(spark, data_dir))
    )


def sort_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the transfer history by event time, with null timestamps last."""
    # Range partitioning sends equal sort keys to one task, so a secondary key avoids skew on hot timestamps.
    transfers_df = dataset.transfers(spark, data_dir).withColumn(
        "split", spark_partition_id()
    )
    return transfers_df.orderBy(asc_nulls_last("ts"), "split").drop("split")


def project_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each landed transfer into an outbound row for the sender and an inbound row for the receiver."""
    return explode_sides(
        parse_landing(
            dataset.landing_lines(spark, data_dir), [*PAIR_KEY, *AMOUNT_COLUMNS]
        ),
        amount=AMOUNT_COLUMNS,
    )


def account_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct account in the landing data with the string key used to store its totals."""
    accounts_df = project_flow(spark, data_dir).select(*ACCOUNT_KEY_COLUMNS).distinct()
    return accounts_df.withColumn(
        "account_key", accounts.account_key(*ACCOUNT_KEY_COLUMNS)
    )


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum historical transfer amounts by direction and account key in a single pass."""
    return totals.sum_by_key(
        totals.to_keyed_flows(dataset.transfers(spark, data_dir)),
        totals.TOTAL_KEY,
        "amount",
        "total",
    )


def split_account_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bank used as the rollup key from each valid line of the stored account totals."""
    return totals.parse_stored_totals(
        dataset.account_total_lines(spark, data_dir)
    ).drop("total")


def parse_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last field of each stored account total line as a raw string and as a decimal rounded to cents."""
    raw_total = substring_index("line_text", "\t", -1)
    lines_df = dataset.account_total_lines(spark, data_dir)
    return lines_df.select(
        "direction",
        raw_total.alias("total_text"),
        casts.stored_total(raw_total).alias("total"),
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 inbound totals ordered by account, matching the console preview."""
    inbound_totals_df = totals.sum_by_account(
        parse_landing(dataset.landing_lines(spark, data_dir)), INBOUND
    )
    return inbound_totals_df.orderBy(*INBOUND.key).limit(PREVIEW_ROWS)


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly window bounds for each historical transfer with a non-null timestamp."""
    transfers_df = dataset.transfers(spark, data_dir).select(*facts.FACT_INPUT_COLUMNS)
    return facts.with_window_bounds(
        transfers_df.withColumn("window", window("ts", facts.WINDOW))
    )


def hourly_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical transfers per hour and account pair, before any cleaning or validation."""
    return facts.count_by_window_and_pair(dataset.transfers(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank account values with null in the staged fact batches."""
    return quality.blank_to_null(dataset.fact_batches(spark, data_dir))


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add batch metadata to the historical hourly counts, as they would enter validation in batch 0."""
    return facts.with_batch_metadata(hourly_pair_count(spark, data_dir), batch_id=0)


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the not-null checks on the staged fact batches."""
    facts_df = facts.mark_valid(blank_to_null(spark, data_dir))
    return quality.build_validation_report(
        facts_df, [quality.NotNull(name) for name in facts_df.columns], ["batch_id"]
    )


def expect_column_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the minimum transfer count check on the staged fact batches."""
    min_count_check = quality.MinAtLeast("transfer_count", facts.MIN_COUNT)
    return quality.build_validation_report(
        dataset.fact_batches(spark, data_dir), [min_count_check], ["batch_id"]
    )


def flag_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag only the staged fact rows that contain a null."""
    facts_df = facts.mark_valid(blank_to_null(spark, data_dir))
    return quality.flag_rows(
        facts_df, [quality.NotNull(name) for name in facts_df.columns]
    )


def flag_batch_unsound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag only the staged fact rows whose batch fails the minimum transfer count check."""
    facts_df = facts.mark_valid(blank_to_null(spark, data_dir))
    return quality.flag_batches(
        facts_df, facts.fact_expectations(facts_df, "transfer_count"), ["batch_id"]
    )


def source_message_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Subscribe to the feed and archive its messages byte for byte."""
    job = StreamJob(spark, "message_archive", data_dir, output_dir, subscription)
    return job.append(job.messages())


def finalized_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Append transfer counts per account pair as each hourly window closes, without validating them."""
    job = StreamJob(spark, "closed_hours", data_dir, output_dir, subscription)
    return job.append(closed_hours(job.transfers(facts.FACT_INPUT_COLUMNS)))


def skip_empty_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Record the batch ID and fact count for each closed hourly window. Empty micro-batches write no rows."""
    job = StreamJob(spark, "closing_batches", data_dir, output_dir, subscription)
    log_table = AppendTable(
        spark, job.path(), "batch_id bigint, window_start timestamp, n_facts bigint"
    )

    def log_closed_windows(batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts_df = batch_df.groupBy("window_start").agg(
            count("*").alias("n_facts")
        )
        log_table.append(
            facts.with_batch_metadata(hourly_counts_df, batch_id), batch_id
        )

    job.for_each_batch(
        closed_hours(job.transfers(facts.FACT_INPUT_COLUMNS)), log_closed_windows
    )
    return log_table.read()


def micro_batch_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Aggregate, validate and load each micro-batch immediately, without waiting for its hourly windows to close."""
    job = StreamJob(spark, "provisional_facts", data_dir, output_dir, subscription)
    table = AppendTable(spark, job.path(), FACT_SCHEMA)

    def count_and_load(batch_df: DataFrame, batch_id: int) -> None:
        fact_loader(table)(
            quality.blank_to_null(facts.count_by_window_and_pair(batch_df)), batch_id
        )

    job.for_each_batch(job.transfers(facts.FACT_INPUT_COLUMNS), count_and_load)
    return table.read()


def watermark_late_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count late messages dropped by the watermark per loaded hourly window when the feed is replayed day by day."""
    loaded_df = warehouse.stream_facts_with_restarts(spark, data_dir, output_dir)
    source_counts_df = facts.count_by_window_and_pair(
        messages.parse_messages(
            dataset.feed(data_dir).read(spark), facts.FACT_INPUT_COLUMNS
        )
    )
    hourly_counts_df = totals.sum_by_key(
        source_counts_df, ["window_start"], "count", "n_arrived"
    ).join(
        totals.sum_by_key(loaded_df, ["window_start"], "count", "n_counted"),
        "window_start",
    )
    return hourly_counts_df.withColumn("n_dropped", col("n_arrived") - col("n_counted"))


def checkpoint_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed one arrival date at a time, restarting from the checkpoint for each date."""
    output_dir = output_dir or create_scratch_dir(spark)
    replay_feed = FolderFeed(f"{output_dir}/deliveries")
    landed_df = create_empty_df(spark, TRANSFER_SCHEMA)
    for _ in replay_by_day(dataset.feed(data_dir).read(spark), replay_feed):
        landed_df = ingestion.stream_land_json(
            spark, data_dir, output_dir, Subscription(replay_feed)
        )
    return landed_df


def sink_jdbc_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load hourly facts over JDBC, defaulting to a temporary embedded database in a ``local`` session."""
    database = database or Database.embedded(spark)
    return warehouse.stream_load_hourly_facts(
        spark, data_dir, output_dir, database=database
    )


def _select_raw_and_parsed(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    fields_df = messages.flatten_fields(
        messages.decode_fields(decode_payload(spark, data_dir), columns)
    )
    return messages.type_fields(
        messages.normalize_names(fields_df).withColumns(
            {f"{c}_text": col(c) for c in columns}
        )
    )
