"""Jobs that process CSV extracts and landing zone JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl, when

from wireloom.functions.times import utc_date
from wireloom.operators import extracts, inference, messages
from wireloom.operators.landing import parse_landing
from wireloom.operators.ordered import running_totals
from wireloom.operators.quality import blank_to_null
from wireloom.runtime.scratch import materialize, create_scratch_dir
from wireloom.schema import TRANSFER_COLUMNS, TRANSFER_SCHEMA
from wireloom.sinks.tables import DailyTable
from wireloom.sinks.text_files import write_split_files
from wireloom.sources import dataset
from wireloom.sources.feed import Feed
from wireloom.sources.text_files import read_numbered_lines, with_line_numbers


def feed_csv_to_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Publish each data line of the CSV extracts as one JSON message, in line order.

    Values are published as raw strings, leaving validation to consumers. Returns the eleven
    string fields of every message in the feed.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or dataset.feed(output_dir)
    feed.publish(
        dataset.csv_lines(spark, data_dir),
        extracts.as_messages,
        f"{output_dir}/published_files",
    )
    fields = messages.flatten_fields(
        messages.decode_fields(messages.decode_payload(feed.read(spark)))
    )
    return (
        messages.normalize_names(fields)
        .select(*TRANSFER_COLUMNS)
        .withColumnRenamed("ts", "ts_text")
    )


def sort_csv_by_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of each CSV extract sorted by event time.

    Extracts are out of order by days while the fact load's watermark delay is only one hour, so publishing
    them unsorted would drop transfers. Returns the rows of the sorted copies with their ``position``.
    """
    records = blank_to_null(
        extracts.parse_text_records(
            _write_and_read_sorted_copies(
                spark, data_dir, output_dir or create_scratch_dir(spark)
            )
        )
    )
    source_file = extracts.source_name("file_name").alias("file_name")
    position = (col("line_no") - 1).alias("position")
    return records.select(source_file, position, *TRANSFER_COLUMNS).withColumnRenamed(
        "ts", "ts_text"
    )


def sort_and_feed_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and publish a copy of each CSV extract sorted by event time, so that no transfer arrives late.

    Returns the transfer parsed from each published message, with its source file and its ``position``
    among that file's messages.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = dataset.feed(output_dir)
    feed.publish(
        _write_and_read_sorted_copies(spark, data_dir, output_dir), extracts.as_messages
    )
    published = running_totals(
        feed.published(spark).read(), ["file_name"], ["msg_offset"], position=lit(1)
    )
    source_file = extracts.source_name("file_name").alias("file_name")
    return blank_to_null(messages.parse_messages(published)).select(
        source_file, "position", *TRANSFER_COLUMNS
    )


def load_csv_by_header(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Load CSV extracts, inferring each file's schema from its header and all of its values.

    If ``file_name`` is given, returns that extract as a table. Otherwise returns one row per cell
    of each file, since schemas may differ between files.
    """
    lines = dataset.csv_lines(spark, data_dir)
    return (
        inference.parse_csv_cells(lines)
        if file_name is None
        else inference.parse_csv_table(lines, file_name)
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV extract, with value counts per type."""
    return inference.csv_column_types(dataset.csv_lines(spark, data_dir))


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the landed JSON, with a missing-value count per field."""
    return inference.infer_json_field_types(dataset.landing_lines(spark, data_dir))


def compact_landing_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact small landing files into a Parquet table with a few large files per day.

    Each run is incremental and reads only unprocessed files. Malformed lines are written to
    ``quarantine`` with their file name and line number. Returns the compacted table.
    """
    table = DailyTable(
        spark,
        f"{output_dir or create_scratch_dir(spark)}/transfer_store",
        f"{TRANSFER_SCHEMA}, transfer_date date",
        day=col("transfer_date"),
        additive=True,
    )
    lines = dataset.landing_lines(spark, data_dir, table.unseen)
    if not lines.isEmpty():
        # Keep blank lines as empty JSON objects so that malformed lines get the correct line numbers.
        is_blank = ~col("line_text").rlike(r"\S")
        is_malformed = col("is_broken")
        filled = lines.withColumns(
            {"is_blank": is_blank, "line_text": nvl(when(is_blank, "{}"), "line_text")}
        )
        parsed = materialize(
            parse_landing(filled).withColumn(
                "line_text", when(is_malformed, col("line_text"))
            )
        )
        numbered = parsed if "line_no" in parsed.columns else with_line_numbers(parsed)
        table.commit(
            parsed.where(~is_malformed & ~col("is_blank")).withColumn(
                "transfer_date", utc_date("ts")
            ),
            merged=parsed,
            quarantine=numbered.where(is_malformed).select(
                "file_name", "line_no", "line_text"
            ),
        )
    return table.read()


def _write_and_read_sorted_copies(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write sorted copies of the extracts and read them back as numbered lines."""
    sorted_dir = f"{output_dir}/{dataset.SORTED_EXTRACTS}"
    write_split_files(
        extracts.build_sorted_copy_lines(dataset.csv_lines(spark, data_dir)),
        sorted_dir,
        extracts.SORTED_ORDER,
    )
    return read_numbered_lines(spark, sorted_dir)
