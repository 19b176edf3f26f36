"""Feed data quality: message validation, deduplication and health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from wireloom.functions.times import HOUR, hour_number, hour_start, shift_timestamp
from wireloom.operators.messages import (
    is_incomplete,
    is_unreadable,
    missing_columns,
    parse_messages,
)
from wireloom.operators.skew import lookup
from wireloom.schema import MESSAGE_SCHEMA, TRANSFER_COLUMNS, TRANSFER_SCHEMA
from wireloom.sinks.sliced import SlicedTable
from wireloom.streaming.static_tables import relevant_to

CLEAN_SCHEMA = f"msg_offset bigint, broker_ts timestamp, {TRANSFER_SCHEMA}"
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, bad_columns string"


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, adding ``reason`` (null if valid) and ``bad_columns``. Invalid ones keep their raw payload."""
    parsed_df = parse_messages(messages.withColumn("original", col("msg_value")))
    return (
        parsed_df.withColumns(
            {
                "reason": when(is_unreadable(), "unreadable").when(
                    is_incomplete(), "bad_fields"
                ),
                "bad_columns": missing_columns(),
            }
        )
        .withColumn("msg_value", when(col("reason").isNotNull(), col("original")))
        .drop("original")
    )


class TransferDeduplicator:
    """Appends each distinct transfer once, dropping those with a null timestamp.

    No streaming state is kept: each batch is anti-joined against the matching hourly output partitions.
    Transfers that arrive days late are therefore still appended if new and dropped if duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.passed = SlicedTable(
            spark, path, TRANSFER_SCHEMA, slice_of=hour_number("ts")
        )

    def take(self, transfers: DataFrame, batch_id: int) -> None:
        incoming_df = transfers.select(*TRANSFER_COLUMNS).dropna(subset="ts")
        existing_df = relevant_to(
            incoming_df,
            self.passed.read_slices_of(incoming_df, before=batch_id),
            TRANSFER_COLUMNS,
        )
        self.passed.append(
            lookup(incoming_df.distinct(), existing_df, TRANSFER_COLUMNS, "left_anti"),
            batch_id,
        )


def compute_hourly_health(transfers: DataFrame) -> DataFrame:
    """Compute volume, errors and lateness per arrival hour. State grows one row an hour, so no watermark is needed."""
    return transfers.groupBy(hour_start("broker_ts").alias("hour_start")).agg(
        count("*").alias("n_messages"),
        count_if(is_unreadable()).alias("n_unreadable"),
        count_if(is_incomplete() & ~is_unreadable()).alias("n_incomplete"),
        count_if(col("broker_ts") > shift_timestamp("ts", HOUR)).alias("n_late"),
        F.min("ts").alias("oldest_ts"),
        F.max("ts").alias("newest_ts"),
    )
