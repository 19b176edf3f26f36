"""Buffer the last few hours of the stream for rules that match messages against each other.

Spark's stream-stream join keeps each key's state in one task, so a producer that floods the stream with
duplicates would stall it. Recent messages are stored in a table instead, so each rule is an ordinary
batch query that can pre-aggregate duplicates and salt the remaining rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from wireloom.sinks.tables import AppendTable
from wireloom.streaming.event_time import LATENESS

INITIAL_WATERMARK = -(2**62)


def is_before_watermark(watermark: int) -> Column:
    """Check whether a transfer's event time is before ``watermark``, in microseconds since the epoch."""
    return unix_micros("ts") < watermark


@dataclass(frozen=True)
class WatermarkedBatch:
    """A batch's on-time messages (``fresh``) and the buffered messages in its lookback window (``earlier``).

    ``old_mark`` is the watermark for this batch and ``new_mark`` is the watermark for the next.
    Messages older than their batch's watermark are late.
    """

    fresh: DataFrame
    earlier: DataFrame
    old_mark: int
    new_mark: int


class RecentTransferBuffer:
    """Retains each message until the watermark is more than ``reach`` microseconds past its event time.

    Each batch is written once and never rewritten. An index tracks the maximum event time of each batch
    that is still needed, so its size depends on ``reach`` and not on the age of the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        reach: int,
        allowed_lateness: int = LATENESS,
    ):
        self._batches = AppendTable(spark, f"{path}/batches", schema)
        self._index = AppendTable(
            spark, f"{path}/index", "batch_id bigint, newest bigint"
        )
        self._reach = reach
        self._lateness = allowed_lateness

    def advance(self, batch: DataFrame, batch_id: int) -> WatermarkedBatch:
        """Buffer a batch and advance the watermark.

        The batch must contain at least one transfer with a non-null timestamp.
        Idempotent: replaying a batch returns the same result.
        """
        max_ts_by_batch = dict(self._index.read_newest(before=batch_id).collect())
        old_watermark = (
            max(max_ts_by_batch.values(), default=INITIAL_WATERMARK) - self._lateness
        )
        buffered_transfers = self._batches.read_commits(*max_ts_by_batch).where(
            ~is_before_watermark(old_watermark - self._reach)
        )
        on_time_transfers = batch.where(~is_before_watermark(old_watermark))

        max_ts_by_batch[batch_id] = batch.agg(unix_micros(F.max("ts"))).first()[0]
        new_watermark = max(max_ts_by_batch.values()) - self._lateness
        retention_cutoff = new_watermark - self._reach
        self._batches.append(
            on_time_transfers.where(~is_before_watermark(retention_cutoff)), batch_id
        )
        index_entry = self._index.spark.range(batch_id, batch_id + 1, 1, 1).select(
            "id", lit(max_ts_by_batch[batch_id])
        )
        index = (
            self._index.read_newest(before=batch_id)
            .union(index_entry)
            .where(col("newest") >= retention_cutoff)
        )
        self._index.append(index.coalesce(1), batch_id)
        return WatermarkedBatch(
            on_time_transfers, buffered_transfers, old_watermark, new_watermark
        )
