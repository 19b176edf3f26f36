"""Source, sink and checkpoint handling for streaming jobs that consume the feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wireloom.operators.messages import parse_messages
from wireloom.runtime.scratch import cached, create_scratch_dir, short_lived_scratch
from wireloom.runtime.session import changed_settings, get_stream_settings
from wireloom.schema import TRANSFER_COLUMNS
from wireloom.sinks.tables import UpsertTable
from wireloom.sources import dataset
from wireloom.sources.feed import EARLIEST, Feed

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Subscription:
    """Source and trigger settings for a streaming job.

    ``feed`` overrides the data directory's feed, for example with a Kafka topic. ``start`` applies to
    the first run only. Without an ``interval``, the job processes all available data and stops. With
    one, such as ``"30 seconds"``, it triggers a micro-batch at that interval until stopped.
    """

    feed: Feed | None = None
    start: str | int = EARLIEST
    interval: str | None = None


BACKLOG_SUBSCRIPTION = Subscription()


class StreamJob:
    """A feed consumer. Its checkpoint is stored with its output, so reusing ``output_dir`` resumes the job."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        subscription: Subscription,
    ):
        self.spark = spark
        self.name = name
        self.output_dir = output_dir or create_scratch_dir(spark)
        self._checkpoint = self.path(f"checkpoints/{name}")
        self._feed = subscription.feed or dataset.feed(data_dir)
        self._subscription = subscription
        self.arrival_order = self._feed.ARRIVAL_ORDER

    def path(self, name: str | None = None) -> str:
        """Return a path under the output directory. ``name`` defaults to the job name."""
        return f"{self.output_dir}/{name or self.name}"

    def messages(self) -> DataFrame:
        return self._feed.subscribe(
            self.spark, self._checkpoint, self._subscription.start
        )

    def transfers(self, columns: Sequence[str] = TRANSFER_COLUMNS) -> DataFrame:
        return parse_messages(self.messages(), columns)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Write a stream to a Parquet table with exactly-once semantics, and return the table's contents."""
        self.run(stream_df.writeStream.format("parquet").option("path", self.path()))
        return self.spark.read.schema(stream_df.schema).parquet(self.path())

    def upsert(self, aggregate_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into a table, and return the table's contents."""
        table = UpsertTable(self.spark, self.path(), aggregate_df.schema, key)
        self.for_each_batch(aggregate_df, table.upsert, mode="update")
        return table.read()

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Call ``handler`` on each non-empty micro-batch. It must be idempotent, as a batch ID may be retried."""
        self.run(
            stream_df.writeStream.outputMode(mode).foreachBatch(
                skip_empty_batches(handler)
            )
        )

    def run(self, writer: DataStreamWriter) -> None:
        interval = self._subscription.interval
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session configuration when it starts.
        with changed_settings(self.spark, get_stream_settings(self.spark)):
            query = writer.option("checkpointLocation", self._checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def skip_empty_batches(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so that each micro-batch is fully computed once, cached and skipped if empty.

    The count is required even for a batch that will be ignored: stateful operators commit their state
    only after all of their output has been consumed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession), cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return process_batch
