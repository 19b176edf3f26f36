"""The transfer feed, backed by a Kafka topic or a directory of Parquet files.

Both backends expose ``msg_offset``, ``broker_ts`` and ``msg_value`` to consumers. Producers supply
numbered lines and an encoder that adds ``msg_value``. Lines are a third the size of messages, so
they are sorted before being encoded.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    struct,
)

from wireloom.functions.times import utc_date
from wireloom.operators.skew import sized_lookup, repartition_small_input
from wireloom.runtime.scratch import materialize
from wireloom.runtime.session import get_shuffle_partitions
from wireloom.schema import MESSAGE_SCHEMA
from wireloom.sinks.tables import AppendTable

EARLIEST = "earliest"
LATEST = "latest"

Encoder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FolderFeed:
    """A feed in a Parquet file or directory. ``options`` are file stream options, such as ``maxFilesPerTrigger``."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    ARRIVAL_ORDER = ("msg_offset",)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return repartition_small_input(self._scan(spark), ["msg_offset"])

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str, start: str | int = EARLIEST
    ) -> DataFrame:
        """Stream messages from ``start``: ``"earliest"``, ``"latest"`` or an inclusive starting offset."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        glob = f"{parent}{separator}{{{name}}}"
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        messages = repartition_small_input(
            reader.parquet(glob, recursiveFileLookup=True),
            ["msg_offset"],
            self._scan(spark),
        )
        if start == EARLIEST:
            return messages
        start_offset = (
            self._end_at_first_start(spark, checkpoint_dir)
            if start == LATEST
            else int(start)
        )
        return messages.where(col("msg_offset") >= start_offset)

    def publish(
        self, lines: DataFrame, encode: Encoder, ledger_path: str | None = None
    ) -> None:
        """Append messages from unpublished files, assigning increasing offsets in line order.

        Range partitioning spreads the sort of a large file across tasks. New messages become visible
        atomically. Each is stored with its source file name, so ``ledger_path`` is not needed.
        """
        table = self.published(lines.sparkSession)
        start_offset = 0
        if table.commits():
            lines = sized_lookup(
                lines,
                table.read().select("file_name").distinct(),
                ["file_name"],
                "left_anti",
            )
            start_offset = _get_end_offset(table.read()).first()[0]
        messages = encode(
            _sort_lines(lines, get_shuffle_partitions(lines.sparkSession))
        )
        metadata = {
            "msg_offset": monotonically_increasing_id() + start_offset,
            "broker_ts": current_timestamp(),
        }
        table.append(messages.withColumns(metadata))

    def published(self, spark: SparkSession) -> AppendTable:
        """Return the table of published messages, each with its source ``file_name``."""
        return AppendTable(spark, self.path, f"{MESSAGE_SCHEMA}, file_name string")

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _end_at_first_start(self, spark: SparkSession, checkpoint_dir: str) -> int:
        """Return the end offset, persisted on the first run so that a restart does not skip newer messages."""
        offset_table = AppendTable(
            spark, f"{checkpoint_dir}/start", "end_offset bigint"
        )
        if not offset_table.commits():
            offset_table.append(_get_end_offset(self._scan(spark)))
        return offset_table.read().first()[0]


@dataclass(frozen=True)
class KafkaFeed:
    """A feed in a Kafka topic. Requires Spark's ``spark-sql-kafka`` connector on the classpath.

    ``partitions`` is the number of topic partitions to publish to. Without ``strict_order``, a file is
    split across tasks, and consumers must restore line order from the record headers.
    ``read`` and ``subscribe`` do not restore it: they use broker order.
    """

    servers: str
    topic: str
    partitions: int = 1
    options: Mapping[str, str] = field(default_factory=dict)
    strict_order: bool = True

    # Kafka offsets are per partition. Adding the partition ID, shifted left by this many bits, makes them unique.
    OFFSET_BITS = 48
    # Offsets therefore order messages only within a partition.
    ARRIVAL_ORDER = ("broker_ts", "msg_offset")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic."""
        return self.as_messages(
            spark.read.format("kafka").options(**self.consumer_options(EARLIEST)).load()
        )

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str, start: str | int = EARLIEST
    ) -> DataFrame:
        """Stream the topic. The connector itself records the starting offsets in the query's checkpoint."""
        return self.as_messages(
            spark.readStream.format("kafka")
            .options(**self.consumer_options(start))
            .load()
        )

    def publish(self, lines: DataFrame, encode: Encoder, ledger_path: str) -> None:
        """Publish the files not yet listed in the table at ``ledger_path``, then record them there.

        Reruns skip recorded files. A failure while publishing can cause duplicates, as Spark cannot roll back sends.
        """
        ledger = AppendTable(lines.sparkSession, ledger_path, "file_name string")
        new_files = materialize(
            lines.select("file_name")
            .distinct()
            .join(ledger.read(), "file_name", "left_anti")
        )
        self.send(
            self.as_records(
                sized_lookup(lines, new_files, ["file_name"], "left_semi"), encode
            )
        )
        ledger.append(new_files)

    def send(self, records: DataFrame) -> None:
        records.write.format("kafka").options(
            **self._connection(), topic=self.topic
        ).save()

    def consumer_options(self, start: str | int) -> dict[str, str]:
        """Build source options. ``start`` is a ``startingOffsets`` string, or an int for a single-partition topic."""
        offsets = (
            json.dumps({self.topic: {"0": start}}) if isinstance(start, int) else start
        )
        return {
            **self._connection(),
            "subscribe": self.topic,
            "startingOffsets": offsets,
        }

    @classmethod
    def as_messages(cls, records: DataFrame) -> DataFrame:
        return records.select(
            (
                shiftleft(col("partition").cast("bigint"), cls.OFFSET_BITS)
                + col("offset")
            ).alias("msg_offset"),
            col("timestamp").alias("broker_ts"),
            col("value").alias("msg_value"),
        )

    def as_records(self, lines: DataFrame, encode: Encoder) -> DataFrame:
        """Build unkeyed records. With ``strict_order``, one task sends each file to one partition, preserving order.

        Otherwise each task sends a range of lines, with ``file_name`` and ``line_no`` as string-encoded headers.
        """
        num_tasks = get_shuffle_partitions(lines.sparkSession)
        if not self.strict_order:
            headers = [
                struct(
                    lit(name).alias("key"),
                    col(name).cast("string").cast("binary").alias("value"),
                )
                for name in ("file_name", "line_no")
            ]
            return encode(_sort_lines(lines, num_tasks)).select(
                (spark_partition_id() % self.partitions).alias("partition"),
                col("msg_value").alias("value"),
                array(*headers).alias("headers"),
            )
        lines_by_file = lines.repartition(num_tasks, "file_name")
        messages = encode(lines_by_file.sortWithinPartitions("file_name", "line_no"))
        partition = pmod(F.hash("file_name"), lit(self.partitions))
        return messages.select(
            partition.alias("partition"), col("msg_value").alias("value")
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Feed = FolderFeed | KafkaFeed


def replay_by_day(archive: DataFrame, target_feed: FolderFeed) -> Iterator[date]:
    """Replay archived messages into ``target_feed`` by UTC arrival date, yielding each date once it is written.

    A later call resumes at the last date written, since its consumer may not have finished.
    """
    target_table = AppendTable(archive.sparkSession, target_feed.path, MESSAGE_SCHEMA)
    last_day_ordinal = max(target_table.commits(), default=0)
    days = sorted(
        row[0] for row in archive.select(utc_date("broker_ts")).distinct().collect()
    )
    for day in days:
        if day.toordinal() >= last_day_ordinal:
            day_start = datetime.combine(day, time(), UTC)
            day_filter = (col("broker_ts") >= day_start) & (
                col("broker_ts") < day_start + timedelta(days=1)
            )
            target_table.append(archive.where(day_filter), day.toordinal())
            yield day


def _sort_lines(lines: DataFrame, num_partitions: int) -> DataFrame:
    return lines.repartitionByRange(
        num_partitions, "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")


def _get_end_offset(messages: DataFrame) -> DataFrame:
    return messages.agg(coalesce(F.max("msg_offset") + 1, lit(0)).alias("end_offset"))
