"""Co-partitioned DataFrames that can be grouped and joined within a partition without a shuffle."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod

from wireloom.runtime.session import PARTITIONS_SETTING, changed_settings

ROWS_PER_PART = 200_000
COPARTITION_CONF = {
    # Let DataFrames partitioned by ``part`` join without a shuffle on any join key that includes it.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Partitioning is fixed, so AQE has nothing to optimize, and the plan would double with each upstream cached table.
    "spark.sql.adaptive.enabled": "false",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class GraphPartitioner:
    """Assigns rows to a fixed number of partitions, one per task, using ``part`` as the partition key."""

    def __init__(self, spark: SparkSession, count: int):
        self._count = count
        self._kept: dict[str, DataFrame] = {}
        # Pick one key per hash partition. Consecutive keys would collide in some partitions and leave others empty.
        ids_by_partition = spark.range(0, 32 * count, 1, 1).groupBy(
            pmod(F.hash("id"), lit(count))
        )
        self._names = sorted(key for _, key in ids_by_partition.min("id").collect())

    def home(self, key_hash: Column | str) -> Column:
        """Return the ``part`` value for a hashed key."""
        return get(
            lit(self._names).cast("array<bigint>"),
            pmod(key_hash, lit(len(self._names))).cast("int"),
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by ``part``."""
        return rows.repartition(self._count, "part")

    def swapped(self, rows: DataFrame) -> DataFrame:
        """Swap ``part`` and ``peer`` in already partitioned rows, shuffling only the rows that change partition."""
        is_local = col("part") == col("peer")
        remote_df = rows.where(~is_local).withColumns(
            {"part": col("peer"), "peer": col("part")}
        )
        return rows.where(is_local).union(self.placed(remote_df))

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Eagerly cache ``rows``, replacing the DataFrame cached under ``name``. Lost partitions are recomputed."""
        previous_df, self._kept[name] = self._kept.get(name), rows.persist()
        try:
            rows.select("part").write.format("noop").mode("append").save()
        finally:
            if previous_df is not None:
                previous_df.unpersist()
        return rows

    def release(self) -> None:
        while self._kept:
            self._kept.popitem()[1].unpersist()


@contextmanager
def in_parts(spark: SparkSession, n_rows: int) -> Iterator[GraphPartitioner]:
    """Yield a partitioner sized so each task can sort its share of ``n_rows`` in memory. Release its cache on exit."""
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_PART)
    )
    with changed_settings(
        spark, {**COPARTITION_CONF, PARTITIONS_SETTING: str(n_partitions)}
    ):
        partitioner = GraphPartitioner(spark, n_partitions)
        try:
            yield partitioner
        finally:
            partitioner.release()
