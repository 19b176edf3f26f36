"""Spark session creation and settings tuned for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB on a cluster, where state can outgrow the heap. Locally, the default state store was about twice as fast.
CLUSTER_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several shell commands for each file it writes.
LOCAL_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Transfers are about ten times larger in a sort buffer or hash table than in a data or shuffle file.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(
    name: str = "wireloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The default settings help the jobs scale but do not affect their results."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that Spark cannot repartition at runtime, such as streaming state.

    An explicit session setting takes precedence. Otherwise the count is derived from the number of cores,
    because Spark's default of 200 is too high for one machine and too low for a large cluster.
    """
    n_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    n_cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(PARTITIONS_SETTING, None):
        return n_partitions
    return n_cores if is_local_mode(spark) else max(n_cores, n_partitions)


def get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings for starting a streaming query. Explicit session settings take precedence."""
    defaults = (
        LOCAL_STREAM_SETTINGS if is_local_mode(spark) else CLUSTER_STREAM_SETTINGS
    )
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    return {**settings, PARTITIONS_SETTING: str(get_shuffle_partitions(spark))}


def get_small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that let tasks sort or aggregate without spilling. Explicit session settings take precedence."""
    return {
        key: spark.conf.get(key, value) for key, value in SMALL_TASK_SETTINGS.items()
    }


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the block, then restore them."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
