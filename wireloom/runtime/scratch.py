"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and, unlike a checkpointed plan, gives the optimizer accurate
size statistics, so Spark broadcasts it only when it is actually small. Scratch directories have unique
random names and are deleted when the application exits.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wireloom.runtime import folders
from wireloom.runtime.session import (
    changed_settings,
    is_local_mode,
    get_small_task_settings,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
FIELD_BYTES = 8
# Upstream shuffle files are never read again once a table is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wireloom-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    path = f"{checkpoint_root(spark).rstrip('/')}/wireloom-{uuid.uuid4().hex}"
    file_system, hadoop_path = folders.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so long-running streams do not leak them."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = folders.resolve_path(spark, path)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read them back, truncating their lineage."""
    return _store(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def materialize_parts(
    spark: SparkSession, n_parts: int, part: Callable[[int], DataFrame]
) -> DataFrame:
    """Materialize a table in one or more sequential parts, deleting each part's scratch data before the next."""
    path = f"{create_scratch_dir(spark)}/rows"
    for part_index in range(n_parts):
        with short_lived_scratch(spark):
            rows = _store(part(part_index), path, "append")
    return rows


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a DataFrame operator to run in small tasks, materialize its result and delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with changed_settings(
            rows.sparkSession, get_small_task_settings(rows.sparkSession)
        ):
            return materialize_parts(
                rows.sparkSession, 1, lambda _: operator(rows, *args, **kwargs)
            )

    return wrapper


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Like ``materialize``, but also return whether the row count and size are within the broadcast limits.

    Uses the estimated in-memory size, because long repeated strings compress to almost nothing on disk.
    """
    table = ScratchTable(rows.sparkSession)
    row_bytes = sum(
        _estimate_bytes(rows[i], field.dataType) for i, field in enumerate(rows.schema)
    )
    within_limits = (count("*") <= BROADCAST_ROWS) & (
        coalesce(F.sum(row_bytes), lit(0)) <= MAX_BROADCAST_BYTES
    )
    can_broadcast = table.save(rows, within_limits)
    return table.rows, can_broadcast


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a table that is expected to stay small, and add a broadcast hint if it is within the limits.

    A larger table gets a sort-merge join hint, which lets Spark split skewed partitions. Without the hint,
    Spark would plan from the compressed size and might still broadcast it.
    """
    materialized_df, can_broadcast = materialize_and_check_size(rows)
    return (
        broadcast(materialized_df) if can_broadcast else materialized_df.hint("merge")
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, it starts no Python workers and has a known size."""
    return spark.read.schema(schema).parquet()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ScratchTable:
    """A table that can be overwritten, e.g. on each iteration of an algorithm. Only the latest version is kept."""

    rows: DataFrame

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_dir(spark)
        self._saves = 0

    def save(self, rows: DataFrame, metric: Column | None = None) -> Any:
        """Overwrite the table with ``rows`` and return the aggregate ``metric``, if any, observed during the write."""
        observation = Observation()
        if metric is not None:
            rows = rows.observe(observation, metric.alias("metric"))
        self.rows = _store(rows, f"{self._folder}/{self._saves}")
        if self._saves:
            file_system, previous_path = folders.resolve_path(
                self._spark, f"{self._folder}/{self._saves - 1}"
            )
            file_system.delete(previous_path, True)
        self._saves += 1
        return None if metric is None else observation.get["metric"]


def _store(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    with changed_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case ArrayType():
            data_bytes = aggregate(
                value,
                lit(0.0),
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            )
        case MapType():
            keys_type = ArrayType(kind.keyType)
            values_type = ArrayType(kind.valueType)
            data_bytes = _estimate_bytes(map_keys(value), keys_type) + _estimate_bytes(
                map_values(value), values_type
            )
        case StructType():
            data_bytes = sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                lit(0),
            )
        case _:
            return lit(float(FIELD_BYTES))
    return coalesce(data_bytes, lit(0.0)) + FIELD_BYTES
