"""Helpers for running NumPy code on the executors over size-bounded blocks of texts."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wireloom.llm.text import TextBlock
from wireloom.runtime import folders
from wireloom.runtime.scratch import checkpoint_root

# The arrays for a block of this size fit in the CPU cache.
BLOCK_BYTES = 2**18
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors, and cap the Arrow batch size unless it is already configured."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_blocks(
    batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Split binary arrays into blocks of values, preserving order. A block ends once it reaches ``block_bytes``."""
    for batch in batches:
        block, n_bytes = [], 0
        for value in batch.fill_null(b"").to_pylist():
            block.append(value)
            n_bytes += len(value)
            if n_bytes >= block_bytes:
                yield block
                block, n_bytes = [], 0
        if block:
            yield block


def map_bytes(
    column: Column | str,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to each block in an Arrow UDF, producing a column of ``return_type``.

    ``func`` must return one value per row. Nulls are passed as empty bytes.
    """
    prepare_session(SparkSession.active())

    @arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_blocks(batches, block_bytes))

    return map_blocks(
        (col(column) if isinstance(column, str) else column).cast("binary")
    )


def map_texts(
    column: Column | str,
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Like ``map_bytes``, but decode each block into a ``TextBlock`` first."""
    return map_bytes(
        column, lambda block: func(TextBlock.of(block)), return_type, block_bytes
    )


def summarize_texts(
    documents: DataFrame,
    summarize: Callable[[Iterator[TextBlock]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Aggregate the texts of each partition with ``summarize``, for example into partial counts."""
    prepare_session(documents.sparkSession)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return summarize(
            map(TextBlock.of, iter_blocks(batch["text"] for batch in batches))
        )

    return documents.select(col("text").cast("binary")).mapInArrow(
        summarize_partition, schema
    )


@cache
def _ship_library(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("wireloom"), "wireloom"
        ):
            archive.writestr(name, source)
    spark = SparkSession.active()
    file_system, archive_path = folders.resolve_path(
        spark, f"{checkpoint_root(spark)}/wireloom-{uuid.uuid4().hex}.zip"
    )
    stream = file_system.create(archive_path, False)
    stream.write(buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(archive_path)
    context.addPyFile(file_system.makeQualified(archive_path).toString())


def _iter_module_sources(
    package: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
