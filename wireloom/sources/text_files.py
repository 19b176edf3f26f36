"""Read text files as rows of ``file_name``, ``line_no`` and ``line_text``.

Large files are read in parallel blocks. Line numbers are derived from per-block line counts,
so no file has to be processed by a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from wireloom.runtime import folders
from wireloom.runtime.scratch import broadcast_if_small, materialize

BLOCK_KEY = ("part", "block_start")
SPLIT_PREFIX = "file_name="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory in a single pass, without line numbers."""
    return read_lines_with_position(spark, path).select("file_name", "line_text")


def read_lines_with_position(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines in a single pass, including the position columns that ``with_line_numbers`` requires."""
    return _select_lines_with_position(
        spark.read.text(paths), _decode_file_name(col("_metadata.file_name"))
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory, numbered from 1 within each file.

    A partition written by ``write_split_files`` is treated as one file, numbered continuously across its parts.
    """
    entries = [
        name
        for name in folders.list_children(spark, path)
        if not name.startswith(("_", "."))
    ]
    partition_dirs = [name for name in entries if name.startswith(SPLIT_PREFIX)]
    if not partition_dirs:
        return with_line_numbers(materialize(read_lines_with_position(spark, path)))
    partition_value = regexp_extract(
        "_metadata.file_path", rf"/{SPLIT_PREFIX}([^/]*)/[^/]*\z", 1
    )
    partitioned_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).where(partition_value != "")
    # Decode twice: the name is escaped once in the partition directory and again in the reported file path.
    lines = _select_lines_with_position(
        partitioned_df, _decode_file_name(_decode_file_name(partition_value))
    )
    if len(partition_dirs) < len(entries):
        unpartitioned_df = spark.read.text(path, recursiveFileLookup=True).where(
            partition_value == ""
        )
        lines = lines.union(
            _select_lines_with_position(
                unpartitioned_df, _decode_file_name(col("_metadata.file_name"))
            )
        )
    return with_line_numbers(materialize(lines))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number lines by position. Materialize them first: a rescan may split differently if the core count changes."""
    blocks = lines.groupBy("file_name", *BLOCK_KEY).agg(
        count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    file_window = Window.partitionBy("file_name").orderBy(length("part"), *BLOCK_KEY)
    line_offset = F.sum("size").over(file_window) - col("last_id")
    line_offsets = broadcast_if_small(
        blocks.select(*BLOCK_KEY, line_offset.alias("shift"))
    )
    other_columns = lines.drop("file_name", "row_id", *BLOCK_KEY).columns
    line_no = col("row_id") + col("shift")
    return lines.join(line_offsets, list(BLOCK_KEY)).select(
        "file_name", line_no.alias("line_no"), *other_columns
    )


def list_matching_files(
    spark: SparkSession, input_dir: str, file_filter: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """List the paths in ``input_dir`` whose ``file_name`` passes ``file_filter``, without opening any files."""
    uris_df = spark.createDataFrame(
        [(uri,) for uri in spark.read.text(input_dir).inputFiles()], "uri string"
    )
    paths_df = uris_df.select(_decode_file_name(col("uri")).alias("path"))
    matched_df = file_filter(
        paths_df.withColumn("file_name", substring_index("path", "/", -1))
    )
    # Escape special characters because Spark treats each path as a glob pattern.
    return [
        path
        for (path,) in matched_df.select(
            regexp_replace("path", r"[*?\[\]{}\\]", r"\\$0")
        ).collect()
    ]


def _select_lines_with_position(text_df: DataFrame, file_name: Column) -> DataFrame:
    return text_df.select(
        file_name.alias("file_name"),
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("row_id"),
    )


def _decode_file_name(encoded_name: Column) -> Column:
    # Spark percent-encodes paths but not plus signs, which url_decode would turn into spaces.
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))
