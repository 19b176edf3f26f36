"""Writers for directories of text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, substring_index

from wireloom.runtime import folders
from wireloom.runtime.session import get_shuffle_partitions


def write_split_files(
    lines: DataFrame, output_dir: str, order_by: Sequence[str] = ("line_no",)
) -> None:
    """Overwrite ``output_dir`` with one ``file_name=<name>`` partition per file in ``lines``.

    Large files are written in parallel, with each task writing a contiguous range of lines.
    Concatenating the part files in numeric order reconstructs the file, sorted by ``order_by``.
    """
    partitioned_df = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), "file_name", *order_by
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_name", *order_by)
    with folders.replacing(lines.sparkSession, output_dir) as staging_dir:
        sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
            staging_dir
        )


def write_keyed_totals(totals: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with a two-column DataFrame as ``key<TAB>total`` lines, and read it back.

    Values are not quoted or trimmed, and a null key is written as an empty string.
    """
    key_field, total_field = totals.schema.fields
    spark = totals.sparkSession
    line = concat_ws(
        "",
        col(key_field.name).cast("string"),
        lit("\t"),
        col(total_field.name).cast("string"),
    )
    with folders.replacing(spark, output_dir) as staging_dir:
        totals.select(line).write.text(staging_dir)
    return spark.read.text(output_dir).select(
        substring_index("value", "\t", 1)
        .try_cast(key_field.dataType)
        .alias(key_field.name),
        substring_index("value", "\t", -1)
        .try_cast(total_field.dataType)
        .alias(total_field.name),
    )
