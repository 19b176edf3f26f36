"""An append-only partitioned table from which streams read only the partitions a batch touches."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from wireloom.runtime import folders


class SlicedTable:
    """A Parquet table laid out as ``slice=S/batch=N``, where ``slice_of`` is an integer partition expression.

    Each directory is committed with a single rename. A retried batch adds only those that are still missing.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, slice_of: Column
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._slice = slice_of.alias("slice")

    def append(self, df: DataFrame, batch_id: int) -> None:
        staging_dir = f"{self._path}/_draft-{uuid.uuid4().hex}"
        output_df = df.select(*self._schema.names, self._slice)
        output_df.hint("rebalance", "slice").write.parquet(
            staging_dir, partitionBy="slice"
        )
        for partition in folders.list_children(self._spark, staging_dir, "slice="):
            target_dir = f"{self._path}/{partition}/batch={batch_id}"
            if not folders.exists(self._spark, target_dir):
                folders.move(self._spark, f"{staging_dir}/{partition}", target_dir)
        file_system, staging_path = folders.resolve_path(self._spark, staging_dir)
        file_system.delete(staging_path, True)

    def read(self) -> DataFrame:
        return self._scan(folders.list_children(self._spark, self._path, "slice="))

    def read_slices_of(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the partitions that ``df`` touches, optionally limited to batch IDs below ``before``."""
        partitions = [
            f"slice={value}" for (value,) in df.select(self._slice).distinct().collect()
        ]
        existing_df = self._scan(
            [
                name
                for name in partitions
                if folders.exists(self._spark, f"{self._path}/{name}")
            ]
        )
        if before is None:
            return existing_df
        batch_id = regexp_extract(
            "_metadata.file_path", r"/batch=(\d+)/[^/]*\z", 1
        ).cast("bigint")
        return existing_df.where(batch_id < before).select(*self._schema.names)

    def _scan(self, partitions: list[str]) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in partitions]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
