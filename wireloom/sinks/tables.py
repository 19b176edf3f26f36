"""Parquet tables with atomic commits.

Each commit is written to a hidden staging directory and then renamed to ``commit=N``, so a failed
run leaves the table unchanged. Nothing is overwritten or deleted. A table supports one writer at a
time and, like streaming checkpoints, requires a file system with atomic directory renames.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from wireloom.operators.skew import lookup
from wireloom.runtime import folders

COMMIT = "commit"


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self) -> list[int]:
        """Return the IDs of completed commits, oldest first."""
        commit_dirs = folders.list_children(self.spark, self.path, f"{COMMIT}=")
        return sorted(int(name.partition("=")[2]) for name in commit_dirs)

    def has(self, commit_id: int) -> bool:
        return folders.exists(self.spark, self._folder(commit_id))

    def _newest(self, before: int | None) -> list[int]:
        """Return the latest commit ID, if any, in a list. Searching back from ``before`` avoids a full listing."""
        if before is None:
            return self.commits()[-1:]
        return list(islice(filter(self.has, reversed(range(before))), 1))

    def _folder(self, commit_id: int | None) -> str:
        """Return a commit's directory, or the next commit's if ``commit_id`` is None."""
        return f"{self.path}/{COMMIT}={max(self.commits(), default=-1) + 1 if commit_id is None else commit_id}"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(_Table):
    """An append-only table that is the union of its commits. Any Parquet reader can read its directory."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. An already committed ``batch_id`` is skipped, which makes retries idempotent."""
        if batch_id is not None and self.has(batch_id):
            return
        with folders.publishing(self.spark, self._folder(batch_id)) as staging_dir:
            df.select(*self.schema.names).write.parquet(staging_dir)

    def read(self) -> DataFrame:
        return self._scan([self.path] if folders.exists(self.spark, self.path) else [])

    def read_commits(self, *commit_ids: int) -> DataFrame:
        return self._scan([self._folder(commit_id) for commit_id in commit_ids])

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read the latest commit, optionally ``before`` a batch ID, for tables whose commits are full snapshots."""
        return self.read_commits(*self._newest(before))


class UpsertTable(_Table):
    """A merge-on-read table for streams: commits store changed rows, and reads return the latest row per key.

    The first commit in each range of ``compact_every`` batch IDs stores a full snapshot instead, so a
    reader never merges more than that many commits. Do not change this value for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. An already committed ``batch_id`` is skipped."""
        if self.has(batch_id):
            return
        if any(
            last_id // self.compact_every != batch_id // self.compact_every
            for last_id in self._newest(batch_id)
        ):
            df = df.unionByName(
                lookup(
                    self.read(before=batch_id),
                    df.select(*self.key),
                    self.key,
                    "left_anti",
                )
            )
        with folders.publishing(self.spark, self._folder(batch_id)) as staging_dir:
            df.select(*self.schema.names).write.parquet(staging_dir)

    def read(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally ``before`` a batch ID. ``keys`` filters rows ahead of the merge."""
        active_commits = self._live_commits(before)
        df = self._scan([]).withColumn(COMMIT, lit(0))
        for commit_id in active_commits:
            df = df.union(
                self._scan([self._folder(commit_id)]).withColumn(COMMIT, lit(commit_id))
            )
        if keys is not None:
            df = lookup(df, keys.select(*self.key), self.key, "left_semi")
        if len(active_commits) > 1:
            values = struct(
                *(name for name in self.schema.names if name not in self.key)
            )
            df = (
                df.groupBy(*self.key)
                .agg(max_by(values, COMMIT).alias("row"))
                .select(*self.key, "row.*")
            )
        return df.select(*self.schema.names)

    def _live_commits(self, before: int | None) -> list[int]:
        id_ranges = (
            range(last_id - last_id % self.compact_every, last_id + 1)
            for last_id in self._newest(before)
        )
        return [
            commit_id
            for id_range in id_ranges
            for commit_id in id_range
            if self.has(commit_id)
        ]


class MergeTable(_Table):
    """A table that merges each input file at most once.

    A commit stores the new rows together with their source file names, so the two always stay
    consistent. In this class, each commit replaces the whole table.
    """

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the lines of files that have not been ingested yet."""
        ledger_paths = [
            f"{self._folder(commit_id)}/files" for commit_id in self.commits()
        ]
        ledger_paths = [
            path for path in ledger_paths if folders.exists(self.spark, path)
        ]
        if not ledger_paths:
            return lines
        return lines.join(
            self.spark.read.schema("file_name string").parquet(*ledger_paths),
            "file_name",
            "left_anti",
        )

    def commit(
        self, df: DataFrame, merged: DataFrame | None = None, **side_outputs: DataFrame
    ) -> None:
        """Atomically commit ``df``, the file names in ``merged`` and any named side outputs."""
        if merged is not None:
            side_outputs["files"] = merged.select("file_name").distinct()
        with folders.publishing(self.spark, self._folder(None)) as staging_dir:
            self._write(df.select(*self.schema.names), f"{staging_dir}/rows")
            for name, side_df in side_outputs.items():
                side_df.write.parquet(f"{staging_dir}/{name}")

    def read(self) -> DataFrame:
        return self._scan(
            [f"{self._folder(commit_id)}/rows" for commit_id in self.commits()[-1:]]
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class DailyTable(MergeTable):
    """A ``MergeTable`` partitioned by day, where a commit affects only the partitions it has rows for.

    The commit replaces those partitions, or appends to them if ``additive`` is set.
    """

    DAY = "day"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day: Column,
        additive: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.day = day
        self.additive = additive

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows, scanning only the partitions for ``days`` (``yyyy-MM-dd``) if given."""
        paths_by_day: dict[str, list[str]] = {}
        for commit_id in self.commits():
            rows_dir = f"{self._folder(commit_id)}/rows"
            for name in folders.list_children(self.spark, rows_dir, f"{self.DAY}="):
                day = name.partition("=")[2]
                paths_by_day[day] = [
                    *(paths_by_day.get(day, []) if self.additive else []),
                    f"{rows_dir}/{name}",
                ]
        return self._scan(
            [
                path
                for day in (paths_by_day if days is None else days)
                for path in paths_by_day.get(day, [])
            ]
        )

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct day partition values in ``df``."""
        return [
            row[0] for row in df.select(self.day.cast("string")).distinct().collect()
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        df.withColumn(self.DAY, self.day).hint("rebalance", self.DAY).write.partitionBy(
            self.DAY
        ).parquet(path)
