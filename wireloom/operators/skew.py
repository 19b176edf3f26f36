"""Utilities for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from wireloom.functions.logic import all_of, any_of
from wireloom.runtime.scratch import materialize, materialize_and_check_size
from wireloom.runtime.session import get_shuffle_partitions

HOT_KEY_MIN_ROWS_SETTING = "spark.wireloom.busyKeyMinRows"
DEFAULT_HOT_KEY_MIN_ROWS = 5_000
# A hot key's salt buckets are hash-partitioned, so they must be small enough for several to share a partition.
SALTS_PER_PARTITION = 16
COPIES_PER_CHUNK = 10_000
# Bloom filter size in 64-bit words, and the number of keys it can hold with a low false positive rate.
SCREEN_WORDS = 1_000_000
BLOOM_FILTER_CAPACITY = 16 * SCREEN_WORDS


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. ``pieces`` maps each key's hash to its number of salt buckets.

    A hash collision only causes an extra key to be treated as hot.
    """

    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def matches(self, *key: str) -> Column:
        return xxhash64(*key).isin(*self.pieces) if self else lit(False)

    def salt(self, key: Sequence[str], salt_source: Column) -> Column:
        """Assign each row on the skewed side of a join to a salt bucket, based on ``salt_source``."""
        return pmod(salt_source, self._n_pieces(key))

    def every_salt(self, key: Sequence[str]) -> Column:
        """Replicate each row on the other side of a salted join once per salt bucket of its key."""
        return explode(sequence(lit(0), self._n_pieces(key) - 1))

    def _n_pieces(self, key: Sequence[str]) -> Column:
        if not self:
            return lit(1)
        bucket_counts = map_from_arrays(
            lit(list(self.pieces)).cast("array<bigint>"),
            lit(list(self.pieces.values())),
        )
        return when(self.matches(*key), bucket_counts[xxhash64(*key)]).otherwise(1)


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find keys that each have more rows than an average shuffle partition.

    By this definition there are fewer hot keys than partitions, regardless of table size.
    """
    return _select_hot_keys(rows.groupBy(xxhash64(*key).alias("hash")).count())


def _select_hot_keys(key_counts: DataFrame) -> HotKeys:
    spark = key_counts.sparkSession
    min_rows = int(
        spark.conf.get(HOT_KEY_MIN_ROWS_SETTING, str(DEFAULT_HOT_KEY_MIN_ROWS))
    )
    skew_ratio = (
        col("count")
        / key_counts.agg(F.sum("count") / get_shuffle_partitions(spark)).scalar()
    )
    hot_keys = key_counts.where((col("count") > min_rows) & (skew_ratio > 1))
    return HotKeys(
        dict(
            sorted(
                hot_keys.select(
                    "hash", ceil(skew_ratio * SALTS_PER_PARTITION)
                ).collect()
            )
        )
    )


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the table if its measured size is small, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a plain
    join to an aggregate on the same key. The null-safe comparison gives the table its own shuffle.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    hot_keys: HotKeys,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup`` against a table too large to broadcast, salting ``hot_keys`` explicitly.

    Spark measures skew in compressed bytes, so it can miss skew caused by many identical rows.
    """
    if not hot_keys:
        return lookup(rows, table, key, how)
    salted = rows.withColumn(
        "_salt", hot_keys.salt(key, F.hash(*rows.columns, spark_partition_id()))
    )
    return lookup(
        salted,
        table.withColumn("_salt", hot_keys.every_salt(key)),
        [*key, "_salt"],
        how,
    ).drop("_salt")


def counted_lookup(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``salted_lookup`` against an aggregate of ``rows``.

    Hot keys are identified from the aggregate's ``count`` column, which avoids another pass.
    """
    materialized = materialize(aggregated)
    hot_keys = _select_hot_keys(
        materialized.select(xxhash64(*key).alias("hash"), "count")
    )
    return salted_lookup(rows, materialized.hint("merge"), key, hot_keys, how)


@dataclass(frozen=True)
class SizedTable:
    """A table that is materialized and size-checked once, for reuse across lookups."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "SizedTable":
        return cls(*materialize_and_check_size(rows))

    def named(self, *names: str) -> "SizedTable":
        return SizedTable(self.rows.toDF(*names), self.is_small)

    def where(self, condition: Column | str) -> "SizedTable":
        return SizedTable(self.rows.where(condition), self.is_small)

    def lookup(
        self,
        rows: DataFrame,
        key: Sequence[str],
        how: str = "left",
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the table, using a broadcast join if the table is small and a salted join otherwise.

        If ``rows`` comes from earlier joins, pass its source as ``origin`` to count keys without recomputing them.
        """
        if self.is_small:
            return lookup(rows, broadcast(self.rows), key, how)
        hot_keys = find_hot_keys(rows if origin is None else origin, key)
        # Force a sort-merge join, or Spark would still broadcast a large table that compresses well.
        return salted_lookup(rows, self.rows.hint("merge"), key, hot_keys, how)


def sized_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` against a table of unknown size, broadcasting it if small and salting the join otherwise."""
    return SizedTable.of(table).lookup(rows, key, how)


def apply_bloom_filter(
    rows: DataFrame, hashes: DataFrame, *probes: Column
) -> DataFrame:
    """Keep rows where any of the ``probes`` may be in ``hashes``, a single column of 64-bit hashes.

    False positives are possible. The Bloom filter has a bounded size, so ``rows`` is not shuffled
    regardless of the number of hashes.
    """

    def word_index(value: Column) -> Column:
        return shiftrightunsigned(value, 24) % SCREEN_WORDS

    def bit_mask(value: Column) -> Column:
        positions = (
            shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in range(0, 24, 6)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        )
        return reduce(lambda a, b: a.bitwiseOR(b), masks)

    key_hash = col("hash")
    bloom_filter = materialize(
        hashes.toDF("hash")
        .groupBy(word_index(key_hash).alias("word"))
        .agg(bit_or(bit_mask(key_hash)).alias("bits"))
    )
    joined, conditions = rows, []
    for i, probe in enumerate(probes):
        word_col, bits_col = f"_word_{i}", f"_bits_{i}"
        joined = joined.join(
            broadcast(bloom_filter.toDF(word_col, bits_col)),
            word_index(probe) == col(word_col),
            "left",
        )
        conditions.append(col(bits_col).bitwiseAND(bit_mask(probe)) == bit_mask(probe))
    return joined.where(any_of(conditions)).select(*rows.columns)


def salted_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run an inner join that salts hot keys on both sides, pairing every left salt bucket with every right one."""
    sides = {"_left_salt": left, "_right_salt": right}
    salted = dict(sides)
    for salt_col, rows in sides.items():
        hot_keys = find_hot_keys(rows, key)
        salt = hot_keys.salt(key, F.hash(*rows.columns, spark_partition_id()))
        for side in sides:
            salted[side] = salted[side].withColumn(
                salt_col, salt if side == salt_col else hot_keys.every_salt(key)
            )
    left, right = salted.values()
    return left.join(right, [*key, *sides]).drop(*sides)


def repartition_small_input(
    rows: DataFrame, key: Sequence[str], batch_scan: DataFrame | None = None
) -> DataFrame:
    """Repartition before expensive per-row work if the file scan would leave most cores idle.

    Only small inputs have so few splits, so large inputs are never shuffled. For a stream, pass a
    batch read of the same files as ``batch_scan``.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = (rows if batch_scan is None else batch_scan).rdd.getNumPartitions()
    return rows.repartition(n_cores, *key) if 0 < n_splits <= n_cores // 4 else rows


def replicate(rows: DataFrame, copies: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Replicate each row by the count in the ``copies`` column, distributing large counts across tasks."""
    to_replicate = rows.where(col(copies) > 0)
    chunks = to_replicate.withColumn(
        copies, explode(sequence(copies, lit(1), lit(-chunk)))
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *rows.columns
    )
    return chunks.withColumn(
        copies, explode(sequence(lit(1), least(copies, lit(chunk))))
    ).drop(copies)
