"""Stream-static joins against large lookup tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from wireloom.operators.skew import find_hot_keys, lookup, salted_lookup
from wireloom.runtime.scratch import materialize_and_check_size, create_scratch_dir
from wireloom.sinks.sliced import SlicedTable

SMALL_BATCH_ROWS = 200_000
ROWS_PER_BUCKET = 1_000_000


class StaticLookupTable:
    """A lookup table that is materialized once and reused by every batch.

    Small tables are broadcast. Large tables are hash-bucketed by ``key``, and each batch reads only
    the buckets for its keys.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._key = key
        self._rows, self._is_small = materialize_and_check_size(rows)
        if not self._is_small:
            bucket = pmod(
                xxhash64(*key), lit(math.ceil(self._rows.count() / ROWS_PER_BUCKET))
            )
            self._buckets = SlicedTable(
                rows.sparkSession,
                create_scratch_dir(rows.sparkSession),
                rows.schema,
                bucket,
            )
            self._buckets.append(self._rows, 0)

    def relevant_to(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key occurs in ``batch``, which must be cached or materialized."""
        return (
            self._rows
            if self._is_small
            else relevant_to(batch, self._buckets.read_slices_of(batch), self._key)
        )

    def lookup(self, batch: DataFrame, how: str = "left") -> DataFrame:
        """Join a cached or materialized batch to the table, which must have one row per key."""
        if self._is_small:
            return lookup(batch, broadcast(self._rows), self._key, how)
        return salted_lookup(
            batch,
            self.relevant_to(batch),
            self._key,
            find_hot_keys(batch, self._key),
            how,
        )


def relevant_to(batch: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter ``table`` to a superset of the rows whose key occurs in a cached or materialized batch.

    Joining a batch to the full table would shuffle the table every time. For a small batch, broadcast
    its key hashes (eight bytes each) to filter the scan. For a large batch, such as a backlog, return
    the table unfiltered.
    """
    if batch.count() > SMALL_BATCH_ROWS:
        return table
    key_hashes = batch.select(xxhash64(*key).alias("_hash"))
    return table.join(
        broadcast(key_hashes), xxhash64(*key) == col("_hash"), "left_semi"
    )
