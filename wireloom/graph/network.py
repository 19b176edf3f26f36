"""The account graph and pre-partitioned links for iterative algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.functions.logic import explode_records
from wireloom.operators.sides import explode_account_sides, side_counts
from wireloom.operators.skew import HotKeys, find_hot_keys, sized_lookup
from wireloom.runtime.scratch import cached, materialize
from wireloom.runtime.session import get_shuffle_partitions
from wireloom.schema import ACCOUNT_KEY_COLUMNS, RECEIVER_KEY, SENDER_KEY


class UniqueIds:
    """Generate 64-bit surrogate ids for a table of distinct keys, computed from the key without a join.

    Ids are hashes. With billions of keys a few hashes will collide, so collisions are detected and
    rehashed until every key has a unique id.
    """

    def __init__(self, keys: DataFrame, hasher: Callable[..., Column] = xxhash64):
        self._hasher = hasher
        self._collisions: list[list[int]] = []
        while (
            collisions := keys.groupBy(self(keys.columns).alias("id"))
            .count()
            .where(col("count") > 1)
            .collect()
        ):
            self._collisions.append([row["id"] for row in collisions])

    def __call__(self, key: Sequence[str]) -> Column:
        unique_id = self._hasher(*key)
        for attempt, colliding_ids in enumerate(self._collisions):
            unique_id = when(
                unique_id.isin(colliding_ids), self._hasher(*key, lit(attempt))
            ).otherwise(unique_id)
        return unique_id


class AccountNetwork:
    """A graph built from transfers, with accounts as vertices.

    ``id_of`` returns the vertex id for a pair of bank and account columns. ``accounts`` maps ids to
    account keys, and ``activity`` maps ids to sent and received transfer counts.
    """

    def __init__(self, transfers: DataFrame):
        self._transfers = transfers
        account_stats = materialize(
            explode_account_sides(transfers)
            .groupBy(*ACCOUNT_KEY_COLUMNS)
            .agg(*side_counts())
        )
        self.id_of = UniqueIds(account_stats.select(*ACCOUNT_KEY_COLUMNS))
        account_stats = account_stats.withColumn("id", self.id_of(ACCOUNT_KEY_COLUMNS))
        self.vertices = account_stats.select("id")
        self.accounts = account_stats.select("id", *ACCOUNT_KEY_COLUMNS)
        self.activity = account_stats.select("id", "n_sent", "n_received")

    def busiest(self) -> int | None:
        """Return the id of the account with the most transfers, or None if the graph is empty."""
        top_account = self.activity.orderBy(
            desc(col("n_sent") + col("n_received")), "id"
        ).first()
        return top_account and top_account["id"]

    def links(self, **measures: Column) -> DataFrame:
        """Materialize one row per ``(src, dst)`` with ``n_transfers`` and ``measures``, excluding self-transfers."""
        pairs = self._transfers.where(has_distinct_accounts()).groupBy(
            self.id_of(SENDER_KEY).alias("src"), self.id_of(RECEIVER_KEY).alias("dst")
        )
        measure_aggs = [measure.alias(name) for name, measure in measures.items()]
        return materialize(pairs.agg(count("*").alias("n_transfers"), *measure_aggs))

    def neighbours(self) -> DataFrame:
        """Return each pair of accounts linked by a transfer, once in each direction."""
        endpoints = self.id_of(SENDER_KEY), self.id_of(RECEIVER_KEY)
        pairs = self._transfers.where(has_distinct_accounts()).select(
            least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
        )
        return add_reverse_links(materialize(pairs.distinct())).drop("is_forward")

    def named(
        self,
        df: DataFrame,
        id_column: str = "id",
        output_columns: Sequence[str] = ACCOUNT_KEY_COLUMNS,
    ) -> DataFrame:
        """Replace a vertex id column with the corresponding bank and account columns, placed first."""
        return (
            self.accounts.toDF(id_column, *output_columns)
            .join(df, id_column)
            .drop(id_column)
        )

    def named_groups(self, members: DataFrame, size_column: str) -> DataFrame:
        """Resolve ids as in ``named``, and replace ``group`` with the group's lowest account key and its size."""
        member_accounts = materialize(self.named(members))
        root = F.min(struct(*ACCOUNT_KEY_COLUMNS))
        groups = member_accounts.groupBy("group").agg(
            root["bank"].alias("root_bank"),
            root["account"].alias("root_account"),
            count("*").alias(size_column),
        )
        return sized_lookup(member_accounts, groups, ["group"], "inner").drop("group")


@dataclass(frozen=True)
class Adjacency:
    """Links prepared by ``laid_out``: partitioned and sorted by ``source``, with hub keys salted."""

    links: DataFrame
    source: Sequence[str]
    hubs: HotKeys

    def send(self, vertex_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each link to its source's row in ``vertex_values``, whose leading columns must be the join key."""
        join_key = list(self.source)
        source_values = vertex_values.toDF(
            *join_key, *vertex_values.columns[len(join_key) :]
        )
        if self.hubs:
            source_values = source_values.withColumn(
                "_salt", self.hubs.every_salt(join_key)
            )
            join_key = [*join_key, "_salt"]
        return self.links.join(source_values.hint("merge"), join_key, how).drop("_salt")


@contextmanager
def laid_out(links: DataFrame, source: Sequence[str] = ("src",)) -> Iterator[Adjacency]:
    """Partition links by source once, so that each iteration shuffles only the values sent along them.

    A hub's links are salted across all partitions, and its value is replicated to each. The result is
    only cached: if an executor is lost, Spark recomputes the missing partitions from ``links``.
    """
    hubs = find_hot_keys(links, source)
    partition_key = list(source)
    if hubs:
        links = links.withColumn("_salt", hubs.salt(source, F.hash(*links.columns)))
        partition_key = [*partition_key, "_salt"]
    partitioned = links.repartition(
        get_shuffle_partitions(links.sparkSession), *partition_key
    ).sortWithinPartitions(*partition_key)
    with cached(partitioned):
        # Populate the cache eagerly; otherwise a multi-iteration plan would start populating it once per iteration.
        partitioned.write.format("noop").mode("append").save()
        yield Adjacency(partitioned, source, hubs)


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return every link and its reverse, distinguished by ``is_forward``."""
    forward = {"src": "src", "dst": "dst", "is_forward": lit(True)}
    backward = {"src": "dst", "dst": "src", "is_forward": lit(False)}
    return links.select(explode_records([forward, backward]))
