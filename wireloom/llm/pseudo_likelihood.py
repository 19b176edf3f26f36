"""Masked language model scoring by pseudo-log-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context. A document's score is the sum of
the log-probabilities. The network is trained on the full corpus with local updates and model averaging:
documents are hash-partitioned into fixed-size shards, each shard trains a replica, and Spark averages the
replicas. A larger corpus increases the number of shards, not their size.

All token counts stay in a Spark table. For tail tokens (those outside the vocabulary), the network predicts a
hash bucket, and the token's probability is the bucket's probability times its share of the bucket's count.
Only tokens absent from the corpus fall back to a character-level score. Tail tokens are looked up for
bounded-size groups of documents and deduplicated within each group. This avoids hot keys,
so the same plain join works for a corpus of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from wireloom.llm.arrays import to_list_array, is_new
from wireloom.llm.documents import text_bytes
from wireloom.llm.text import TextBlock
from wireloom.llm.vocabulary import Vocabulary, count_tokens_and_characters
from wireloom.llm.window_network import BUCKET_SHIFT, WindowNetwork
from wireloom.llm.workers import iter_blocks, prepare_session
from wireloom.runtime.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    materialize_parts,
)
from wireloom.runtime.session import changed_settings

BLOCKS_PER_GROUP = 64
SUMS_SCHEMA = "n_tokens bigint, log_likelihood double"
# Each row is a document or a tail token. A token's ``owners`` hold each occurrence's document index in the group.
PARTIAL_SCORES_SCHEMA = f"{SUMS_SCHEMA}, row bigint, key bigint, spelling float, owners array<int>, group bigint"


@dataclass(frozen=True)
class MaskedModel:
    network: WindowNetwork
    weights: np.ndarray
    tail: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary_size: int = 4096,
        radius: int = 2,
        width: int = 8,
        hidden_size: int = 16,
        epochs: int = 1,
        rounds_per_epoch: int = 3,
        shard_tokens: int = 2_000_000,
        seed: int = 7,
        tail_buckets: int = 1024,
    ) -> "MaskedModel":
        """Train on every token of every document once per epoch, with ``radius`` context tokens on each side.

        Each epoch splits the corpus into ``rounds_per_epoch`` equal parts and averages the replicas after each.
        Training rows are deduplicated by id and text. The result does not depend on the input partitioning.
        Tokens outside the top ``vocabulary_size`` keep their counts and are hashed into ``tail_buckets`` buckets.
        """
        counts = count_tokens_and_characters(documents)
        vocabulary = Vocabulary.from_counts(counts, vocabulary_size)
        tail = _get_tail_tokens(counts, vocabulary)
        network = WindowNetwork(
            vocabulary, radius, width, hidden_size, _bucket_counts(tail, tail_buckets)
        )
        model = cls(network, network.initial_weights(np.random.default_rng(seed)), tail)
        n_shards = rounds_per_epoch * max(
            math.ceil(vocabulary.n_tokens / (rounds_per_epoch * shard_tokens)), 1
        )
        for epoch, round_index in product(range(epochs), range(rounds_per_epoch)):
            hashed = documents.select(
                xxhash64("doc_id", "text", lit(seed + epoch)).alias("draw"),
                text_bytes(),
            )
            sharded = hashed.toDF("draw", "text").withColumn(
                "shard", pmod("draw", lit(n_shards))
            )
            model = model._trained_on(
                sharded.where(col("shard") % rounds_per_epoch == round_index)
            )
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, total ``log_likelihood`` and its mean ``per_token``.

        Scores are natural logarithms; values closer to 0 are more typical of the corpus. A text with no tokens has
        a total of 0 and a null mean. Identical texts get the same score, up to single-precision rounding.
        """
        scored = materialize_parts(
            documents.sparkSession, 1, lambda _: self._sums(documents)
        )
        return scored.withColumn("per_token", try_divide("log_likelihood", "n_tokens"))

    def _sums(self, documents: DataFrame) -> DataFrame:
        def schema_with_doc_id(ddl: str) -> StructType:
            return StructType(
                [
                    StructField("doc_id", texts.schema["doc_id"].dataType),
                    *StructType.fromDDL(ddl),
                ]
            )

        prepare_session(documents.sparkSession)
        network, weights = self.network, self.weights
        texts = documents.select(
            "doc_id", monotonically_increasing_id(), text_bytes()
        ).toDF("doc_id", "row", "text")
        partial_scores = materialize(
            texts.mapInArrow(
                lambda batches: _compute_partial_scores(network, weights, batches),
                schema_with_doc_id(PARTIAL_SCORES_SCHEMA),
            )
        )
        tail_lookups = partial_scores.where("key is not null").select(
            "key", "spelling", "owners", col("group").alias("asker")
        )
        log_count = coalesce(log("n").cast("float"), "spelling").alias("log_count")
        tail_scores = tail_lookups.join(self.tail.hint("merge"), "key", "left").select(
            "asker", "owners", log_count
        )
        sums = partial_scores.where("key is null").select(
            "group", "row", "doc_id", "n_tokens", "log_likelihood"
        )
        return (
            sums.groupBy("group")
            .cogroup(tail_scores.groupBy("asker"))
            .applyInArrow(_add_tail_scores, schema_with_doc_id(SUMS_SCHEMA))
        )

    def _trained_on(self, shards: DataFrame) -> "MaskedModel":
        network = self.network
        initial_weights = self.weights

        def train_replica(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            rng = np.random.default_rng(shard["draw"][0].as_py() % 2**64)
            blocks = map(
                TextBlock.of,
                iter_blocks(batch["text"] for batch in shard.to_batches(256)),
            )
            delta = network.trained(initial_weights, blocks, rng) - initial_weights
            return pa.table(
                {"weight": np.arange(len(delta), dtype=np.int32), "change": delta}
            )

        replica_deltas = (
            shards.distinct()
            .groupBy("shard")
            .applyInArrow(train_replica, "weight int, change float")
        )
        with changed_settings(shards.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            mean_deltas = (
                replica_deltas.groupBy("weight")
                .agg(avg("change").cast("float").alias("change"))
                .toArrow()
            )
        weights = self.weights.copy()
        weights[mean_deltas["weight"].to_numpy()] += mean_deltas["change"].to_numpy()
        return replace(self, weights=weights)


def _get_tail_tokens(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``key`` and count ``n`` of every token ranked below the vocabulary cutoff."""
    tokens = counts.where("is_token").select("key", "n")
    if not len(vocabulary.counts):
        return tokens
    cutoff_count = int(vocabulary.counts[-1])
    cutoff_key = int(vocabulary.hashes.view(np.int64)[-1])
    return tokens.where(
        (col("n") < cutoff_count)
        | ((col("n") == cutoff_count) & (col("key") > cutoff_key))
    )


def _bucket_counts(tail: DataFrame, n_buckets: int) -> np.ndarray:
    bucket = shiftrightunsigned("key", BUCKET_SHIFT) % n_buckets
    totals = tail.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _compute_partial_scores(
    network: WindowNetwork, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's score excluding tail-token log counts, plus the tail tokens to look up per group."""

    def score_blocks() -> Iterator[tuple[pa.Table, pa.Table]]:
        for batch in batches:
            offset = 0
            for block in map(TextBlock.of, iter_blocks([batch["text"]])):
                tokens, (tail, log_totals) = block.tokens, network.tail(block)
                scores = network.token_scores(weights, block)
                scores[tail] -= log_totals
                doc_ids, row_ids = (
                    batch[name].take(np.arange(len(block)) + offset)
                    for name in ("doc_id", "row")
                )
                offset += len(block)
                log_likelihoods = block.total(tokens.owners, scores).astype(float)
                keys = tokens.hashes[tail].view(np.int64)
                char_scores = network.spelling_scores(block, tail)
                yield (
                    pa.table(
                        {
                            "doc_id": doc_ids,
                            "n_tokens": tokens.counts,
                            "log_likelihood": log_likelihoods,
                            "row": row_ids,
                        }
                    ),
                    pa.table(
                        {
                            "key": keys,
                            "spelling": np.float32(char_scores),
                            "row": row_ids.take(tokens.owners[tail]),
                        }
                    ),
                )

    for blocks in batched(score_blocks(), BLOCKS_PER_GROUP):
        sums, occurrences = map(pa.concat_tables, zip(*blocks))
        group_id = sums["row"][0].as_py()
        partial_scores = pa.concat_tables(
            [sums, _group_by_token(occurrences, group_id)], promote_options="default"
        )
        yield from partial_scores.append_column(
            "group", pa.array(np.full(len(partial_scores), group_id))
        ).to_batches(2**15)


def _group_by_token(occurrences: pa.Table, first_row: int) -> pa.Table:
    keys = occurrences["key"].to_numpy()
    order = np.argsort(keys)
    run_starts = np.flatnonzero(is_new(keys[order]))
    doc_indices = (occurrences["row"].to_numpy() - first_row).astype(np.int32)
    docs_by_token = to_list_array(
        doc_indices[order], np.diff(run_starts, append=len(keys))
    )
    return (
        occurrences.select(["key", "spelling"])
        .take(order[run_starts])
        .append_column("owners", docs_by_token)
    )


def _add_tail_scores(sums: pa.Table, found: pa.Table) -> pa.Table:
    sums = sums.sort_by("row")
    log_likelihoods = sums["log_likelihood"].to_numpy().copy()
    for batch in found.to_batches():
        log_counts = np.repeat(
            batch["log_count"].to_numpy(), batch["owners"].value_lengths().to_numpy()
        )
        log_likelihoods += np.bincount(
            batch["owners"].flatten().to_numpy(), log_counts, len(log_likelihoods)
        )
    return sums.select(["doc_id", "n_tokens"]).append_column(
        "log_likelihood", pa.array(log_likelihoods)
    )
