"""Exact top-k inner product search using three-phase uniform threshold (TPUT; Cao and Wang, 2004).

Vector dimensions are split into slices. Each slice produces a list of partial scores, which sum to the full score.

1. Each task computes full scores for the top rows of its lists. The k-th highest score across all tasks
   is a safe cutoff, since k rows are known to reach it.
2. The cutoffs are broadcast. A row can reach a cutoff only if one of its partial scores is at least
   cutoff / n_lists, so only entries that meet this uniform threshold are collected.
3. The missing partial scores are computed for those candidates, which are then ranked by exact score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wireloom.llm.workers import prepare_session
from wireloom.runtime.scratch import materialize, materialize_parts, self_cleaning

MAX_SCORES_PER_BLOCK = 2**20
# Scores must fit well within 64 bits, so that this sentinel is below all of them and sums cannot overflow.
NO_SCORE = -(2**62)
QUERY_OVERHEAD_BYTES = 256


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Multiply each component by ``scale`` and round down. Null and non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


@self_cleaning
def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_lists: int = 2,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go
    to the smaller id. Rows with a null id, vector or component are dropped, and short vectors are zero-padded.
    Duplicate ids keep the lexicographically smallest vector. Scores too large to be exact raise an error.

    Queries are broadcast in blocks of about ``block_bytes``, which are processed sequentially.
    """
    spark = vectors.sparkSession
    prepare_session(spark)
    # Identical vectors tie, so only the first k + 1 can appear in a result (one may be the query itself).
    corpus = materialize(
        _first(_deduplicate_vectors(vectors), k + 1, "vector", "vec_id").drop("rank")
    )
    queries = materialize(_deduplicate_vectors(queries))
    total_bytes = (
        queries.agg(F.sum(8 * (size("vector") + 2 * k) + QUERY_OVERHEAD_BYTES)).first()[
            0
        ]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_index: int) -> DataFrame:
        return _search(
            corpus,
            queries.where(pmod(xxhash64("vec_id"), n_blocks) == block_index),
            k,
            n_lists,
        )

    return materialize_parts(spark, n_blocks, search_block)


def _search(corpus: DataFrame, queries: DataFrame, k: int, n_lists: int) -> DataFrame:
    score_lists = PartialScoreLists(queries.toArrow(), k, n_lists)
    ranking_spec = ("query_id", desc("score"), "vec_id")
    local_top_k = corpus.mapInArrow(
        score_lists.heads, "query_id bigint, vec_id bigint, score bigint"
    )
    cutoffs = _first(local_top_k, k, *ranking_spec).where(col("rank") == k).toArrow()

    candidates = corpus.mapInArrow(
        lambda batches: score_lists.entries_above(cutoffs, batches),
        "query_id bigint, vec_id bigint, known bigint, missing bigint",
    )

    with_vectors = candidates.join(corpus, "vec_id").join(
        broadcast(queries.toDF("query_id", "query")), "query_id"
    )
    score = col("known")
    for list_index, dims in enumerate(score_lists.slices):
        subvectors = (
            F.slice(column, dims.start + 1, dims.stop - dims.start)
            for column in ("query", "vector")
        )
        products = zip_with(*subvectors, lambda a, b: coalesce(a * b, lit(0)))
        partial_score = aggregate(
            products, lit(0).cast("bigint"), lambda acc, product: acc + product
        )
        score += when(
            bit_get("missing", lit(list_index)) == 1, partial_score
        ).otherwise(0)
    scored = with_vectors.select("query_id", "vec_id", score.alias("score"))
    return _first(scored, k, *ranking_spec).select(
        "query_id", "rank", "vec_id", "score"
    )


class PartialScoreLists:
    """Computes partial scores for a block of queries against the rows of one partition."""

    def __init__(self, queries: pa.Table, k: int, n_lists: int):
        queries = queries.sort_by("vec_id")
        vectors = queries["vector"].combine_chunks()
        n_dims = int(vectors.value_lengths().to_numpy().max(initial=0))
        self._k = k
        self._ids = queries["vec_id"].to_numpy()
        self._queries = _to_matrix(vectors, n_dims)
        self.slices = [
            slice(n_dims * i // n_lists, n_dims * (i + 1) // n_lists)
            for i in range(n_lists)
        ]

    def heads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's ``k`` highest full scores among the top rows of its partial score lists."""
        scores = ids = np.zeros((len(self._ids), 0), np.int64)
        for row_ids, partial_scores, is_not_self in self._tiles(batches):
            depth = min(self._k + 1, len(row_ids))
            row_indices = np.sort(
                np.concatenate(
                    np.argpartition(partial_scores, -depth)[..., -depth:], axis=1
                )
            )
            is_valid = np.take_along_axis(is_not_self, row_indices, 1) & (
                np.diff(row_indices, prepend=-1) > 0
            )
            totals = np.where(
                is_valid,
                np.take_along_axis(partial_scores, row_indices[None], 2).sum(axis=0),
                NO_SCORE,
            )
            scores = np.hstack([scores, totals])
            ids = np.hstack([ids, row_ids[row_indices]])
            top_indices = np.lexsort((ids, -scores))[:, : self._k]
            scores = np.take_along_axis(scores, top_indices, 1)
            ids = np.take_along_axis(ids, top_indices, 1)
        matches = np.nonzero(scores > NO_SCORE)
        yield pa.record_batch(
            {
                "query_id": self._ids[matches[0]],
                "vec_id": ids[matches],
                "score": scores[matches],
            }
        )

    def entries_above(
        self, cutoffs: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield rows that may reach their query's cutoff, with the sum of partial scores that meet the threshold.

        ``missing`` is a bitmask of the lists left out of that sum. A query without a cutoff gets every row.
        """
        cutoff, cutoff_id = np.full((2, len(self._ids), 1), NO_SCORE)
        cutoff_indices = np.searchsorted(self._ids, cutoffs["query_id"].to_numpy())
        cutoff[cutoff_indices, 0], cutoff_id[cutoff_indices, 0] = (
            cutoffs["score"].to_numpy(),
            cutoffs["vec_id"].to_numpy(),
        )
        threshold = -(-cutoff // len(self.slices))
        for row_ids, partial_scores, is_not_self in self._tiles(batches):
            upper_bound = np.maximum(partial_scores, threshold - 1).sum(axis=0)
            query_indices, row_indices = np.nonzero(
                is_not_self & (upper_bound >= cutoff + (row_ids > cutoff_id))
            )
            entries = partial_scores[:, query_indices, row_indices]
            is_missing = entries < threshold[query_indices, 0]
            partial_sum = np.where(is_missing, 0, entries).sum(axis=0)
            missing_mask = 2 ** np.arange(len(entries)) @ is_missing
            yield pa.record_batch(
                {
                    "query_id": self._ids[query_indices],
                    "vec_id": row_ids[row_indices],
                    "known": partial_sum,
                    "missing": missing_mask,
                }
            )

    def _tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tile's row ids, partial scores indexed by (list, query, row), and a mask excluding self-matches."""
        tile_size = max(MAX_SCORES_PER_BLOCK // max(*self._queries.shape, 1), 1)
        for batch in batches:
            for offset in range(0, len(batch), tile_size):
                tile = batch.slice(offset, tile_size)
                ids, vectors = tile["vec_id"].to_numpy(), _to_matrix(
                    tile["vector"], self._queries.shape[1]
                )
                score_bound = self._largest_score(vectors)
                if score_bound >= -NO_SCORE / 2 / len(self.slices):
                    raise OverflowError(
                        "these inner products do not fit 64 bits; use a smaller scale"
                    )
                # Matrix multiplication is much faster in float64, which represents integers in this range exactly.
                queries, vectors = (
                    m.astype(float) if score_bound < 2**52 else m
                    for m in (self._queries, vectors)
                )
                partial_scores = np.array(
                    [queries[:, dims] @ vectors[:, dims].T for dims in self.slices],
                    np.int64,
                )
                yield ids, partial_scores, self._ids[:, None] != ids

    def _largest_score(self, vectors: np.ndarray) -> float:
        return (
            np.abs(vectors, dtype=float)
            @ np.abs(self._queries, dtype=float).max(axis=0, initial=0)
        ).max()


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``n_dims``. No query is longer, so scores are unaffected."""
    vectors = pc.list_slice(vectors, 0, max(n_dims, 1))
    matrix = np.zeros((len(vectors), max(n_dims, 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :n_dims]


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vectors = typed_vectors.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _first(
    df: DataFrame, n: int, partition_by: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)
