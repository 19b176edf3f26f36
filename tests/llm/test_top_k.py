"""Tests for exact top-k search, checked against brute-force scoring of every pair."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, make_df
from tests.support import rows
from wireloom.llm.top_k import PartialScoreLists, quantize, top_inner_products


def make_vectors_df(spark, records):
    base_df = make_df(spark, records, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    return base_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "query", "query_id", "known"], lit("x"))
    )


def brute_force_top_k(candidates, queries, k):
    results = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def random_vectors(
    count: int, n_dims: int, max_abs_value: int
) -> list[tuple[int, list[int]]]:
    rng = random.Random(max_abs_value)
    return [
        (n - 20, [rng.randint(-max_abs_value, max_abs_value) for _ in range(n_dims)])
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("largest", "settings"),
    [(1, {"n_lists": 3}), (1000, {"block_bytes": 8000}), (10**8, {"n_lists": 9})],
)
@pytest.mark.usefixtures("no_broadcasts")
def test_matches_brute_force_with_ties_duplicates_and_negative_scores(
    spark, largest, settings
):
    records = random_vectors(300, 7, largest)
    records += [(n, records[0][1]) for n in range(300, 450)] + [
        (450, [0] * 7),
        (465, []),
        (480, [1, -1]),
    ]
    queries = [row for row in records if row[0] % 15 == 0]
    result_df = top_inner_products(
        make_vectors_df(spark, records),
        make_vectors_df(spark, queries),
        k=5,
        **settings
    )
    assert rows(result_df) == brute_force_top_k(records, queries, 5)


def test_threshold_prunes_most_candidates_and_retains_top_k():
    records = random_vectors(5000, 32, 1000)
    batch = pa.record_batch(dict(zip(["vec_id", "vector"], map(list, zip(*records)))))
    score_lists = PartialScoreLists(pa.table(batch[:1]), k=10, n_lists=2)
    cutoffs = pa.table(
        next(score_lists.heads(iter(pa.table(batch).to_batches(500))))[-1:]
    )
    candidate_ids = next(score_lists.entries_above(cutoffs, iter([batch])))[
        "vec_id"
    ].to_pylist()
    assert {row[2] for row in brute_force_top_k(records, records[:1], 10)} <= set(
        candidate_ids
    )
    assert len(candidate_ids) < 0.1 * len(records)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_records = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (1, [0.75]),
        (2, [-1.0, 0.0, 9.0]),
    ]
    invalid_records = [
        (None, [1.0]),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
    ]
    input_df = make_df(
        spark,
        valid_records + invalid_records,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    quantized_df = input_df.withColumn("vector", quantize("embedding"))
    result_df = top_inner_products(
        quantized_df, quantized_df.where("vec_id not in (1, 2)")
    )
    assert rows(result_df) == [(0, 1, 1, 1023 * 512), (0, 2, 2, -1024 * 1024)]


def test_raises_on_int64_score_overflow(spark):
    overflow_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(overflow_df, overflow_df)


def test_empty_tables(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        rows(top_inner_products(vectors_df, empty_df))
        == rows(top_inner_products(empty_df, vectors_df))
        == []
    )
