"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    edit_distance,
    apply_random_edits,
    make_edge_case_records,
    generate_text,
)
from tests.support import sort_rows, rows
from wireloom.llm import near_duplicates
from wireloom.llm.near_duplicates import (
    _find_rare_shingle_pairs,
    drop_near_duplicates,
    near_duplicate_classes,
)
from wireloom.llm.order_sketches import SimilarityConfig, hashes_to_arrow
from wireloom.llm.text import TextBlock


def shingles_of(text: str) -> list[tuple]:
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def are_near_duplicates(left: list, right: list) -> bool:
    max_length = max(len(left), len(right))
    return (
        5 * (Counter(left) & Counter(right)).total() >= 4 * max_length
        and 5 * edit_distance(left, right) <= max_length
    )


def make_near_duplicate(text: str, n_edits: int, rng: random.Random) -> str:
    return " ".join(apply_random_edits(text.split(), n_edits, rng))


def sketch_match_rate(
    left: str, right: str, similarity: SimilarityConfig = SimilarityConfig(bands=400)
) -> float:
    return np.equal(*similarity.sketches(TextBlock.of([left, right]))).mean()


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(n, 200) for n in range(6)]
    assert (
        sketch_match_rate(" ".join(parts), " ".join(parts).upper().replace(".", "\n"))
        == 1
    )
    assert sketch_match_rate(" ".join(parts), " ".join(reversed(parts))) < 0.1
    assert sketch_match_rate(parts[0] * 2, parts[0] * 10) < 0.05


def test_candidate_recall_and_exact_verification_near_threshold():
    rng = random.Random(6)
    similarity = SimilarityConfig()
    candidate_hits = []
    for n in range(300):
        text = generate_text(n, 40 + n % 60)
        pair = [text, make_near_duplicate(text, rng.randint(1, 5), rng)]
        expected = are_near_duplicates(*map(shingles_of, pair))
        assert similarity.holds(*similarity.shingles(TextBlock.of(pair))) == expected
        candidate_hits += [sketch_match_rate(*pair, similarity) > 0] * expected
    assert len(candidate_hits) > 100 and np.mean(candidate_hits) >= 0.99


@pytest.mark.parametrize(("moved", "is_alike"), [(90, True), (110, False)])
def test_alignment_band_widens_for_moved_passage(moved, is_alike):
    words = generate_text(1, 1000).split()
    similarity = SimilarityConfig()
    block = TextBlock.of([" ".join(words), " ".join(words[moved:] + words[:moved])])
    assert similarity.holds(*similarity.shingles(block)) == is_alike


@pytest.mark.usefixtures("no_broadcasts", "small_keys_are_busy")
def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(7)
    texts = [
        make_near_duplicate(generate_text(0, 70), rng.randrange(7), rng)
        for _ in range(90)
    ]
    texts += [
        f"{generate_text(1, 60)} {generate_text(100 + n, 10 + n)}" for n in range(30)
    ]
    texts += [generate_text(2, 70)] * 40 + [generate_text(200 + n) for n in range(30)]
    for _ in range(25):
        texts.append(make_near_duplicate(texts[-1], 2, rng))
    shingles, cluster_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and are_near_duplicates(
            shingles[a], shingles[b]
        ):
            ids_to_merge = cluster_ids[a], cluster_ids[b]
            cluster_ids = [
                min(ids_to_merge) if cluster_id in ids_to_merge else cluster_id
                for cluster_id in cluster_ids
            ]
    clusters_df = near_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert rows(clusters_df) == [
        (n, cluster_id, cluster_ids.count(cluster_id))
        for n, cluster_id in enumerate(cluster_ids)
    ]


def test_candidate_pairs_exclude_boilerplate_and_same_cluster_matches(spark):
    """These texts share most of their shingles, so a naive self-join would produce half a million pairs."""
    similarity = SimilarityConfig()
    texts = [
        f"{generate_text(0, 60)} {generate_text(n, 30)}" for n in (*range(1, 500), 499)
    ] + [generate_text(0, 60)] * 500
    shingles = hashes_to_arrow(similarity.shingles(TextBlock.of(texts)))
    input_table = pa.table(
        {
            "id": np.arange(1000),
            "camp": np.minimum(np.arange(1000), 500),
            "shingles": shingles,
        }
    )
    assert rows(
        _find_rare_shingle_pairs(spark.createDataFrame(input_table), similarity)
    ) == [(498, 499)]


def test_merges_linked_clusters_without_comparing_all_pairs(spark, monkeypatch):
    """Most pairs across the two versions fall just below the similarity threshold, but a few match."""
    original_words = generate_text(3, 200).split()
    revised_words = [
        f"revised{n}" if n % 35 == 10 else word for n, word in enumerate(original_words)
    ]
    texts = [
        " ".join([*words[:n], f"slip{version}x{n}", *words[n + 1 :]])
        for version, words in enumerate([original_words, revised_words])
        for n in range(5, 195)
        if abs(n % 35 - 10) > (4, 3)[version]
    ]
    pair_counts = []
    original_aligned = near_duplicates._aligned

    def count_and_align(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", count_and_align)
    clusters_df = near_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert rows(clusters_df) == [(n, 0, len(texts)) for n in range(len(texts))]
    assert sum(pair_counts) < 5 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    long_duplicate = make_near_duplicate(
        generate_text(9008, 50_000), 200, random.Random(8)
    )
    duplicates = [
        (9500, long_duplicate),
        (9501, "Short one"),
        (9502, "short, one!"),
        (9503, generate_text(9007)),
    ]
    corpus_df = make_documents_df(
        spark,
        [
            *make_edge_case_records(),
            *duplicates,
            (9504, "?!"),
            (None, generate_text(1)),
        ],
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    expected_ids = [
        None,
        9000,
        9002,
        9003,
        9004,
        9005,
        9005,
        9008,
        9009,
        9501,
        9503,
        9504,
    ]
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_classes(make_documents_df(spark, []))) == []
