"""Test the masked language model's probabilities, gradients and training."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_records, generate_text
from tests.support import sort_rows, rows
from wireloom.llm.pseudo_likelihood import MaskedModel
from wireloom.llm.text import TextBlock
from wireloom.llm.vocabulary import CHAR_TABLE_SIZE, Vocabulary
from wireloom.llm.window_network import WindowNetwork

WORDS = [f"w{n}" for n in range(100)]


@pytest.fixture(scope="module")
def network():
    counts = 1000 // np.arange(1, 101)
    vocabulary = Vocabulary(
        TextBlock.of([" ".join(WORDS)]).tokens.hashes,
        counts,
        6000,
        np.ones(CHAR_TABLE_SIZE),
    )
    return WindowNetwork(vocabulary, radius=2, width=4, hidden=6)


@pytest.fixture(scope="module")
def weights(network):
    rng = np.random.default_rng(1)
    return rng.normal(0, 0.5, len(network.initial_weights(rng))).astype(np.float32)


def generate_phrases(seed: int) -> list[str]:
    """Generate a sequence of fixed trigrams, so that each word is predictable from its neighbours."""
    return [
        f"{prefix}{n}"
        for n in random.Random(seed).choices(range(10), k=30)
        for prefix in "abc"
    ]


def test_token_probabilities_sum_to_one(network, weights):
    sequence = np.array([[5, 60, token, 0, 7] for token in range(101)]).ravel()
    assert np.exp(
        network.log_probabilities(weights, sequence, np.arange(2, 505, 5))
    ).sum() == pytest.approx(1, 1e-5)


def test_gradient_matches_finite_differences(network, weights):
    rng = np.random.default_rng(2)
    sequence = rng.integers(0, 101, 40)
    positions = np.arange(2, 38)
    gradient = np.empty_like(weights)
    network.log_probabilities(weights, sequence, positions, gradient)
    for step in rng.normal(0, 0.003, (10, len(weights))).astype(np.float32):
        log_prob_plus, log_prob_minus = (
            network.log_probabilities(weights + delta, sequence, positions).sum()
            for delta in (step, -step)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ step, abs=2e-4
        )


def test_context_is_bidirectional_and_stays_within_document(network, weights):
    before, after = (
        network.token_scores(
            weights,
            TextBlock.of([f"w1 w2 w3 {token} w5 w6 w7 w8 w9 w1 {token}", "w2 w3"]),
        )
        for token in ("w4", "w44")
    )
    assert np.flatnonzero(~np.isclose(before, after)).tolist() == [
        1,
        2,
        3,
        4,
        5,
        8,
        9,
        10,
    ]


def test_vocabulary_counts_all_tokens(spark):
    texts = [generate_text(n) for n in range(50)]
    counts = Counter(
        token for text in texts for token in re.findall(r"\w+|\.", text.lower())
    )
    vocabulary = Vocabulary.of(make_documents_df(spark, enumerate([*texts, None])), 10)
    assert vocabulary.counts.tolist() == [count for _, count in counts.most_common(10)]
    assert vocabulary.n_tokens == counts.total()
    assert vocabulary.character_counts[ord("b")] == "".join(texts).lower().count("b")


def test_fluent_text_outscores_shuffled_and_gibberish_regardless_of_partitioning(spark):
    corpus_df = make_documents_df(
        spark, [(n, " ".join(generate_phrases(n))) for n in range(400)]
    )
    model, repartitioned_model = (
        MaskedModel.fit(corpus_df.repartition(n_partitions), shard_tokens=6000)
        for n_partitions in (1, 5)
    )
    assert model.weights == pytest.approx(repartitioned_model.weights, abs=1e-4)
    fluent = generate_phrases(1000)
    held_out = [
        fluent,
        random.Random(1).sample(fluent, len(fluent)),
        [word[::-1] for word in fluent],
    ]
    scores = [
        row[-1]
        for row in rows(
            model.score(make_documents_df(spark, enumerate(map(" ".join, held_out))))
        )
    ]
    assert -1 < scores[0] and scores[1] < -3 and scores[2] < scores[1]


@pytest.mark.usefixtures("either_lookup", "small_keys_are_busy")
def test_untrained_model_matches_unigram_log_likelihood(spark):
    texts = [generate_text(n, 400) for n in range(60)] + [generate_text(0, 400)]
    tokens_by_doc = [re.findall(r"\w+|\.", text.lower()) for text in texts]
    counts = Counter(token for tokens in tokens_by_doc for token in tokens)
    assert len(counts) > 4096
    corpus_df = make_documents_df(
        spark, [(n % 60, text) for n, text in enumerate(texts)]
    ).repartition(3)
    log_probs_by_doc = [
        np.log([counts[token] for token in tokens]) - np.log(counts.total())
        for tokens in tokens_by_doc
    ]
    expected = [
        total
        for _, total in sorted(
            (n % 60, log_probs.sum()) for n, log_probs in enumerate(log_probs_by_doc)
        )
    ]
    assert [
        row[2] for row in rows(MaskedModel.fit(corpus_df, epochs=0).score(corpus_df))
    ] == pytest.approx(expected, 1e-5)


def test_token_counts_are_materialized_once_and_not_broadcast(spark, stored):
    corpus_df = make_documents_df(spark, [(n, generate_text(n)) for n in range(20)])
    assert (
        MaskedModel.fit(corpus_df, vocabulary_size=5, epochs=0).score(corpus_df).count()
        == 20
    )
    assert sum("n" in table.columns for table in stored) == 1
    assert not any("Broadcast" in table.plan for table in stored)


def test_tail_tokens_are_predicted_from_tail_neighbours(spark):
    corpus_df = make_documents_df(
        spark, [(n, " ".join(generate_phrases(n) + ["often"] * 5)) for n in range(400)]
    )
    fluent = generate_phrases(1000)
    held_out_df = make_documents_df(
        spark,
        enumerate(
            map(" ".join, [fluent, random.Random(1).sample(fluent, len(fluent))])
        ),
    )
    fluent_score, shuffled_score = (
        row[-1]
        for row in rows(
            MaskedModel.fit(corpus_df, vocabulary_size=1).score(held_out_df)
        )
    )
    assert fluent_score > shuffled_score + 2


def test_fits_and_scores_edge_case_rows(spark):
    edge_case_df = make_documents_df(spark, make_edge_case_records())
    scored_rows = rows(MaskedModel.fit(edge_case_df).score(edge_case_df))
    assert [row[:1] for row in scored_rows] == sort_rows(
        row[:1] for row in make_edge_case_records()
    )
    assert {row[1:] for row in scored_rows if row[0] in (9000, 9001, 9002)} == {
        (0, 0.0, None)
    }
    assert all(
        -np.inf < log_likelihood < 0
        for _, n_tokens, log_likelihood, _ in scored_rows
        if n_tokens
    )
    assert (9008, 55_000) in [row[:2] for row in scored_rows]


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = MaskedModel.fit(make_documents_df(spark, []))
    assert rows(model.score(make_documents_df(spark, []))) == []
    assert (
        -np.inf
        < model.score(make_documents_df(spark, [(1, "some text")])).first()[
            "log_likelihood"
        ]
        < 0
    )
