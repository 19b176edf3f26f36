"""Tests for deobfuscation and the toxicity classifier. The insults and their obfuscated forms are synthetic."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_records,
    generate_text,
)
from tests.support import sort_rows, rows
from wireloom.llm import dataset
from wireloom.llm.deobfuscation import (
    BREAK,
    LEFT_OUT,
    N_STATES,
    N_SYMBOLS,
    Deobfuscator,
)
from wireloom.llm.text import TextBlock
from wireloom.llm.toxicity import ToxicityModel

INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "id!ot": "idiot",
    "$tup1d": "stupid",
    "l0s3r": "loser",
    "1oser": "loser",
    "f00l": "fool",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l - o - s - e - r": "loser",
    "stuuuuupiddd": "stupid",
    "idiiot": "idiot",
    "foooooool": "fool",
    "$ t u u p 1 d": "stupid",
}


def make_text(n: int) -> str:
    return f"{generate_text(n, 30)} {'' if n % 5 else INSULTS[n % 4]} {generate_text(n + 10_000, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(600)),
        (9000, 1),
        (9001, None),
        (None, 1),
        (9005, 0),
        (9008, 0),
    ]
    corpus_df = make_documents_df(
        spark, [*((n, make_text(n)) for n in range(600)), *make_edge_case_records()]
    )
    return ToxicityModel.fit(corpus_df, make_labels_df(spark, labels))


def test_restores_obfuscated_words(model):
    restored = model.deobfuscator.restore(
        TextBlock.of([f"Wendor {word}, lin" for word in OBFUSCATED_WORDS])
    )
    assert restored.texts() == [
        f"Wendor {word}, lin" for word in OBFUSCATED_WORDS.values()
    ]


def test_unobfuscated_text_is_unchanged(spark, model):
    texts = [
        generate_text(5000, 500),
        "Fool! 100 + 2024, 3.14 (lin)",
        "日本語 🙂",
        "l\no\ns\ne\nr",
        "",
    ]
    restored_df = make_documents_df(spark, enumerate([*texts, None])).select(
        "doc_id", model.deobfuscator.restored()
    )
    assert rows(restored_df) == list(enumerate([*texts, ""]))


def test_restores_spaced_words_without_splitting_on_common_subwords(
    spark, larger_sample_dir
):
    deobfuscator = Deobfuscator.fit(dataset.read_documents(spark, larger_sample_dir))
    words = ["loser", "pathetic", "disgusting"]
    assert (
        deobfuscator.restore(TextBlock.of(list(map(" ".join, words)))).texts() == words
    )


def test_best_arcs_finds_minimum_cost_path(model):
    rng = np.random.default_rng(4)
    bounds = np.cumsum([0, 2, 6, 1, 4, 5, 3])
    symbols = rng.integers(0, 6, (bounds[-1], 4))
    costs = np.where(
        rng.random(symbols.shape) < 0.3, np.inf, rng.random(symbols.shape) * 8
    ).astype(np.float32)
    costs[:, 0] = 0
    symbols[bounds[1:] - 1, 0], costs[bounds[1:] - 1, 1:] = BREAK, np.inf

    def compute_path_cost(start, arcs):
        total, state = 0.0, 0
        for position, arc in enumerate(arcs, start):
            total += costs[position, arc]
            if arc != LEFT_OUT:
                ngram = state * N_SYMBOLS + symbols[position, arc]
                total += model.deobfuscator.costs[ngram]
                state = 0 if symbols[position, arc] == BREAK else ngram % N_STATES
        return total

    best_arcs = model.deobfuscator.best_arcs(symbols, costs, bounds)
    for start, end in zip(bounds, bounds[1:]):
        min_cost = min(
            compute_path_cost(start, arcs)
            for arcs in itertools.product(range(4), repeat=end - start)
        )
        assert compute_path_cost(start, best_arcs[start:end]) == pytest.approx(
            min_cost, rel=1e-5
        )


def test_classifies_unseen_and_obfuscated_texts(model):
    probabilities = model.probability(
        TextBlock.of([make_text(n) for n in range(1000, 1200)])
    )
    assert (probabilities >= 0.5).tolist() == [n % 5 == 0 for n in range(1000, 1200)]
    obfuscated_texts = [
        f"{generate_text(n)} {random.Random(n).choice([word, word.upper()])} lin"
        for n, word in enumerate(OBFUSCATED_WORDS)
    ]
    assert model.probability(TextBlock.of(obfuscated_texts)).min() >= 0.5


def test_long_texts_cause_no_false_negatives_or_false_positives(model):
    clean_score, toxic_score = model.probability(
        TextBlock.of(
            [generate_text(7000, 30_000) + suffix for suffix in ("", " l0ser")]
        )
    )
    assert clean_score < 0.5 <= toxic_score


def test_scores_edge_case_rows(spark, model):
    scores = rows(
        make_documents_df(spark, make_edge_case_records()).select(
            "doc_id", model.score()
        )
    )
    assert [row[:1] for row in scores] == sort_rows(
        row[:1] for row in make_edge_case_records()
    )
    assert all(0 <= score < 0.5 for _, score in scores)
    assert (
        dict(scores)[9000]
        == dict(scores)[9001]
        == pytest.approx(1 - np.exp(-model.background))
    )


def test_empty_tables(spark):
    model = ToxicityModel.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert rows(make_documents_df(spark, []).select(model.score())) == []
    assert 0 <= model.probability(TextBlock.of(["1d10t"]))[0] <= 0.1
