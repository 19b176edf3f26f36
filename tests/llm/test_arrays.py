"""Test the NumPy helpers, tree models and edit distances against pure Python reference implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import edit_distance, apply_random_edits
from wireloom.llm import alignment
from wireloom.llm.arrays import HashIndex, SubstringHashes
from wireloom.llm.text import TextBlock, decode_code_points
from wireloom.llm.trees import BoostedTrees, RandomForest

SYMBOLS = st.lists(st.integers(0, 2), max_size=25)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(SYMBOLS, st.integers(1, 6))
def test_hashes_match_iff_substrings_are_equal(symbols, length):
    hashes = SubstringHashes(np.array(symbols, np.uint8)).sliding(length).tolist()
    substrings = [
        tuple(symbols[i : i + length]) for i in range(len(symbols) - length + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(substrings))
        == len(set(zip(hashes, substrings, strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_first_occurrence(keys, extra_keys):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + extra_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + extra_keys
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("aÉ7 \n.$🙂", max_size=12), max_size=5))
def test_text_block_preserves_text_and_token_boundaries(texts):
    block = TextBlock.of(texts)
    assert block.texts() == [text or "" for text in texts]
    token_spans = zip(block.tokens.owners, block.tokens.begins, block.tokens.ends)
    expected = [
        (i, token)
        for i, text in enumerate(texts)
        for token in re.findall(r"\w+|[^\w\s]+", text or "")
    ]
    assert [
        (text_index, decode_code_points(block.codes[begin:end]))
        for text_index, begin, end in token_spans
    ] == expected


@HYPOTHESIS_SETTINGS
@given(SYMBOLS.filter(bool), SYMBOLS)
def test_closest_substring_matches_reference_edit_distance(pattern, text):
    distance, begin, end = alignment.find_closest_substring(pattern, text)
    assert (
        distance
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[begin:end])
    )


@pytest.mark.parametrize("strip", [1, 7, 512])
def test_banded_distance_is_exact_within_band_and_never_underestimates(
    monkeypatch, strip
):
    monkeypatch.setattr(alignment, "STRIP", strip)
    rng = random.Random(strip)
    for _ in range(300):
        source = rng.choices("abc", k=rng.randrange(50))
        target = apply_random_edits(source, rng.randint(0, len(source) // 3), rng)[
            rng.randrange(4) :
        ]
        band = rng.randrange(12)
        exact = edit_distance(source, target)
        for actual in (
            alignment.banded_edit_distance(source, target, band),
            alignment.banded_edit_distance(target, source, band),
        ):
            assert actual == exact if exact <= band else actual >= exact


@pytest.mark.parametrize(
    "fit",
    [
        lambda x, y: BoostedTrees.fit(x, y, 60, 4, 0.3, 1),
        lambda x, y: RandomForest.fit(x, y, 30, 10, 1),
    ],
    ids=["boosting", "forest"],
)
def test_tree_ensembles_learn_xor(fit):
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)).astype(int)
    model = fit(features[:2000], labels[:2000])
    assert ((model.probability(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.95

    def traverse_tree(node, row):
        while model.trees.left[node] != node:
            node = model.trees.left[node] + (
                row[model.trees.feature[node]] > model.trees.threshold[node]
            )
        return model.trees.value[node]

    expected = [
        [traverse_tree(root, row) for root in model.trees.roots]
        for row in features[:20]
    ]
    assert model.trees.leaf_values(features[:20]).tolist() == expected
