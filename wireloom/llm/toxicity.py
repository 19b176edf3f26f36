"""A toxicity classifier that deobfuscates words before it scores a text.

The score is a noisy-OR over features, which are words and their stems: each feature in a text has an
independent probability of making the text toxic. A feature has a weight for presence, which benign
text cannot dilute, and a weight for density, which suits words that also have a benign use. Features
and weights are learned from document-level labels; there is no predefined word list.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    inline,
    octet_length,
    struct,
    when,
)

from wireloom.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    mix64,
)
from wireloom.llm.deobfuscation import BLOCK_BYTES, Deobfuscator
from wireloom.llm.documents import labelled_sample
from wireloom.llm.text import TextBlock
from wireloom.llm.workers import map_texts
from wireloom.runtime.scratch import ScratchTable, short_lived_scratch

STEM_LENGTHS = range(3, 9)
# Density is measured in occurrences per this many words.
DENSITY_WORDS = 50
# A feature must exceed this log-likelihood ratio (in nats) of occurring in toxic texts at this rate vs. the base rate.
LEAST_EVIDENCE, CUE_PURITY = 8.0, 0.9
# Pseudocount of clean texts added to each feature, which keeps its weights finite.
CLEAN_PRIOR = 0.3
EM_STEPS = 100
MIN_SCORE = 0.5

TEXT_FEATURES_SCHEMA = "array<struct<cue: bigint, n_words: bigint, density: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model in which a text is clean with probability ``exp(-hazard)``.

    The hazard is ``background`` plus the presence and density terms, with coefficients ``weights``, of
    each feature in ``cues`` that the text contains.
    """

    deobfuscator: Deobfuscator
    cues: HashIndex
    weights: np.ndarray
    background: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 12_000,
        max_features: int = 5_000,
    ) -> "ToxicityModel":
        """Fit the deobfuscator on all documents and the classifier on at most ``max_training_rows`` labelled ones.

        Up to ``max_features`` features are selected. ``labels`` has a ``label`` of 1 if toxic. Null labels are
        ignored, and texts are deduplicated. Without any toxic example, every text scores 0.1 or less.
        """
        spark = documents.sparkSession
        deobfuscator = Deobfuscator.fit(documents)
        sample = labelled_sample(documents, labels, max_training_rows)
        text_bytes = octet_length("text")
        with short_lived_scratch(spark):
            examples = ScratchTable(spark)
            n_examples, toxic_fraction = examples.save(
                sample.select(
                    "label", deobfuscator.restored().alias("text")
                ).distinct(),
                struct(
                    count("*"),
                    (F.sum(text_bytes * col("label")) + 1) / (F.sum(text_bytes) + 2),
                ),
            )
            top_features = (
                _select_toxic_features(examples.rows, toxic_fraction or 0.5)
                .limit(max_features)
                .toArrow()
            )
            feature_index = HashIndex(top_features["cue"].to_numpy().view(np.uint64))
            features_col = map_texts(
                "text",
                lambda block: _extract_text_features(block, feature_index),
                TEXT_FEATURES_SCHEMA,
            ).alias("cues")
            toxic_df = (
                examples.rows.where(col("label") == 1)
                .select(features_col)
                .orderBy("cues")
                .limit(max_training_rows)
            )
            toxic_features = toxic_df.toArrow()["cues"].combine_chunks()
        feature_totals = np.array(
            [top_features["n_texts"], top_features["density"]], float
        )
        return cls(
            deobfuscator,
            feature_index,
            *_fit_noisy_or(toxic_features, feature_totals, n_examples),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic.

        The score depends on the text alone. A null or empty text gets the background probability.
        """
        return map_texts(
            text, lambda block: pa.array(self.probability(block)), "double", BLOCK_BYTES
        )

    def probability(self, block: TextBlock) -> np.ndarray:
        return _predict_probabilities(
            _extract_text_features(self.deobfuscator.restore(block), self.cues),
            self.weights,
            self.background,
        )


def _select_toxic_features(examples: DataFrame, toxic_fraction: float) -> DataFrame:
    """Select features concentrated in toxic texts, strongest first, with presence and density summed over all texts."""
    features_df = examples.select(
        "label", inline(map_texts("text", _extract_text_features, TEXT_FEATURES_SCHEMA))
    )
    is_toxic = col("label") == 1
    purity = max(CUE_PURITY, (1 + toxic_fraction) / 2)
    n_toxic, n_clean = (
        F.sum(when(condition, col("n_words")).otherwise(0))
        for condition in (is_toxic, ~is_toxic)
    )
    log_likelihood_ratio = n_toxic * math.log(
        purity / toxic_fraction
    ) + n_clean * math.log((1 - purity) / (1 - toxic_fraction))
    feature_stats = features_df.groupBy("cue").agg(
        when(count_if(is_toxic) > 1, log_likelihood_ratio).alias("evidence"),
        count("*").alias("n_texts"),
        F.sum("density").cast("float").alias("density"),
    )
    return feature_stats.where(col("evidence") > LEAST_EVIDENCE).orderBy(
        desc("evidence"), "cue"
    )


def _fit_noisy_or(
    toxic_features: pa.ListArray, feature_totals: np.ndarray, n_examples: int
) -> tuple[np.ndarray, float]:
    """Fit the weights by expectation-maximisation, splitting responsibility for each toxic text among its features.

    A feature that only co-occurs with stronger ones gets no responsibility, so its weights shrink to zero.
    """
    text_ids, feature_ids, density = _unpack_features(toxic_features)
    weights, background = np.full(feature_totals.shape, 0.05), 0.02
    for _ in range(EM_STEPS):
        inverse_probs = 1 / _predict_probabilities(toxic_features, weights, background)
        inverse_prob_sums = [
            np.bincount(feature_ids, inverse_probs[text_ids] * value, weights.shape[1])
            for value in (1, density)
        ]
        weights = weights * inverse_prob_sums / (feature_totals + CLEAN_PRIOR)
        background = (background * inverse_probs.sum() + 0.1) / (n_examples + 1)
    return weights, float(background)


def _predict_probabilities(
    features: pa.ListArray, weights: np.ndarray, background: float
) -> np.ndarray:
    text_ids, feature_ids, density = _unpack_features(features)
    return -np.expm1(
        -background
        - np.bincount(
            text_ids,
            weights[0, feature_ids] + weights[1, feature_ids] * density,
            len(features),
        )
    )


def _unpack_features(
    features: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = features.flatten()
    return (
        features.value_parent_indices().to_numpy(),
        entries.field("cue").to_numpy(),
        entries.field("density").to_numpy(),
    )


def _extract_text_features(
    block: TextBlock, wanted: HashIndex | None = None
) -> pa.ListArray:
    """Extract each text's features, with the distinct word count and density of each.

    Features are identified by hash. If ``wanted`` is given, only its features are kept, identified by their index in it.
    """
    words = block.words
    word_ids, feature_word_ids, feature_ids = _extract_word_features(block)
    if wanted is not None:
        indices = wanted.find(feature_ids).astype(np.int64)
        feature_word_ids = feature_word_ids[indices >= 0]
        feature_ids = indices[indices >= 0]
    unique_features, feature_ids = np.unique(
        feature_ids.view(np.int64), return_inverse=True
    )
    n_features = np.bincount(feature_word_ids, minlength=len(word_ids))
    text_word_keys, term_counts = np.unique(
        (words.owners << 32 | word_ids)[n_features[word_ids] > 0], return_counts=True
    )
    text_ids = text_word_keys >> 32
    term_ids = text_word_keys & 0xFFFFFFFF
    pair_keys = (
        np.repeat(text_ids, n_features[term_ids]) << 32
        | feature_ids[
            expand_ranges(
                lengths_to_offsets(n_features)[term_ids], n_features[term_ids]
            )
        ]
    )
    pair_keys, pair_ids, n_words = np.unique(
        pair_keys, return_inverse=True, return_counts=True
    )
    density = (
        np.bincount(pair_ids, np.repeat(term_counts, n_features[term_ids]))
        * DENSITY_WORDS
        / words.counts[pair_keys >> 32]
    )
    entries = pa.record_batch(
        {
            "cue": unique_features[pair_keys & 0xFFFFFFFF],
            "n_words": n_words,
            "density": density,
        }
    )
    return to_list_array(entries.to_struct_array(), block.total(pair_keys >> 32))


def _extract_word_features(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct-word ID of each word, and the word ID and hash of each feature of the distinct words."""
    words = block.words
    hashes, word_ids = np.unique(words.hashes, return_inverse=True)
    starts, lengths = np.zeros((2, len(hashes)), np.int64)
    starts[word_ids], lengths[word_ids] = words.begins, words.lengths
    n_stems = np.clip(lengths - STEM_LENGTHS.start + 1, 0, len(STEM_LENGTHS))
    feature_word_ids = np.repeat(np.arange(len(hashes)), n_stems + 1)
    stem_lengths = expand_ranges(
        np.full(len(hashes), STEM_LENGTHS.start - 1), n_stems + 1
    )
    stem_hashes = block.hashes(
        starts[feature_word_ids], starts[feature_word_ids] + stem_lengths
    )
    # The whole word uses the slot before its shortest stem, rehashed to avoid colliding with a stem.
    return (
        word_ids,
        feature_word_ids,
        np.where(
            stem_lengths < STEM_LENGTHS.start,
            mix64(hashes)[feature_word_ids],
            stem_hashes,
        ),
    )
