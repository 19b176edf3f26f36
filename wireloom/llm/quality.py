"""Quality classification using gradient-boosted trees on document-level text statistics.

Training collects only the features of a bounded sample of labelled documents to the driver. Scoring is a single
pass over the corpus with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wireloom.llm.arrays import to_list_array, is_new, find_runs
from wireloom.llm.documents import labelled_sample
from wireloom.llm.text import (
    DIGIT,
    KINDS,
    LOWER,
    NEWLINE,
    PUNCTUATION,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    TextBlock,
    count_values_per_text,
)
from wireloom.llm.trees import BoostedTrees
from wireloom.llm.workers import map_texts

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.25,
        seed: int = 7,
    ) -> "QualityModel":
        """Train on at most ``max_training_rows`` documents. In ``labels``, a ``label`` of 1 means high quality.

        Null labels are ignored. If there are no labels, every text scores 0.5.
        """
        sample = labelled_sample(documents, labels, max_training_rows)
        with_features = sample.select(
            "doc_id",
            "label",
            map_texts("text", _extract_feature_lists, "array<float>").alias(
                "statistics"
            ),
        )
        examples = (
            with_features.orderBy(*with_features.columns)
            .limit(max_training_rows)
            .toArrow()
        )
        n_features = len(compute_text_statistics(TextBlock.of([])))
        features = (
            examples["statistics"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )
        return cls(
            BoostedTrees.fit(
                features,
                examples["label"].to_numpy(),
                n_trees,
                depth,
                learning_rate,
                seed,
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of high quality from the text alone. Null and empty texts have all-zero features."""
        return map_texts(
            text,
            lambda block: pa.array(self.trees.probability(_extract_features(block))),
            "double",
        )

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, including duplicates."""
        return documents.where(self.score() >= min_score)


def compute_text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute length, character ratio and repetition features for each text. No word list is required."""
    words = block.words
    lines = block.pieces(*find_runs(block.kinds != NEWLINE))
    n_chars, n_words, n_lines = (
        np.maximum(count, 1) for count in (block.lengths, words.counts, lines.counts)
    )
    kind_counts = block.tally(block.owners, block.kinds, len(KINDS)).T
    text_indices, word_counts = count_values_per_text(words.owners, words.hashes)
    word_probs = word_counts / n_words[text_indices]
    is_consecutive_repeat = ~is_new(words.hashes) & ~is_new(words.owners)
    return {
        "log_characters": np.log1p(block.lengths),
        "log_words": np.log1p(words.counts),
        "letter_share": (kind_counts[LOWER] + kind_counts[UPPER]) / n_chars,
        "capital_share": kind_counts[UPPER] / n_chars,
        "digit_share": kind_counts[DIGIT] / n_chars,
        "space_share": kind_counts[SPACE] / n_chars,
        "symbol_share": kind_counts[SYMBOL] / n_chars,
        "stops_per_word": np.log1p(kind_counts[STOP] / n_words),
        "marks_per_word": np.log1p(kind_counts[PUNCTUATION] / n_words),
        "word_length": np.log1p(block.total(words.owners, words.lengths) / n_words),
        "short_word_share": block.total(words.owners, words.lengths <= 3) / n_words,
        "repeated_word_share": block.total(text_indices, word_counts - 1) / n_words,
        "echoed_word_share": block.total(words.owners, is_consecutive_repeat) / n_words,
        "word_entropy": block.total(text_indices, -word_probs * np.log(word_probs)),
        "words_per_line": np.log1p(words.counts / n_lines),
        "finished_line_share": block.total(
            lines.owners, block.kinds[lines.ends - 1] == STOP
        )
        / n_lines,
        "distinct_line_share": block.total(
            count_values_per_text(lines.owners, lines.hashes)[0]
        )
        / n_lines,
    }


def _extract_features(block: TextBlock) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(block).values())).astype(
        np.float32
    )


def _extract_feature_lists(block: TextBlock) -> pa.Array:
    features = _extract_features(block)
    return to_list_array(features.ravel(), np.full(len(features), features.shape[1]))
