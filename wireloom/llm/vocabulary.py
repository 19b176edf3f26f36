"""Exact counts of the tokens and characters of a whole corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wireloom.llm.text import SYMBOL, TextBlock
from wireloom.llm.workers import summarize_texts
from wireloom.runtime.scratch import materialize, short_lived_scratch

# Characters outside Unicode's Basic Multilingual Plane share one count.
CHAR_TABLE_SIZE = 2**16
BLOCKS_PER_PARTIAL_COUNT = 48


@dataclass(frozen=True)
class Vocabulary:
    """The hashes and counts of the most frequent tokens, by descending count, with corpus-wide totals."""

    hashes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    character_counts: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame, vocab_size: int) -> "Vocabulary":
        """Count every token of every row, ignoring case, and keep the ``vocab_size`` most frequent."""
        with short_lived_scratch(documents.sparkSession):
            return cls.from_counts(count_tokens_and_characters(documents), vocab_size)

    @classmethod
    def from_counts(cls, counts: DataFrame, vocab_size: int) -> "Vocabulary":
        """Build a vocabulary of the top ``vocab_size`` tokens from the output of ``count_tokens_and_characters``."""
        n_tokens = counts.where("is_token").agg(F.sum("n")).first()[0]
        tokens = (
            counts.where("is_token")
            .orderBy(desc("n"), "key")
            .limit(vocab_size)
            .toArrow()
        )
        characters = counts.where("not is_token").toArrow()
        character_counts = np.bincount(
            characters["key"].to_numpy(), characters["n"].to_numpy(), CHAR_TABLE_SIZE
        )
        return cls(
            tokens["key"].to_numpy().view(np.uint64),
            tokens["n"].to_numpy(),
            n_tokens or 0,
            character_counts,
        )


def count_tokens_and_characters(documents: DataFrame) -> DataFrame:
    """Materialize the count ``n`` of every ``key``: a token hash if ``is_token``, otherwise a character."""
    partial_counts_df = summarize_texts(
        documents, _partial_counts, "is_token boolean, key bigint, n bigint"
    )
    return materialize(
        partial_counts_df.groupBy("is_token", "key").agg(F.sum("n").alias("n"))
    )


def _partial_counts(blocks: Iterator[TextBlock]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(
        is_token: bool, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "is_token": np.full(len(keys), is_token),
                "key": keys.view(np.int64),
                "n": counts,
            }
        )

    def iter_token_hashes() -> Iterator[np.ndarray]:
        for block in blocks:
            block_counts = np.bincount(
                np.minimum(block.lowered[block.kinds >= SYMBOL], CHAR_TABLE_SIZE - 1)
            )
            character_counts[: len(block_counts)] += block_counts
            yield block.tokens.hashes

    character_counts = np.zeros(CHAR_TABLE_SIZE, np.int64)
    for hashes in batched(iter_token_hashes(), BLOCKS_PER_PARTIAL_COUNT):
        yield to_record_batch(
            True, *np.unique(np.concatenate(hashes), return_counts=True)
        )
    yield to_record_batch(
        False, np.flatnonzero(character_counts), character_counts[character_counts > 0]
    )
