"""Shingling, Order MinHash sketches (Marçais et al., 2019) and alignment-based near-duplicate checks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wireloom.llm.alignment import max_allowed_edits, banded_edit_distance
from wireloom.llm.arrays import (
    SubstringHashes,
    to_list_array,
    lengths_to_offsets,
    is_new,
    odd_multipliers,
    expand_ranges,
    mix64,
)
from wireloom.llm.text import TextBlock

HASHES_PER_BATCH = 2**20
MIN_BAND_WIDTH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    A text is represented as a sequence of shingles of ``words`` words, ignoring case, punctuation and whitespace.
    A shorter text forms a single shingle. Two texts are near duplicates if their shingle edit distance is at most
    ``1 - similarity`` times the length of the longer sequence.

    Each of the ``bands`` LSH keys combines the ``sampled`` smallest shingles under one hash function, in
    text order. With the defaults, a pair exactly at the threshold shares a key with a probability of about 99.9%.
    """

    words: int = 5
    similarity: float = 0.8
    bands: int = 20
    sampled: int = 3
    seed: int = 7

    def shingles(self, block: TextBlock) -> list[np.ndarray]:
        """Return each text's shingle hashes, in order."""
        words = block.words
        lengths = np.minimum(words.counts, self.words)
        counts = np.where(lengths, words.counts - lengths + 1, 0)
        starts = expand_ranges(words.bounds[:-1], counts)
        hashes = SubstringHashes(words.hashes)(
            starts, starts + np.repeat(lengths, counts)
        )
        return np.split(hashes, lengths_to_offsets(counts)[1:-1])

    def sketches(self, block: TextBlock) -> list[np.ndarray]:
        """Return one LSH key per band for each text. A text with no words has an empty sketch."""
        rng = np.random.default_rng(self.seed)
        multipliers = odd_multipliers(rng, self.bands, 1)
        weights = odd_multipliers(rng, self.bands, self.sampled)

        def compute_sketch(hashes: np.ndarray) -> np.ndarray:
            n_sampled = min(self.sampled, len(hashes))
            bands_per_batch = max(HASHES_PER_BATCH // len(hashes), 1)
            min_indices = [
                np.sort(
                    np.argpartition(
                        multipliers[start : start + bands_per_batch] * hashes,
                        n_sampled - 1,
                    )[:, :n_sampled]
                )
                for start in range(0, self.bands, bands_per_batch)
            ]
            return (hashes[np.concatenate(min_indices)] * weights[:, :n_sampled]).sum(
                axis=1
            )

        return [
            compute_sketch(labelled(shingles)) if shingles.size else shingles
            for shingles in self.shingles(block)
        ]

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two shingle sequences are near duplicates, using edit distance with band doubling."""
        max_length = max(len(left), len(right))
        max_edits = max_allowed_edits(max_length, self.similarity)
        n_unmatched = max_length - len(
            np.intersect1d(labelled(left), labelled(right), assume_unique=True)
        )
        if n_unmatched > max_edits:
            return False
        rows = left.tolist()
        columns = right.tolist()
        band_width = max(abs(len(left) - len(right)), MIN_BAND_WIDTH)
        while banded_edit_distance(rows, columns, band_width) > max_edits:
            if band_width >= max_edits:
                return False
            band_width *= 2
        return True


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that repeated shingles in a text become distinct."""
    order = np.argsort(shingles)
    positions = np.arange(len(shingles), dtype=np.uint64)
    is_first = is_new(shingles[order])
    occurrence_indices = np.zeros_like(positions)
    if not is_first.all():
        occurrence_indices[np.argsort(shingles, kind="stable")] = (
            positions - np.maximum.accumulate(positions * is_first)
        )
    return mix64(mix64(shingles + occurrence_indices))


def hashes_to_arrow(arrays: list[np.ndarray]) -> pa.Array:
    """Convert hash arrays to an Arrow list array of signed integers, as Spark requires."""
    return to_list_array(np.concatenate(arrays).view(np.int64), list(map(len, arrays)))


def hashes_to_numpy(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy().view(np.uint64),
        lengths_to_offsets(lists.value_lengths().to_numpy())[1:-1],
    )
