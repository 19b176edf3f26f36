"""Detect benchmark items in documents, allowing for word insertions, deletions and substitutions.

Each window of words is embedded by a random walk (Chakraborty, Goldenberg and Koucký, 2016): each step
emits the current word, and a hash of that word decides whether to advance. Two walks quickly
resynchronize after an edit, so a small edit distance becomes a small Hamming distance. Keys built from
a few sampled steps generate candidate window-item pairs, which are verified by exact edit distance.

The index of a size-limited benchmark partition is sent to the executors, so documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, pmod, size, xxhash64

from wireloom.llm.alignment import max_allowed_edits, find_closest_substring
from wireloom.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    odd_multipliers,
    expand_ranges,
    mix64,
)
from wireloom.llm.text import TextBlock, decode_code_points
from wireloom.llm.workers import map_texts
from wireloom.runtime.scratch import ScratchTable, materialize_parts

# Items are bucketed by length within this factor, and each bucket shares its random walks.
SIZE_CLASS_RATIO = 1.3
KEYS_PER_WALK, STEPS_PER_KEY = 6, 4
WALK_COUNTS = (4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 512, 1024)
RECALL_TRIALS = 500
STEPS_PER_BATCH = 2**20
# Approximate size of one item's keys in the index, excluding its text.
BYTES_PER_ITEM = 8_000

MATCH_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "edits": pa.int32(), "begin": pa.int32(), "end": pa.int32()}
)
MATCHES_SQL_TYPE = "array<struct<item_id: bigint, edits: int, begin: int, end: int>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold, recall target and index size limit for the leak search.

    A passage leaks an item if their word edit distance is at most ``1 - similarity`` times the item's length.
    Case, punctuation and whitespace are ignored. Exact copies are always found, and ``recall`` is the
    target for copies with the maximum allowed number of random edits. If the index would exceed
    ``index_bytes``, the benchmark is partitioned and the documents are scanned once per partition.
    """

    similarity: float = 0.8
    recall: float = 0.95
    index_bytes: int = 2**27
    seed: int = 7


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``item_id`` for each document and each ``benchmark`` item (``item_id``, ``text``) it leaks.

    ``edits`` is the edit distance of the closest passage (the first on ties), and ``begin`` and ``end``
    are its zero-based character offsets. Texts and items without words never match. Benchmark items
    are deduplicated, but duplicate documents are each reported.
    """
    partitions = _partition_benchmark(benchmark, config)
    return materialize_parts(
        documents.sparkSession,
        len(partitions),
        lambda i: documents.select(
            "doc_id", inline(_match_leaks(partitions[i], config))
        ),
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no matches."""
    *earlier_partitions, last_partition = _partition_benchmark(benchmark, config)
    remaining = ScratchTable(documents.sparkSession)
    for partition in earlier_partitions:
        remaining.save(documents.where(size(_match_leaks(partition, config)) == 0))
        documents = remaining.rows
    return documents.where(size(_match_leaks(last_partition, config)) == 0)


def _partition_benchmark(
    benchmark: DataFrame, config: LeakSearchConfig
) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("binary")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + BYTES_PER_ITEM)).first()[0] or 1
    n_partitions = math.ceil(total_bytes / config.index_bytes)
    return [
        items.where(pmod(xxhash64("item_id", "text"), n_partitions) == i)
        for i in range(n_partitions)
    ]


def _match_leaks(partition: DataFrame, config: LeakSearchConfig) -> Column:
    items = partition.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")]
    )
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].to_pylist(), config
    )
    return map_texts(
        "text",
        lambda block: pa.array(index.leaks(block), pa.list_(MATCH_ARROW_TYPE)),
        MATCHES_SQL_TYPE,
        2**19,
    )


class WalkHashes:
    """Locality-sensitive hashing (LSH) for edit distance, with keys built from sampled steps of random walks."""

    def __init__(
        self, min_length: int, max_length: int, n_walks: int, rng: np.random.Generator
    ):
        # A walk takes two steps per word on average.
        self.n_steps = 2 * max_length
        self._coins = odd_multipliers(rng, self.n_steps, n_walks, 1)
        self._weights = odd_multipliers(rng, n_walks * KEYS_PER_WALK, STEPS_PER_KEY, 1)
        self._walks = np.repeat(np.arange(n_walks), KEYS_PER_WALK)[:, None]
        self._steps = rng.integers(0, self.n_steps, (len(self._walks), STEPS_PER_KEY))
        # These early steps cannot read past the end of any item, so an exact copy always matches on the first key.
        self._steps[0] = np.linspace(0, min_length - 1, STEPS_PER_KEY)

    def __call__(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (index into ``starts``, key, position of the last word read) for every key of every window."""
        words = np.concatenate([words, np.zeros(self.n_steps + 1, np.uint64)])
        batch_size = max(STEPS_PER_BATCH // self._coins.size, 1)
        for batch_start in range(0, len(starts), batch_size):
            windows = np.arange(batch_start, min(batch_start + batch_size, len(starts)))
            positions = np.empty((*self._coins.shape[:2], len(windows)), np.int64)
            positions[0] = starts[windows]
            for current_pos, multipliers, next_pos in zip(
                positions, self._coins, positions[1:]
            ):
                np.add(
                    current_pos,
                    (words.take(current_pos) * multipliers).view(np.int64) < 0,
                    out=next_pos,
                )
            sampled_positions = positions[self._steps, self._walks]
            keys = (words.take(sampled_positions) * self._weights).sum(axis=1)
            yield np.tile(windows, len(keys)), keys.ravel(), sampled_positions.max(
                axis=1
            ).ravel()


class SizeClass:
    """LSH index for items of similar length, using enough random walks to reach the target recall."""

    def __init__(self, items: dict[int, np.ndarray], config: LeakSearchConfig):
        self._numbers = np.array(list(items))
        sequences = list(items.values())
        lengths = np.array([len(words) for words in sequences])
        max_edits = np.array(
            [max_allowed_edits(length, config.similarity) for length in lengths]
        )
        self._longest_window = int((lengths + max_edits).max())
        self._fewest_pairs = int((lengths - 1 - 2 * max_edits).min())

        rng = np.random.default_rng([config.seed, lengths.max()])
        trial_indices = rng.integers(0, len(sequences), RECALL_TRIALS)
        edited_copies = [
            _apply_random_edits(sequences[i], max_edits[i], rng) for i in trial_indices
        ]
        for n_walks in WALK_COUNTS:
            self._hashes = WalkHashes(lengths.min(), lengths.max(), n_walks, rng)
            self._index(np.concatenate(sequences), lengths_to_offsets(lengths))
            hits = set(
                self._collisions(
                    np.concatenate(edited_copies),
                    lengths_to_offsets(list(map(len, edited_copies)))[:-1],
                )
            )
            self.recall = np.mean(
                [
                    pair in hits
                    for pair in enumerate(self._numbers[trial_indices].tolist())
                ]
            )
            if self.recall >= config.recall:
                return
        raise ValueError(
            f"items of {lengths.max()} words reach a recall of {self.recall:.2f} only; allow fewer edits"
        )

    def candidates(
        self, words: np.ndarray, bigram_counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, item index) for each window that shares a key with an item.

        ``bigram_counts`` is the cumulative count of word bigrams that occur in the benchmark. An edit
        breaks at most two bigrams, so a window with too few of them cannot match and is not embedded.
        """
        end_counts = np.append(
            bigram_counts, np.full(self._longest_window, bigram_counts[-1])
        )[self._longest_window - 1 :]
        starts = np.flatnonzero(
            end_counts[: len(words)] - bigram_counts[: len(words)] >= self._fewest_pairs
        )
        return (
            (starts[window], item_idx)
            for window, item_idx in self._collisions(words, starts)
        )

    def _index(self, words: np.ndarray, offsets: np.ndarray) -> None:
        """Build the inverted index. Keys that read past their item's end are dropped, so each depends on its item alone."""
        item_indices, keys, last_read = map(
            np.concatenate, zip(*self._hashes(words, offsets[:-1]))
        )
        in_bounds = last_read < offsets[item_indices + 1]
        item_indices = item_indices[in_bounds]
        keys = keys[in_bounds]
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys, self._bounds = HashIndex(unique_keys), lengths_to_offsets(
            counts
        ).astype(np.int32)
        self._owners = item_indices[np.argsort(keys)].astype(np.int32)

    def _collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for windows, keys, _ in self._hashes(words, starts):
            buckets = self._keys.find(keys)
            windows = windows[buckets >= 0]
            buckets = buckets[buckets >= 0]
            counts = self._bounds[buckets + 1] - self._bounds[buckets]
            pairs = (
                np.repeat(windows, counts) * len(self._numbers)
                + self._owners[expand_ranges(self._bounds[buckets], counts)]
            )
            windows, item_indices = np.divmod(np.unique(pairs), len(self._numbers))
            yield from zip(windows.tolist(), self._numbers[item_indices].tolist())


class BenchmarkIndex:
    """Index of benchmark items for approximate matching against text blocks."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[bytes | str | None],
        config: LeakSearchConfig,
    ):
        block = TextBlock.of(texts)
        words = block.words
        self._item_ids = item_ids
        self._similarity = config.similarity
        self._items = [
            _extract_words(block, *word_range)
            for word_range in zip(words.bounds, words.bounds[1:])
        ]
        self._pairs = HashIndex(np.unique(_pairs(words.hashes)))
        items_by_size = defaultdict(dict)
        for item_idx in np.flatnonzero(words.counts):
            size_class = int(math.log(words.counts[item_idx], SIZE_CLASS_RATIO))
            items_by_size[size_class][item_idx] = words.hashes[
                words.bounds[item_idx] : words.bounds[item_idx + 1]
            ]
        self.classes = [SizeClass(items, config) for items in items_by_size.values()]

    def leaks(self, block: TextBlock) -> list[list[tuple]]:
        """Return, for each text, the best-matching passage for each item it leaks."""
        words, best_matches = block.words, {}
        for text_idx, item_idx, span_start, span_end in self._stretches_to_check(block):
            pattern = self._items[item_idx]
            span_words = _extract_words(block, span_start, span_end)
            max_edits = max_allowed_edits(len(pattern), self._similarity)
            if len(set(pattern).difference(span_words)) > max_edits:
                continue
            edits, start, end = find_closest_substring(pattern, span_words)
            if edits <= max_edits:
                match = (
                    edits,
                    words.begins[span_start + start],
                    words.ends[span_start + end - 1],
                )
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        results = [[] for _ in range(len(block))]
        for (text_idx, item_idx), (edits, start, end) in sorted(best_matches.items()):
            results[text_idx].append(
                (
                    self._item_ids[item_idx],
                    edits,
                    start - block.bounds[text_idx],
                    end - block.bounds[text_idx],
                )
            )
        return results

    def _stretches_to_check(self, block: TextBlock) -> list[list[int]]:
        """Return [text index, item index, start, end] for the word spans around candidates, merging overlaps."""
        words, spans = block.words, []
        bigram_counts = lengths_to_offsets(self._pairs.find(_pairs(words.hashes)) >= 0)
        candidates = (
            pair
            for size_class in self.classes
            for pair in size_class.candidates(words.hashes, bigram_counts)
        )
        for item_idx, start in sorted(
            (item_idx, int(start)) for start, item_idx in candidates
        ):
            text_idx = int(words.owners[start])
            lookahead = 2 * len(self._items[item_idx])
            span_start = max(start - lookahead // 2, words.bounds[text_idx])
            span_end = min(start + lookahead, words.bounds[text_idx + 1])
            if (
                spans
                and spans[-1][:2] == [text_idx, item_idx]
                and span_start <= spans[-1][3]
            ):
                spans[-1][3] = span_end
            else:
                spans.append([text_idx, item_idx, span_start, span_end])
        return spans


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix64(words[:-1]) + words[1:]


def _extract_words(block: TextBlock, start_word: int, end_word: int) -> list[str]:
    starts = block.words.begins[start_word:end_word].tolist()
    ends = block.words.ends[start_word:end_word].tolist()
    if not starts:
        return []
    span_text = decode_code_points(block.lowered[starts[0] : ends[-1]])
    return [
        span_text[start - starts[0] : end - starts[0]]
        for start, end in zip(starts, ends)
    ]


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with ``n_edits`` random deletions, substitutions or insertions."""
    edited = words.tolist()
    positions = np.sort(rng.choice(len(words), n_edits, replace=False))[::-1]
    for position, edit_type, word in zip(
        positions, rng.integers(0, 3, n_edits), odd_multipliers(rng, n_edits).tolist()
    ):
        edited[position : position + 1] = ([], [word], [edited[position], word])[
            edit_type
        ]
    return np.array(edited, np.uint64)
