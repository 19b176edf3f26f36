"""Normalize leetspeak, spaced-out letters and repeated letters using noisy-channel decoding.

Each input character can be kept, replaced by a letter it resembles, or deleted. These alternatives
form a lattice, and the Viterbi algorithm finds the most likely path through it under the channel model
and a character n-gram model trained on the corpus. Unambiguous words are skipped, and each distinct
word in a block is decoded only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.arrays import (
    lengths_to_offsets,
    split_ranges,
    is_new,
    expand_ranges,
    find_runs,
    shift_array,
)
from wireloom.llm.text import DIGIT, LOWER, NEWLINE, SYMBOL, TextBlock
from wireloom.llm.workers import map_texts, summarize_texts

# Model alphabet: a word boundary, a to z, four buckets for all other letters, and one symbol for all digits.
BREAK = 0
LETTER_A = 1
OTHER_LETTER = 27
ANY_DIGIT = 31
N_SYMBOLS = 32
NGRAM_ORDER = 4
N_STATES = N_SYMBOLS ** (NGRAM_ORDER - 1)

# The letters each digit or symbol can represent, most likely first.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Channel costs (negative log odds) of a homoglyph, a separator inside a word, and a repeated letter.
LOOK_ALIKE_COST, SEPARATOR_COST, STRETCH_COST = (
    -math.log(odds) for odds in (0.2, 0.1, 0.001)
)
# In a run of at least this many single letters, separators are expected and a real word boundary is penalized.
SPACED_LETTERS = 4
SPACED_BREAK_COST = -math.log(0.01)
# Arc indices at each lattice position. The indices between these two are homoglyph substitutions.
AS_WRITTEN, LEFT_OUT = 0, 3

MAX_GAP_LENGTH = 3
# Longer runs are split into chunks, each decoded as a separate word.
MAX_WORD_LENGTH = 64
BLOCK_BYTES = 2**19


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel decoder. ``costs`` is each symbol's negative log-probability given the previous three in its word."""

    costs: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "Deobfuscator":
        """Fit a character n-gram model on all documents, with Witten-Bell smoothing."""
        partial_counts = summarize_texts(
            documents, _count_partition_ngrams, "gram bigint, n bigint"
        )
        total_counts = (
            partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.bincount(
            total_counts["gram"].to_numpy(),
            total_counts["n"].to_numpy(),
            N_SYMBOLS**NGRAM_ORDER,
        )
        counts = counts.reshape((N_SYMBOLS,) * NGRAM_ORDER)
        probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
        for n_dropped in reversed(range(NGRAM_ORDER)):
            marginal_counts = counts.sum(axis=tuple(range(n_dropped)))
            n_continuations = np.maximum(
                np.count_nonzero(marginal_counts, axis=-1, keepdims=True), 1
            )
            probs = (marginal_counts + n_continuations * probs) / (
                marginal_counts.sum(axis=-1, keepdims=True) + n_continuations
            )
        costs = -np.log(probs).astype(np.float32).ravel()
        # Consecutive word boundaries have no cost.
        costs[0] = 0
        return cls(costs)

    def restored(self, text: Column | str = "text") -> Column:
        """Return the most likely intended text. Null becomes empty, and numbers without letters are unchanged."""
        return map_texts(
            text,
            lambda block: pa.array(self.restore(block).texts(), pa.string()),
            "string",
            BLOCK_BYTES,
        )

    def restore(self, block: TextBlock) -> TextBlock:
        is_gap, is_spacing = _find_letter_gaps(block)
        starts, lengths = _find_ambiguous_words(block, is_gap)
        _, unique_indices, inverse = np.unique(
            block.hashes(starts, starts + lengths),
            return_index=True,
            return_inverse=True,
        )
        # Reserve one extra position per word for its trailing word boundary.
        offsets = lengths_to_offsets(lengths[unique_indices] + 1)
        source_positions = expand_ranges(
            starts[unique_indices], lengths[unique_indices] + 1
        )
        codes = block.lowered[source_positions]
        kinds = block.kinds[source_positions]
        codes[offsets[1:] - 1], kinds[offsets[1:] - 1] = ord("\n"), NEWLINE
        symbols, arc_costs = _build_lattice(codes, kinds)
        spacing_positions = np.flatnonzero(
            is_spacing[source_positions] & (kinds != NEWLINE)
        )
        (
            arc_costs[spacing_positions, AS_WRITTEN],
            arc_costs[spacing_positions, LEFT_OUT],
        ) = (SPACED_BREAK_COST, 0)
        arcs = self.best_arcs(symbols, arc_costs, offsets)

        text_positions = expand_ranges(starts, lengths)
        lattice_positions = expand_ranges(offsets[inverse], lengths)
        is_changed = arcs[lattice_positions] != AS_WRITTEN
        text_positions = text_positions[is_changed]
        lattice_positions = lattice_positions[is_changed]
        restored = block.codes.copy()
        restored[text_positions] = (
            symbols[lattice_positions, arcs[lattice_positions]] - LETTER_A + ord("a")
        )
        deletions = text_positions[arcs[lattice_positions] == LEFT_OUT]
        return TextBlock(
            np.delete(restored, deletions),
            block.bounds - np.searchsorted(deletions, block.bounds),
        )

    def best_arcs(
        self, symbols: np.ndarray, arc_costs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi decoding on a batch of lattices and return the lowest-cost path's arc at each position."""
        position = offsets[:-1]
        state = np.zeros(len(position), np.int64)
        cost = np.zeros(len(position), np.float32)
        is_last = np.isin(np.arange(len(symbols)), offsets - 1)
        active, steps = np.arange(len(position)), []
        while active.size:
            path, arc = np.nonzero(np.isfinite(arc_costs[position[active]]))
            path = active[path]
            position, symbol = position[path], symbols[position[path], arc]
            ngram = state[path] * N_SYMBOLS + symbol
            is_deletion = arc == LEFT_OUT
            cost = (
                cost[path]
                + arc_costs[position, arc]
                + np.where(is_deletion, 0, self.costs[ngram])
            )
            state = np.where(
                is_deletion, state[path], np.where(symbol == BREAK, 0, ngram % N_STATES)
            )
            cell = position * N_STATES + state
            order = np.lexsort((cost, cell))
            best = order[is_new(cell[order])]
            position = position[best]
            state = state[best]
            cost = cost[best]
            steps.append((path[best], position, arc[best]))
            active = np.flatnonzero(~is_last[position])
            position = position + 1

        arcs = np.zeros(len(symbols), np.int64)
        for backpointers, position, arc in reversed(steps):
            selected = np.concatenate([active, np.flatnonzero(is_last[position])])
            arcs[position[selected]], active = arc[selected], backpointers[selected]
        return arcs


def _find_letter_gaps(block: TextBlock) -> np.ndarray:
    """Return two character masks: gaps between single letters, and the gaps that are part of a spaced-out word."""
    is_alnum = block.kinds >= DIGIT
    is_letter_like = (block.kinds >= LOWER) | _is_homoglyph(block)
    single_letters = np.flatnonzero(
        is_letter_like & ~shift_array(is_alnum, 1) & ~shift_array(is_alnum, -1)
    )
    gap_lengths = np.diff(single_letters) - 1
    masks = np.zeros((2, len(is_alnum)), bool)
    starts, ends = find_runs(gap_lengths <= MAX_GAP_LENGTH)
    for mask, min_letters in zip(masks, (2, SPACED_LETTERS)):
        gaps = expand_ranges(
            starts, np.where(ends - starts + 1 >= min_letters, ends - starts, 0)
        )
        mask[expand_ranges(single_letters[gaps] + 1, gap_lengths[gaps])] = True
    return masks


def _is_homoglyph(block: TextBlock) -> np.ndarray:
    return _HOMOGLYPH_TABLE[0].take(block.codes, mode="clip") > 0


def _find_ambiguous_words(
    block: TextBlock, is_gap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each span that contains a letter and has more than one possible decoding."""
    is_alnum = block.kinds >= DIGIT
    is_letter = block.kinds >= LOWER
    is_homoglyph = _is_homoglyph(block)
    in_word = (block.kinds >= SYMBOL) | is_gap & (block.kinds != NEWLINE)
    is_ambiguous = (
        is_homoglyph
        | is_letter & ~is_new(block.lowered)
        | in_word & ~is_alnum & shift_array(is_alnum, -1)
    )
    starts, ends = find_runs(in_word)
    word_indices = np.searchsorted(ends, np.flatnonzero(is_ambiguous), "right")
    word_indices = word_indices[is_new(word_indices)]
    starts, lengths = starts[word_indices], (ends - starts)[word_indices]
    has_letter = (
        np.diff(
            lengths_to_offsets(is_letter[expand_ranges(starts, lengths)])[
                lengths_to_offsets(lengths)
            ]
        )
        > 0
    )
    return split_ranges(starts[has_letter], lengths[has_letter], MAX_WORD_LENGTH)[1:]


def _build_lattice(
    codes: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol and channel cost of each arc at each character. Missing arcs have infinite cost."""
    substitutions = _HOMOGLYPH_TABLE.take(codes, axis=1, mode="clip").astype(np.int64)
    symbols = np.column_stack(
        [_encode_symbols(codes, kinds), *substitutions, np.full(len(codes), BREAK)]
    )
    is_separator = (kinds < DIGIT) & (kinds != NEWLINE)
    deletion_costs = np.where(is_separator, SEPARATOR_COST, np.inf)
    glyph_positions = np.flatnonzero(~is_separator | (substitutions[0] > 0))
    starts_run = is_new(
        np.where(substitutions[0], substitutions[0] - LETTER_A + ord("a"), codes)[
            glyph_positions
        ]
    )
    repeats = glyph_positions[~starts_run]
    run_ids = np.cumsum(starts_run)[~starts_run]
    # Collapsing a repeated letter costs the same for any run length, so split the cost across the repeats.
    deletion_costs[repeats] = np.minimum(
        deletion_costs[repeats], STRETCH_COST / np.bincount(run_ids)[run_ids]
    )
    costs = np.column_stack(
        [
            np.zeros(len(codes)),
            *np.where(substitutions, LOOK_ALIKE_COST, np.inf),
            deletion_costs,
        ]
    )
    return symbols, costs.astype(np.float32)


def _encode_symbols(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    low_byte = codes.astype(np.uint8)
    letters = np.where(
        codes < 128, low_byte - (ord("a") - LETTER_A), OTHER_LETTER + (low_byte & 3)
    )
    return letters * (kinds >= LOWER) + np.uint8(ANY_DIGIT) * (kinds == DIGIT)


def _count_partition_ngrams(blocks: Iterator[TextBlock]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**NGRAM_ORDER, np.int64)
    for block in blocks:
        symbols = _encode_symbols(block.lowered, block.kinds)
        ngrams = symbols.astype(np.int32)
        is_same_word = True
        for lag in range(1, NGRAM_ORDER):
            lagged_symbols = shift_array(symbols, lag) * is_same_word
            ngrams += lagged_symbols * np.int32(N_SYMBOLS**lag)
            is_same_word = lagged_symbols != BREAK
        np.add.at(counts, ngrams, 1)
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "n": counts[observed_ngrams]})


def _build_homoglyph_table() -> np.ndarray:
    table = np.zeros((2, 128), np.uint8)
    for character, letters in HOMOGLYPHS.items():
        table[: len(letters), ord(character)] = [
            LETTER_A + ord(letter) - ord("a") for letter in letters
        ]
    return table


_HOMOGLYPH_TABLE = _build_homoglyph_table()
