"""Batches of texts stored as a single code point array for vectorised processing with NumPy."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from wireloom.llm.arrays import SubstringHashes, lengths_to_offsets, is_new, find_runs

# Character classes. Caseless letters and combining marks are treated as lowercase.
SPACE, NEWLINE, SYMBOL, PUNCTUATION, STOP, DIGIT, LOWER, UPPER = KINDS = range(8)

# Sentence-ending punctuation, and other punctuation common in prose.
SENTENCE_TERMINATORS = ".!?…。！？"
PROSE_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"
# Unicode has no letters, digits or spaces beyond its first four planes.
CODE_POINT_LIMIT = 4 * 2**16


@dataclass(frozen=True)
class TextSpans:
    """Spans within a text block, such as words. The spans of text ``i`` start at index ``bounds[i]``."""

    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.begins

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBlock:
    """Concatenated texts, each followed by a newline. Text ``i`` starts at offset ``bounds[i]``."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        self.codes, self.bounds = codes, bounds

    @classmethod
    def of(cls, texts: Sequence[str | bytes | None]) -> "TextBlock":
        decoded = [
            text.decode(errors="replace") if isinstance(text, bytes) else text or ""
            for text in texts
        ]
        code_points = np.frombuffer(
            "\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(code_points, lengths_to_offsets([len(text) + 1 for text in decoded]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each character."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @cached_property
    def kinds(self) -> np.ndarray:
        return _char_class_table().take(self.codes)

    @cached_property
    def lowered(self) -> np.ndarray:
        return _lowercase_table().take(self.codes)

    @cached_property
    def hashes(self) -> SubstringHashes:
        """Case-insensitive substring hashes for the block."""
        return SubstringHashes(self.lowered)

    @cached_property
    def words(self) -> TextSpans:
        """Spans of consecutive letters and digits."""
        return self.pieces(*find_runs(self.kinds >= DIGIT))

    @cached_property
    def tokens(self) -> TextSpans:
        """Spans of words and of the punctuation and symbol sequences between them."""
        token_types = (self.kinds >= SYMBOL).view(np.int8) + (self.kinds >= DIGIT)
        run_starts = np.flatnonzero(is_new(token_types))
        token_indices = np.flatnonzero(token_types[run_starts])
        return self.pieces(run_starts[token_indices], run_starts[token_indices + 1])

    def pieces(self, begins: np.ndarray, ends: np.ndarray) -> TextSpans:
        return TextSpans(
            begins,
            ends,
            self.hashes(begins, ends),
            np.searchsorted(begins, self.bounds),
        )

    def texts(self) -> list[str]:
        joined = decode_code_points(self.codes)
        return [
            joined[begin : end - 1] for begin, end in zip(self.bounds, self.bounds[1:])
        ]

    def tally(
        self, text_indices: np.ndarray, values: np.ndarray, n_values: int
    ) -> np.ndarray:
        """Count occurrences of each value in ``range(n_values)``, returning one row per text."""
        return np.bincount(
            text_indices * n_values + values, minlength=len(self) * n_values
        ).reshape(len(self), n_values)

    def total(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the weights for each text."""
        return np.bincount(text_indices, weights, minlength=len(self))


def decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def count_values_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct (text, value) pair. Values are compared on 40 hash bits."""
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24),
        return_counts=True,
    )
    return (keys >> np.uint64(40)).view(np.int64), counts


@cache
def _char_class_table() -> np.ndarray:
    categories = np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(CODE_POINT_LIMIT)
        ]
    )
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for category, char_class in {
        "Z": SPACE,
        "N": DIGIT,
        "M": LOWER,
        "L": LOWER,
        "Lu": UPPER,
    }.items():
        table[np.flatnonzero(np.char.startswith(categories, category))] = char_class
    for characters, char_class in {
        "\t\v\f\r\x85": SPACE,
        "\n": NEWLINE,
        PROSE_PUNCTUATION: PUNCTUATION,
        SENTENCE_TERMINATORS: STOP,
    }.items():
        table[list(map(ord, characters))] = char_class
    return table


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(_char_class_table() == UPPER)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
