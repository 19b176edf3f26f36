"""SentencePiece text normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wireloom.llm.arrays import is_new, expand_ranges, shift_array

SPACE = ord(" ")
# SentencePiece encodes spaces as this character, so it is also treated as a space in input text.
SPACE_MARK = "▁".encode()


class CharacterMap:
    """A model's compiled normalisation rules: a double-array trie of patterns, then null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Unpack each trie unit's bit fields. A leaf has its top bit set, so its label never matches a byte.
        self._label = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._value = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def __bool__(self) -> bool:
        return bool(len(self._label))

    def longest_rules(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match's byte length (0 if none) and its replacement's offset and length at each start.

        The trie traversal is vectorised over all start offsets and advances one byte at a time.
        """
        match_lengths, offsets, lengths = np.zeros((3, len(starts)), np.int64)
        active = np.arange(len(starts))
        node = np.zeros(len(starts), np.int64)
        depth = 0
        while active.size:
            byte = text.take(starts[active] + depth, mode="clip")
            node = self._children[node] ^ byte
            has_transition = (self._label[node] == byte) & (
                starts[active] + depth < len(text)
            )
            active = active[has_transition]
            node = node[has_transition]
            depth = depth + 1
            matched = self._ends_rule[node]
            match_lengths[active[matched]], offsets[active[matched]] = (
                depth,
                self._value[self._children[node[matched]]],
            )
        match_indices = np.flatnonzero(match_lengths)
        lengths[match_indices] = (
            self._terminators[
                np.searchsorted(self._terminators, offsets[match_indices])
            ]
            - offsets[match_indices]
        )
        return match_lengths, offsets, lengths


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character and whitespace rules. Strings in ``protected`` are not rewritten."""

    rules: CharacterMap
    protected: Sequence[bytes]
    adds_space: bool
    squeezes_spaces: bool

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8, returning the output and the source offset of each output byte and of its end."""
        text, source_offsets, first_deleted = self._rewritten(source)
        start, end = 0, len(source)
        if self.squeezes_spaces:
            text, source_offsets = _collapse_spaces(text, source_offsets)
            start = source_offsets.min(initial=first_deleted)
        if SPACE_MARK in text.tobytes():
            mark_offsets = np.array(
                [match.start() for match in re.finditer(SPACE_MARK, text.tobytes())]
            )
            text = text.copy()
            text[mark_offsets] = SPACE
            text, source_offsets = (
                np.delete(values, [mark_offsets + 1, mark_offsets + 2])
                for values in (text, source_offsets)
            )
        normalized = text.tobytes()
        if self.adds_space and source:
            normalized, source_offsets = b" " + normalized, np.append(
                start, source_offsets
            )
        if self.squeezes_spaces:
            normalized = normalized.rstrip(b" ")
        return normalized, np.append(source_offsets, end)[: len(normalized) + 1]

    def _rewritten(self, source: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply rules from left to right using greedy longest match. Unmatched characters are copied unchanged.

        Returns the output bytes, their source offsets, and the offset of the first match with an empty replacement.
        """
        text = np.frombuffer(source, np.uint8)
        is_char_start = text & 0xC0 != 0x80
        if not self.rules:
            return (
                text,
                np.maximum.accumulate(np.arange(len(text)) * is_char_start),
                len(text),
            )
        starts = np.flatnonzero(is_char_start)
        char_widths = np.diff(starts, append=len(text))
        match_lengths, offsets, lengths = self.rules.longest_rules(text, starts)
        offsets += len(text)
        for string in sorted(self.protected, key=len):
            for match in re.finditer(b"(?=%b)" % re.escape(string), source):
                i = np.searchsorted(starts, match.start())
                match_lengths[i], offsets[i], lengths[i] = (
                    len(string),
                    match.start(),
                    len(string),
                )
        is_reached = np.ones(len(starts), bool)
        next_index = 0
        for i in np.flatnonzero(match_lengths > char_widths):
            if i >= next_index:
                next_index = np.searchsorted(starts, starts[i] + match_lengths[i])
                is_reached[i + 1 : next_index] = False
        offsets = np.where(match_lengths, offsets, starts)[is_reached]
        lengths = np.where(match_lengths, lengths, char_widths)[is_reached]
        buffer = np.concatenate([text, self.rules.replacements])
        starts = starts[is_reached]
        return (
            buffer[expand_ranges(offsets, lengths)],
            np.repeat(starts, lengths),
            starts[lengths == 0].min(initial=len(text)),
        )


def _collapse_spaces(
    text: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces and any space whose source offset differs from that of the first space in its run."""
    is_space = text == SPACE
    run_start = np.maximum.accumulate(
        np.where(is_new(is_space), np.arange(len(text)), 0)
    )
    is_extra = is_space & (
        (run_start == 0)
        | shift_array(is_space, 1) & (source_offsets != source_offsets[run_start])
    )
    return text[~is_extra], source_offsets[~is_extra]
