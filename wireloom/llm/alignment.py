"""Bit-parallel edit distance, computing one column of the dynamic programming matrix at a time (Myers, 1999).

Each column is encoded as two bit vectors stored in Python integers. They mark the rows whose vertical
delta (the difference from the row above) is +1 (``v_pos``) or -1 (``v_neg``).
"""

from collections.abc import Hashable, Sequence

STRIP = 512


def max_allowed_edits(length: int, similarity: float) -> int:
    """Return the maximum number of edits for which a sequence of ``length`` still meets ``similarity``."""
    return int(length * (1 - similarity) + 1e-9)


def banded_edit_distance(
    rows: Sequence[Hashable], columns: Sequence[Hashable], band: int
) -> int:
    """Return the edit distance if it is at most ``band``, otherwise some value greater than ``band``.

    Columns are processed in strips, each restricted to the rows within ``band`` of the diagonal.
    """
    v_pos = v_neg = top = bottom = top_distance = 0
    for start in range(0, len(columns), STRIP):
        strip = columns[start : start + STRIP]
        n_added = min(start + STRIP + band, len(rows)) - bottom
        n_dropped = min(max(start - band, 0), len(rows)) - top
        v_pos |= _low_bits_mask(n_added) << (bottom - top)
        top_distance += (
            len(strip)
            + (v_pos & _low_bits_mask(n_dropped)).bit_count()
            - (v_neg & _low_bits_mask(n_dropped)).bit_count()
        )
        v_pos = v_pos >> n_dropped
        v_neg = v_neg >> n_dropped
        top = top + n_dropped
        bottom = bottom + n_added
        match_masks = _build_match_masks(strip, rows[top:bottom])
        row_mask = _low_bits_mask(bottom - top)
        for symbol in strip:
            v_pos, v_neg = _next_column(v_pos, v_neg, match_masks[symbol], row_mask, 1)
    return top_distance + v_pos.bit_count() - v_neg.bit_count() + len(rows) - bottom


def find_closest_substring(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the first substring of ``text`` that best matches ``pattern``."""
    distance, end = _find_best_end(pattern, text, 0)
    _, length = _find_best_end(
        pattern[::-1], text[max(end - 2 * len(pattern), 0) : end][::-1], 1
    )
    return distance, end - length, end


def _find_best_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable], skip_cost: int
) -> tuple[int, int]:
    match_masks = _build_match_masks(text, pattern)
    row_mask = _low_bits_mask(len(pattern))
    v_pos = row_mask
    v_neg = 0
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        v_pos, v_neg = _next_column(
            v_pos, v_neg, match_masks[symbol], row_mask, skip_cost
        )
        best = min(best, (end * skip_cost + v_pos.bit_count() - v_neg.bit_count(), end))
    return best


def _next_column(
    v_pos: int, v_neg: int, match_mask: int, row_mask: int, top_delta: int
) -> tuple[int, int]:
    diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
    h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | top_delta
    h_neg = (v_pos & diag_zero) << 1
    return (h_neg | ~(diag_zero | h_pos)) & row_mask, h_pos & diag_zero & row_mask


def _build_match_masks(
    symbols: Sequence[Hashable], rows: Sequence[Hashable]
) -> dict[Hashable, int]:
    masks = dict.fromkeys(symbols, 0)
    for row, symbol in enumerate(rows):
        if symbol in masks:
            masks[symbol] |= 1 << row
    return masks


def _low_bits_mask(count: int) -> int:
    return (1 << count) - 1
