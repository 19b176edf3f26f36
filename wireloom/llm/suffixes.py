"""Task-local suffix operations: assigning suffixes to buckets and sorting a batch of buckets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wireloom.llm.arrays import (
    SubstringHashes,
    to_list_array,
    lengths_to_offsets,
    split_ranges,
    is_new,
    expand_ranges,
    find_runs,
    shift_array,
)

DIGIT_BYTES = 8

RUNS_SCHEMA = (
    "array<struct<bucket: bigint, offset: int, n_windows: int, may_repeat: boolean>>"
)


def bucket_runs(texts: Sequence[bytes], window: int, anchor: int) -> pa.Array:
    """Bucket every window of each text, and return runs of consecutive windows with the same bucket.

    A window's bucket is its minimizer: the smallest hash of any ``anchor``-byte substring. Equal windows
    always share a bucket, and adjacent ones usually do. Only a run flagged ``may_repeat`` can contain
    duplicate windows, since that requires a second anchor to continue the run after the first leaves the window.
    """
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    anchor_hashes = SubstringHashes(np.frombuffer(b"".join(texts), np.uint8)).sliding(
        anchor
    )
    buckets = _sliding_minimum(anchor_hashes, window - anchor + 1)
    run_start_mask = is_new(buckets)
    text_boundaries = np.concatenate([text_offsets, text_offsets - window + 1])
    run_start_mask[
        text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(buckets))]
    ] = True
    run_starts = np.flatnonzero(run_start_mask)
    text_indices = np.searchsorted(text_offsets, run_starts, "right") - 1
    n_windows = np.where(
        run_starts + window <= text_offsets[text_indices + 1],
        np.diff(run_starts, append=len(buckets)),
        0,
    )

    anchor_changes = np.flatnonzero(
        (anchor_hashes[: len(buckets)] == buckets)[:-1] & ~run_start_mask[1:]
    )
    may_repeat = np.zeros(len(run_starts), bool)
    may_repeat[np.searchsorted(run_starts, anchor_changes, "right") - 1] = True

    # Only periodic text has longer runs. Splitting them yields mostly identical chunks, which are sorted only once.
    run_indices, run_starts, n_windows = split_ranges(
        run_starts, n_windows, window - anchor + 1
    )
    fields = {
        "bucket": buckets[run_starts].view(np.int64),
        "offset": (run_starts - text_offsets[text_indices[run_indices]]).astype(
            np.int32
        ),
        "n_windows": n_windows.astype(np.int32),
        "may_repeat": may_repeat[run_indices],
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(text_indices[run_indices], minlength=len(texts)),
    )


def find_repeated_spans(runs: pa.Table, window: int) -> pa.Table:
    """Return ``doc``, ``begin`` and ``end`` for the byte spans covered by repeated windows.

    ``runs`` must contain complete buckets, with columns ``bucket``, ``doc``, ``offset`` and ``bytes``.
    Identical runs are counted and deduplicated before sorting.
    """
    encoded = runs["bytes"].combine_chunks().dictionary_encode()
    distinct_runs = encoded.dictionary.to_pylist()
    run_ids = encoded.indices.to_numpy()
    run_offsets = lengths_to_offsets(list(map(len, distinct_runs)))
    buckets = np.zeros(len(distinct_runs), np.int64)
    buckets[run_ids] = runs["bucket"].to_numpy()
    order = np.argsort(buckets)
    n_windows = np.diff(run_offsets)[order] - window + 1
    suffixes = expand_ranges(run_offsets[order], n_windows)

    is_repeated = np.zeros(run_offsets[-1] + 1, bool)
    is_repeated[suffixes] = np.repeat(np.bincount(run_ids)[order] > 1, n_windows)
    is_repeated[
        find_tied_suffixes(
            b"".join(distinct_runs),
            suffixes,
            np.repeat(buckets[order], n_windows),
            window,
        )
    ] = True

    begins, ends = find_runs(is_repeated)
    span_bounds = np.searchsorted(begins, run_offsets)
    span_counts = np.diff(span_bounds)[run_ids]
    row_indices = np.repeat(np.arange(len(runs)), span_counts)
    span_indices = expand_ranges(span_bounds[run_ids], span_counts)
    shift = (runs["offset"].to_numpy() - run_offsets[run_ids])[row_indices]
    begins = begins[span_indices] + shift
    ends = ends[span_indices] + shift + window - 1
    return pa.table(
        {
            "doc": runs["doc"].take(row_indices),
            "begin": begins.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes within each bucket, and return those that still tie, in order.

    This is an MSD radix sort: each pass splits groups of tied suffixes by their next digit. Singleton
    groups are dropped, and groups whose suffixes all share the digit are not reordered.
    """
    digits = np.ndarray(
        len(data), ">u8", data + bytes(DIGIT_BYTES), strides=(1,)
    ).astype(np.uint64)
    suffixes = suffixes.copy()
    is_group_start = is_new(buckets)
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[offset:].take(suffixes)
        if offset + DIGIT_BYTES > depth:
            digit >>= np.uint64(8 * (offset + DIGIT_BYTES - depth))
        if (mismatches := np.flatnonzero(is_new(digit) & ~is_group_start)).size:
            group_bounds = np.append(np.flatnonzero(is_group_start), len(suffixes))
            groups = np.searchsorted(group_bounds, mismatches, "right") - 1
            groups = groups[is_new(groups)]
            sizes = group_bounds[groups + 1] - group_bounds[groups]
            indices_to_sort = expand_ranges(group_bounds[groups], sizes)
            sorted_indices = indices_to_sort[
                np.lexsort((digit[indices_to_sort], np.repeat(groups, sizes)))
            ]
            suffixes[indices_to_sort] = suffixes[sorted_indices]
            is_group_start[indices_to_sort] |= is_new(digit[sorted_indices])
        is_tied = ~is_group_start | shift_array(~is_group_start, -1)
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
