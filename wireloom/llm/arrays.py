"""NumPy helpers for runs, ragged arrays and 64-bit hashes."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``. Return each chunk's range index, start and length."""
    n_chunks = -(-lengths // max_length)
    range_ids = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_offsets = expand_ranges(np.zeros_like(starts), n_chunks) * max_length
    return (
        range_ids,
        starts[range_ids] + chunk_offsets,
        np.minimum(lengths[range_ids] - chunk_offsets, max_length),
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def shift_array(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values right by ``offset`` positions, or left if it is negative, filling with zeros."""
    shifted = np.roll(values, offset)
    shifted[slice(None, offset) if offset > 0 else slice(offset, None)] = 0
    return shifted


def to_list_array(values, lengths) -> pa.ListArray:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit values so that the high bits depend on all input bits."""
    mixed = values ^ (values >> np.uint64(32))
    mixed *= MIX_MULTIPLIER
    return mixed


def odd_multipliers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Generate random odd multipliers. Each permutes the 64-bit values, so it serves as a hash function."""
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


class SubstringHashes:
    """Polynomial rolling hash that uses prefix sums to hash any substring in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverses = _hash_base_powers(
            1 << max(len(symbols).bit_length(), 20)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = self._sums[1:]
        np.add(symbols, np.uint64(1), out=terms)
        terms *= powers[: len(symbols)]
        np.cumsum(terms, out=terms)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` symbols."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return mix64(hashes)


class HashIndex:
    """Static index of hashes, bucketed by their leading bits for faster lookups than a binary search."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        prefix_bits = (4 * len(hashes) + 1).bit_length()
        self._shift = np.uint64(64 - prefix_bits)
        self._sorted = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        self._slots = np.searchsorted(
            self._sorted >> self._shift, np.arange(2**prefix_bits, dtype=np.uint64)
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self._places) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash's first occurrence in the indexed array, or -1 if it is absent."""
        positions = self._slots[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._sorted[positions] < hashes)
        while pending.size:
            positions[pending] += 1
            pending = pending[self._sorted[positions[pending]] < hashes[pending]]
        return np.where(self._sorted[positions] == hashes, self._places[positions], -1)


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )
