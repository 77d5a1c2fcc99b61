"""Suffix array construction using a merge sort that compares hashes instead of bytes.

Precomputed polynomial prefix hashes allow any two substrings to be compared in constant time. A binary search over
the length then finds the longest common extension (LCE) of two suffixes, and the next byte determines their order.
Hashes can collide, so the final array is verified by comparing the bytes of adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stockledger.llm.buffers import concat_ranges

HASH_BASE = 0x9E3779B97F4A7C15

# Suffixes are first bucketed by this many leading bytes, so the merge sort can skip trivial comparisons.
_BUCKET_BYTES = 6
_VERIFY_BATCH_SIZE = 64

PairwiseFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self.powers = np.cumprod(np.full(len(data), base, np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers, out=self.sums[1:])

    def extensions(self, one: np.ndarray, other: np.ndarray, depth: int) -> np.ndarray:
        """Return the LCE of each suffix pair, capped at ``depth`` bytes. A hash collision causes an overestimate."""
        lengths = np.full(len(one), depth)
        # Scale each side's sum by the other's power to bring both to the same exponent.
        scale, other_scale = self.powers[other], self.powers[one]
        prefix_diff = self.sums[one] * scale - self.sums[other] * other_scale
        mismatched = np.flatnonzero(
            self.sums[depth:][one] * scale - self.sums[depth:][other] * other_scale
            != prefix_diff
        )
        one, other, scale, other_scale, prefix_diff = (
            arr[mismatched] for arr in (one, other, scale, other_scale, prefix_diff)
        )
        n_matched = np.zeros(len(mismatched), np.int64)
        search_size = depth
        while search_size > 1:
            mid = n_matched + search_size // 2
            is_match = (
                self.sums[one + mid] * scale - self.sums[other + mid] * other_scale
                == prefix_diff
            )
            n_matched += is_match * (search_size // 2)
            search_size -= search_size // 2
        lengths[mismatched] = n_matched
        return lengths


def _exact_extensions(
    padded: np.ndarray, one: np.ndarray, other: np.ndarray, depth: int
) -> np.ndarray:
    """Compare bytes to compute the exact lengths that ``PrefixHashes.extensions`` estimates."""
    blocks = sliding_window_view(padded, _VERIFY_BATCH_SIZE)
    lengths = np.full(len(one), depth)
    active = np.arange(len(one))
    for start in range(0, depth, _VERIFY_BATCH_SIZE):
        mismatches = blocks[start:][one[active]] != blocks[start:][other[active]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active[has_mismatch]] = np.minimum(
            start + first_mismatch[has_mismatch], depth
        )
        active = active[~has_mismatch]
    return lengths


def _merge_sort(
    items: np.ndarray, starts: np.ndarray, sizes: np.ndarray, precedes: PairwiseFn
) -> np.ndarray:
    """Return the items with each range sorted by bottom-up merge sort. Merges of the same width are vectorized."""
    items, width = items.copy(), 1
    while (needs_merge := sizes > width).any():
        starts = starts[needs_merge]
        sizes = sizes[needs_merge]
        n_merges = (sizes + width - 1) // (2 * width)
        mids = np.repeat(starts + width, n_merges) + 2 * width * concat_ranges(
            0, n_merges
        )
        n_right = np.minimum(np.repeat(starts + sizes, n_merges) - mids, width)
        out_of_order = precedes(items[mids], items[mids - 1])
        mids = mids[out_of_order]
        n_right = n_right[out_of_order]
        left = items[concat_ranges(mids - width, np.full(len(mids), width))]
        right = items[concat_ranges(mids, n_right)]
        # Binary search the left run for each right item's position; the left items then fill the gaps in order.
        positions = np.repeat(mids - width, n_right)
        search_size = width + 1
        while search_size > 1 and len(right):
            positions += ~precedes(right, items[positions + (search_size // 2 - 1)]) * (
                search_size // 2
            )
            search_size -= search_size // 2
        # Positions already ascend unless a hash collision corrupted a search; enforce it so no item is lost.
        positions = np.maximum.accumulate(positions) + concat_ranges(0, n_right)
        merged = concat_ranges(mids - width, width + n_right)
        is_gap = np.ones(len(items), bool)
        is_gap[positions] = False
        items[positions], items[merged[is_gap[merged]]] = right, left
        width *= 2
    return items


class SuffixArray(NamedTuple):
    """Start offsets of the sorted suffixes, with a flag for each that differs from its predecessor."""

    starts: np.ndarray
    is_new: np.ndarray
    had_collision: bool


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    groups: np.ndarray,
    base: int = HASH_BASE,
) -> SuffixArray:
    """Sort the suffixes at ``starts`` by their 16-bit group, then by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. If a hash collision leaves adjacent suffixes out of order, the
    sort is retried with byte comparisons, so the result is exact for any ``base``.
    """
    padded = np.append(data, np.zeros(_VERIFY_BATCH_SIZE, np.uint8))
    prefix_len = min(depth, _BUCKET_BYTES)
    prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,))[starts] >> np.uint64(
        64 - 8 * prefix_len
    )
    keys = groups.astype(np.uint64) << np.uint64(8 * _BUCKET_BYTES) | prefixes
    key_order = np.argsort(keys)
    bucketed = starts[key_order]
    keys = keys[key_order]
    is_bucket_start = np.ones(len(starts), bool)
    is_bucket_start[1:] = keys[1:] != keys[:-1]
    bucket_starts = np.flatnonzero(is_bucket_start)
    non_first_idx = np.flatnonzero(~is_bucket_start)
    hashed_lce = PrefixHashes(data, base).extensions
    exact_lce = partial(_exact_extensions, padded)

    def is_less(one: np.ndarray, other: np.ndarray, lce: np.ndarray) -> np.ndarray:
        return (lce < depth) & (padded[one + lce] < padded[other + lce])

    def try_sort(lce_fn: Callable) -> SuffixArray | None:
        sizes = np.diff(bucket_starts, append=len(starts))
        order = _merge_sort(
            bucketed,
            bucket_starts,
            sizes,
            lambda *pair: is_less(*pair, lce_fn(*pair, depth)),
        )
        current = order[non_first_idx]
        previous = order[non_first_idx - 1]
        lce = exact_lce(current, previous, depth)
        if is_less(current, previous, lce).any():
            return None
        is_new = is_bucket_start.copy()
        is_new[non_first_idx] = lce < depth
        return SuffixArray(order, is_new, had_collision=lce_fn is exact_lce)

    return try_sort(hashed_lce) or try_sort(exact_lce)
