"""Vectorized word shingling: hashed sets and segment signatures for filtering, exact overlaps for verification."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockledger.llm.buffers import (
    ASCII_LOWER,
    IS_WORD_BYTE,
    binary_array,
    find_runs,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    mix64,
    slice_by_weight,
    text_bytes,
)

_CELLS_PER_BATCH = 1 << 19
# A matrix product processes about this many cells in the time it takes to enumerate one pair.
_CELLS_PER_LISTED_PAIR = 256
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _shingle_windows(
    codes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the word codes at each shingle position and the shingle count per text. Short texts are zero-padded."""
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    padded = np.insert(codes, np.repeat(bounds[1:], width - 1), 0)
    starts = concat_ranges(bounds[:-1] + (width - 1) * np.arange(len(counts)), counts)
    return (padded[shift:][starts] for shift in range(width)), counts


def _run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(values))[offsets])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in 8-byte blocks, and return the hashes with per-text offsets."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = find_runs(IS_WORD_BYTE[data], offsets)
    uint64_view = np.ndarray(
        len(data),
        "<u8",
        np.append(ASCII_LOWER[data], np.zeros(8, np.uint8)),
        strides=(1,),
    )
    n_blocks = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
    n_remaining = np.repeat(ends, n_blocks) - block_starts
    block_hashes = mix64(
        (uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
        + mix64(n_remaining)
    )
    return _run_sums(block_hashes, lengths_to_offsets(n_blocks)), bounds


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles. The words of a shorter text form a single shingle."""
        words_by_position, counts = _shingle_windows(*_word_hashes(texts), width)
        hashes = np.uint64(0)
        offsets = lengths_to_offsets(counts)
        for words in words_by_position:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words
        hashes = mix64(hashes)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        distinct_idx = np.flatnonzero(is_new[:-1])
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        halves = np.column_stack(
            [
                _run_sums(hashes, self.offsets)
                for hashes in (self.hashes, mix64(self.hashes))
            ]
        )
        return binary_array(halves.ravel(), 16 * np.arange(len(self.offsets))).cast(
            pa.binary()
        )


class Signatures(NamedTuple):
    """Subset hashes, each with its set index (``owner``) and segment index."""

    owner: np.ndarray
    segment: np.ndarray
    value: np.ndarray


class Bands:
    """Ranges of set sizes, each of which partitions the shingle hash space into its own number of segments.

    Pairs are matched in the primary band of the larger set, so a set is also indexed in the next band (``as_guest``)
    if a similar set could belong there. A band has 10% more segments than the maximum symmetric difference between
    two similar sets in it.
    """

    def __init__(self, percent: int) -> None:
        self.percent, upper_bounds = percent, [4]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                int(upper_bounds[-1] * max(1.25, (100 / percent) ** 2)) + 1
            )
        self.tops = np.array(upper_bounds)
        self.n_segments = self.max_difference(self.tops, self.tops) * 11 // 10 + 2

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between similar sets of these sizes."""
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def min_matches(self, sizes: np.ndarray, as_guest: bool) -> np.ndarray:
        """Return the minimum number of segments in which a set must match any similar set in the band."""
        band = np.searchsorted(self.tops, sizes) + as_guest
        max_other_sizes = np.minimum(self.tops[band], sizes * 100 // self.percent)
        return self.n_segments[band] - self.max_difference(sizes, max_other_sizes)

    def signatures(
        self, sets: ShingleSets, as_guest: bool, deletions: bool = False
    ) -> Signatures:
        """Return a signature per set and segment or, with ``deletions``, per single-shingle deletion from a segment."""
        sizes = sets.sizes
        primary_band = np.searchsorted(self.tops, sizes)
        eligible = np.flatnonzero(
            sizes * 100 // self.percent > self.tops[primary_band] if as_guest else sizes
        )
        band = primary_band[eligible] + as_guest
        sizes = sizes[eligible]
        hashes = sets.hashes[concat_ranges(sets.offsets[eligible], sizes)]
        n_segments = self.n_segments[band]
        slot_offsets = lengths_to_offsets(n_segments)
        # Segments are hash ranges, so they are contiguous within a sorted set.
        slots = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 31
        slots += np.repeat(slot_offsets[:-1], sizes)
        set_idx = np.repeat(eligible, n_segments)
        segment = concat_ranges(0, n_segments)
        values = _run_sums(
            hashes, lengths_to_offsets(np.bincount(slots, minlength=slot_offsets[-1]))
        )
        values += mix64(np.repeat(band + 1 << 40, n_segments) + segment)
        if deletions:
            return Signatures(set_idx[slots], segment[slots], values[slots] - hashes)
        return Signatures(set_idx, segment, values)


def _assign_shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle id, text index) pairs. Ids encode the exact words rather than a hash."""
    data, offsets = text_bytes(texts)
    word_mask = IS_WORD_BYTE[data]
    starts, ends, bounds = find_runs(word_mask, offsets)
    words = binary_array(
        ASCII_LOWER[data[word_mask]], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes_by_position, counts = _shingle_windows(
        words.indices.to_numpy().astype(np.int64) + 1, bounds, width
    )
    keys = np.zeros(counts.sum(), np.int64)
    key_bound = 1
    n_codes = len(words.dictionary) + 1
    for digits, base in (
        *((codes, n_codes) for codes in codes_by_position),
        (run_indices(counts), len(texts)),
    ):
        if key_bound * base >= 1 << 63:
            keys, key_bound = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * base + digits
        key_bound = key_bound * base
    keys.sort()
    shingles, text_idx = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(texts))
    return np.cumsum(np.diff(shingles, prepend=shingles[:1]) > 0), text_idx


def compute_overlaps(
    texts: pa.Array, width: int, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of the exact shingle intersection and union sizes between two ranges of texts.

    Frequent shingles are counted with a matrix product, and rare ones by enumerating the text pairs that share them.
    """
    shingles, text_idx = _assign_shingle_ids(texts, width)
    sizes = np.bincount(text_idx, minlength=len(texts))
    inverted_indexes = []
    for side in (left, right):
        in_range = (text_idx >= side.start) & (text_idx < side.stop)
        counts = np.bincount(shingles[in_range], minlength=shingles[-1] + 1)
        inverted_indexes.append(
            (text_idx[in_range] - side.start, lengths_to_offsets(counts), counts)
        )
    (rows, row_starts, n_rows), (columns, column_starts, n_columns) = inverted_indexes
    intersections, n_pairs = (
        np.zeros((len(sizes[left]), len(sizes[right])), np.int64),
        n_rows * n_columns,
    )
    is_frequent = n_pairs * _CELLS_PER_LISTED_PAIR > intersections.size

    frequent = np.flatnonzero(is_frequent)
    for batch in slice_by_weight(np.full(len(frequent), len(texts)), _CELLS_PER_BATCH):
        shingle_ids = frequent[batch]
        indicators = [
            np.zeros((height, len(shingle_ids)), np.float32)
            for height in intersections.shape
        ]
        for matrix, (postings, starts, counts) in zip(indicators, inverted_indexes):
            matrix[
                postings[concat_ranges(starts[shingle_ids], counts[shingle_ids])],
                run_indices(counts[shingle_ids]),
            ] = 1
        intersections += (indicators[0] @ indicators[1].T).astype(np.int64)

    rare = np.flatnonzero((n_pairs > 0) & ~is_frequent)
    for batch in slice_by_weight(n_pairs[rare], _CELLS_PER_BATCH):
        shingle_ids = rare[batch]
        shingle = np.repeat(shingle_ids, n_pairs[shingle_ids])
        row, column = np.divmod(
            concat_ranges(0, n_pairs[shingle_ids]), n_columns[shingle]
        )
        cells = (
            rows[row_starts[shingle] + row] * intersections.shape[1]
            + columns[column_starts[shingle] + column]
        )
        intersections += np.bincount(cells, minlength=intersections.size).reshape(
            intersections.shape
        )
    return intersections, sizes[left, None] + sizes[right] - intersections
