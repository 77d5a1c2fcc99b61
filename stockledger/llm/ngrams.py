"""Vectorized word n-gram hashing that never builds the n-gram strings.

The distinct words in a batch of texts, each wrapped in delimiters, form an Aho-Corasick automaton whose payloads are
each word's CRC-32 and length. A single scan emits the payloads in order. Because the CRC is linear, the CRC of two
space-separated words can be derived from their payloads.
"""

from __future__ import annotations

import zlib
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from stockledger.llm.buffers import lengths_to_offsets, concat_ranges, text_bytes

_SPACE = ord(" ")
# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """The CRC-32 and byte length of every word in a batch, and the boundaries between its texts."""

    crcs: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def scan_words(texts: pa.Array) -> Words:
    """Return each word's CRC-32 and length by scanning the texts with an automaton built from their vocabulary."""
    data, offsets = text_bytes(texts)
    # Decoding as Latin-1 maps each byte to exactly one automaton character.
    normalized = (
        np.insert(data, offsets, _SPACE).tobytes().translate(_NORMALIZATION_TABLE)
    )
    automaton, matches = ahocorasick.Automaton(), ()
    for word in sorted(set(normalized.split())):
        automaton.add_word(
            f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word)
        )
    if len(automaton):
        automaton.make_automaton()
        matches = automaton.iter(normalized.decode("latin-1"))
    ends, payloads = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    bounds = np.searchsorted(ends, offsets + np.arange(len(offsets)), "right")
    return Words(payloads.astype(np.uint32), payloads >> 32, bounds)


def _shift_table(n_bytes: int) -> np.ndarray:
    """Build a lookup table of how each of a CRC's four bytes contributes to the CRC after appending ``n_bytes``."""
    zeros = bytes(n_bytes)
    table = np.zeros((4, 1), np.uint32)
    bit_contributions = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ np.uint32(zlib.crc32(zeros))
    for contribution in bit_contributions.reshape(4, 8).T:
        table = np.hstack([table, table ^ contribution[:, None]])
    return table


class _CrcCombiner:
    """Extends the CRCs of n-grams by a space and a word."""

    def __init__(self, words: Words) -> None:
        lengths = np.flatnonzero(np.bincount(words.lengths))
        self.tables = np.array(
            [_shift_table(length + 1) for length in lengths.tolist()], np.uint32
        ).ravel()
        self.table_of = np.searchsorted(lengths, words.lengths) * 1024
        space_crc = zlib.crc32(b" ")
        space_contributions = [
            zlib.crc32(bytes(length), space_crc) ^ zlib.crc32(bytes(length))
            for length in lengths.tolist()
        ]
        self.spaced = (
            np.array(space_contributions, np.uint32)[self.table_of // 1024] ^ words.crcs
        )

    def append(self, crcs: np.ndarray, word_offset: int) -> np.ndarray:
        """Extend each ``crcs[i]`` with the word at index ``word_offset + i``, stopping at the last word."""
        extended = self.spaced[word_offset:].copy()
        table_offsets = self.table_of[word_offset:]
        for byte_index in range(4):
            extended ^= self.tables[
                table_offsets
                + 256 * byte_index
                + (crcs[: len(extended)] >> 8 * byte_index & 0xFF)
            ]
        return extended


class Features(NamedTuple):
    """The hash bucket of every feature in a batch, the boundaries between its texts, and each text's word count."""

    buckets: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray


def hashed_features(texts: pa.Array, max_words: int, n_buckets: int) -> Features:
    """Hash every n-gram of 1 to ``max_words`` words, joined by single spaces, as CRC-32 modulo ``n_buckets``."""
    words = scan_words(texts)
    n_words = np.diff(words.bounds)
    combiner = _CrcCombiner(words)
    counts = [np.maximum(n_words - word_offset, 0) for word_offset in range(max_words)]
    bounds = lengths_to_offsets(sum(counts))
    buckets = np.empty(bounds[-1], np.uint32)
    write_offsets = bounds[:-1]
    crcs = words.crcs
    for word_offset, count in enumerate(counts):
        crcs = combiner.append(crcs, word_offset) if word_offset else crcs
        buckets[concat_ranges(write_offsets, count)] = (
            crcs[concat_ranges(words.bounds[:-1], count)] % n_buckets
        )
        write_offsets = write_offsets + count
    return Features(buckets, bounds, n_words)
