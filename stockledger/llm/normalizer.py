"""SentencePiece text normalization that tracks the source offset of every output byte."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockledger.llm.buffers import lengths_to_offsets, concat_ranges, text_bytes

SPACE = ord(" ")
# SentencePiece's whitespace marker. Normalized text uses a plain space for both the marker and a literal space.
SPACE_SYMBOL = "▁"


class AlignedTexts(NamedTuple):
    """Concatenated texts: their bytes, their boundaries, and the source offset of each byte and each text's end."""

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, indices: np.ndarray) -> AlignedTexts:
        """Return the texts with the bytes at the given sorted indices removed."""
        if not len(indices):
            return self
        offsets = self.offsets - np.searchsorted(indices, self.offsets)
        return AlignedTexts(
            np.delete(self.data, indices),
            offsets,
            np.delete(self.origins, indices),
            self.ends,
        )


class CharacterMap:
    """A model's compiled normalization rules: a double-array trie mapping source bytes to replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self.labels = units & 0x800000FF
        self.values = units & 0x7FFFFFFF
        self.has_leaf = (units & 0x100) > 0
        self.children = (units >> 10) << ((units & 0x200) >> 6)
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def _longest_prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the longest match length (0 if none) and replacement offset for all starts in one trie traversal."""
        lengths = np.zeros_like(starts)
        replacements = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self.children[0])
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            has_edge = self.labels[nodes ^ byte] == byte
            active = active[has_edge]
            next_nodes = (nodes ^ byte)[has_edge]
            depth = depth + 1
            nodes = next_nodes ^ self.children[next_nodes]
            is_match = self.has_leaf[next_nodes]
            lengths[active[is_match]], replacements[active[is_match]] = (
                depth,
                self.values[nodes[is_match]],
            )
            in_bounds = starts[active] + depth < limits[active]
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        return lengths, replacements

    def rewrite(
        self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> AlignedTexts:
        """Apply the longest matching rule at each character from left to right, copying unmatched characters."""
        match_lengths, replacement_offsets = self._longest_prefixes(
            data, starts, offsets[np.searchsorted(offsets, starts, "right")]
        )
        widths = np.diff(starts, append=len(data))
        replacement_lengths = (
            self.terminators[np.searchsorted(self.terminators, replacement_offsets)]
            - replacement_offsets
        )
        lengths = np.where(match_lengths > 0, replacement_lengths, widths)
        n_consumed = 0
        for char_index in np.flatnonzero(match_lengths > widths):
            if char_index >= n_consumed:
                n_consumed = np.searchsorted(
                    starts, starts[char_index] + match_lengths[char_index]
                )
                lengths[char_index + 1 : n_consumed] = 0
        source_indices = concat_ranges(
            np.where(match_lengths > 0, len(data) + replacement_offsets, starts),
            lengths,
        )
        bounds = lengths_to_offsets(lengths)[np.searchsorted(starts, offsets)]
        rewritten = np.concatenate([data, self.replacements])[source_indices]
        return AlignedTexts(rewritten, bounds, np.repeat(starts, lengths), offsets[1:])


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Remove leading spaces and spaces that follow a space from a different source character."""
    spaces = np.flatnonzero(texts.data == SPACE)
    is_text_start = np.isin(spaces, texts.offsets)
    is_run_start = is_text_start | (np.diff(spaces, prepend=-2) > 1)
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    return texts.without(
        spaces[
            is_text_start[run_starts]
            | (texts.origins[spaces] != texts.origins[spaces[run_starts]])
        ]
    )


def _replace_space_symbols(texts: AlignedTexts) -> AlignedTexts:
    first, second, third = SPACE_SYMBOL.encode()
    symbol_starts = np.flatnonzero(texts.data[:-2] == first)
    symbol_starts = symbol_starts[
        (texts.data[symbol_starts + 1] == second)
        & (texts.data[symbol_starts + 2] == third)
    ]
    data = texts.data.copy()
    data[symbol_starts] = SPACE
    return texts._replace(data=data).without((symbol_starts[:, None] + [1, 2]).ravel())


def _trim_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    non_spaces = np.append(-1, np.flatnonzero(texts.data != SPACE))
    stops = np.maximum(
        non_spaces[np.searchsorted(non_spaces, texts.offsets[1:]) - 1] + 1,
        texts.offsets[:-1],
    )
    n_trailing = texts.offsets[1:] - stops
    ends = texts.ends.copy()
    ends[n_trailing > 0] = texts.origins[stops[n_trailing > 0]]
    return texts._replace(ends=ends).without(concat_ranges(stops, n_trailing))


def _add_prefix_space(texts: AlignedTexts) -> AlignedTexts:
    is_nonempty = np.diff(texts.offsets) > 0
    starts = texts.offsets[:-1][is_nonempty]
    origins = np.insert(texts.origins, starts, texts.origins[starts])
    return AlignedTexts(
        np.insert(texts.data, starts, SPACE),
        texts.offsets + lengths_to_offsets(is_nonempty),
        origins,
        texts.ends,
    )


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization settings. Without a character map, every character maps to itself."""

    character_map: CharacterMap | None
    removes_extra_spaces: bool
    adds_prefix: bool

    def normalize(self, texts: pa.Array) -> AlignedTexts:
        """Normalize the texts. The returned ``origins`` and ``ends`` are byte offsets within each source text."""
        data, offsets = text_bytes(texts)
        is_char_start = (data & 0xC0) != 0x80
        is_char_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_char_start)
        if self.character_map:
            aligned = self.character_map.rewrite(data, offsets, starts)
        else:
            aligned = AlignedTexts(
                data, offsets, starts[np.cumsum(is_char_start) - 1], offsets[1:]
            )
        if self.removes_extra_spaces:
            aligned = _trim_trailing_spaces(
                _replace_space_symbols(_collapse_spaces(aligned))
            )
        else:
            aligned = _replace_space_symbols(aligned)
        if self.adds_prefix:
            aligned = _add_prefix_space(aligned)
        origins = aligned.origins - np.repeat(offsets[:-1], np.diff(aligned.offsets))
        return aligned._replace(origins=origins, ends=aligned.ends - offsets[:-1])
