"""Vectorized exact and fuzzy matching of words against a lexicon."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockledger.llm.buffers import lengths_to_offsets, text_bytes

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1
_NO_PENDING_CHAR = -1
_MAX_TRANSITIONS = 1 << 24


class Term(NamedTuple):
    """A lowercase word that matches within ``max_edits`` insertions, deletions, substitutions or transpositions."""

    text: str
    weight: float
    max_edits: int = 0


@dataclass
class _TrieNode:
    """A trie node. ``max_edits`` is the largest edit distance allowed by any term in its subtree."""

    children: dict[int, int] = field(default_factory=dict)
    term: int = NO_TERM
    max_edits: int = 0


class Matcher:
    """The intersection of a Levenshtein automaton with the trie of a lexicon.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit count. Midway
    through a transposition, a node also tracks the pending character. States are built lazily and cached in a
    transition table, so a previously seen prefix costs one lookup per character.
    """

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms, self.nodes = terms, [_TrieNode()]
        alphabet = sorted({ord(character) for term in terms for character in term.text})
        # Characters that appear in no term are equivalent, so they all map to symbol 0.
        self.symbols = np.zeros(0x110000, np.int32)
        self.n_symbols = len(alphabet) + 1
        self.symbols[alphabet] = np.arange(1, self.n_symbols)
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def _insert(self, term_id: int, term: Term) -> None:
        path = [self.nodes[0]]
        for character in term.text:
            child = path[-1].children.setdefault(
                int(self.symbols[ord(character)]), len(self.nodes)
            )
            if child == len(self.nodes):
                self.nodes.append(_TrieNode())
            path.append(self.nodes[child])
        path[-1].term = term_id
        for node in path:
            node.max_edits = max(node.max_edits, term.max_edits)

    def _forget_states(self) -> None:
        self.states, self.numbers, self.outcomes = [], {}, []
        self.transitions = np.full((1024, self.n_symbols), _UNKNOWN, np.int32)
        self._state([])
        self._state([(0, _NO_PENDING_CHAR, 0)])

    def _state(self, candidates: list[tuple[int, int, int]]) -> int:
        """Return the state ID for these (node, pending character, edits) tuples and their closure under deletions."""
        min_edits: dict[tuple[int, int], int] = {}
        for node_id, pending, edits in candidates:
            node = self.nodes[node_id]
            if edits < min_edits.get((node_id, pending), node.max_edits + 1):
                min_edits[node_id, pending] = edits
                if edits < node.max_edits and pending == _NO_PENDING_CHAR:
                    candidates.extend(
                        (child, pending, edits + 1) for child in node.children.values()
                    )
        state = tuple(sorted((*key, edits) for key, edits in min_edits.items()))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            matches = [
                (edits, self.nodes[node_id].term)
                for node_id, pending, edits in state
                if pending == _NO_PENDING_CHAR
            ]
            self.outcomes.append(self._best(matches))
            if len(self.states) > len(self.transitions):
                self.transitions = np.vstack(
                    [self.transitions, np.full_like(self.transitions, _UNKNOWN)]
                )
        return self.numbers[state]

    def _best(self, matches: list[tuple[int, int]]) -> tuple[int, int]:
        """Return the closest term's index and edit distance, breaking ties by highest weight, then lowest index."""
        ranked = [
            (edits, -self.terms[term_id].weight, term_id)
            for edits, term_id in matches
            if term_id != NO_TERM and edits <= self.terms[term_id].max_edits
        ]
        edits, _, term_id = min(ranked, default=(0, 0, NO_TERM))
        return term_id, edits

    def _step(self, state_id: int, symbol: int) -> int:
        candidates = []
        for node_id, pending, edits in self.states[state_id]:
            node = self.nodes[node_id]
            if pending != _NO_PENDING_CHAR:
                candidates += [(node_id, _NO_PENDING_CHAR, edits)] * (pending == symbol)
            elif edits < node.max_edits:
                candidates.append((node_id, pending, edits + 1))
                for edge_symbol, child in node.children.items():
                    candidates.append((child, pending, edits + (edge_symbol != symbol)))
                    if symbol in self.nodes[child].children:
                        candidates.append(
                            (self.nodes[child].children[symbol], edge_symbol, edits + 1)
                        )
            elif symbol in node.children:
                candidates.append((node.children[symbol], pending, edits))
        return self._state(candidates)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (or ``NO_TERM``) and the edit distance to that term."""
        if self.transitions.size > _MAX_TRANSITIONS:
            self._forget_states()
        symbols = self.symbols[
            np.frombuffer(
                text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
            )
        ]
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)
        states = np.full(len(words), _START)
        active, depth = np.flatnonzero(lengths), 0
        while len(active):
            cells = states[active] * self.n_symbols + symbols[starts[active] + depth]
            for cell in np.unique(
                cells[self.transitions.ravel()[cells] == _UNKNOWN]
            ).tolist():
                next_state = self._step(*divmod(cell, self.n_symbols))
                self.transitions.ravel()[cell] = next_state
            states[active], depth = self.transitions.ravel()[cells], depth + 1
            active = active[(states[active] != _DEAD) & (lengths[active] > depth)]
        final_states, inverse = np.unique(states, return_inverse=True)
        return tuple(
            np.array([self.outcomes[state] for state in final_states], np.int64)
            .reshape(-1, 2)[inverse]
            .T
        )
