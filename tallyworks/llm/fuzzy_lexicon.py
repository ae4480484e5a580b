"""Fuzzy term matching by intersecting Levenshtein automata with a trie."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from tallyworks.llm.ragged import RaggedArray

MAX_EDITS = 2
# Limits words within MAX_EDITS of a term to 31 letters, so automaton states fit in 32 bits.
MAX_TERM_LETTERS = 29


@dataclass
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    most_edits: int = 0
    endings: list[tuple[int, int]] = field(default_factory=list)


class FuzzyLexicon:
    """A trie of ``(term, maximum edit distance)`` entries.

    Each word has an automaton that accepts strings within a bounded number of insertions, deletions
    and substitutions. Its state is one bitset per edit count (Wu and Manber, 1992): bit i is set
    if the word's first i letters are within that many edits of the letters consumed. All automata
    traverse the trie together, and any with no active states is pruned from the current branch.
    """

    def __init__(self, terms: Sequence[tuple[str, int]]):
        self._root = _TrieNode()
        self._letters = sorted({letter for term, _ in terms for letter in term})
        self._longest = max(
            (len(term) + max_edits for term, max_edits in terms), default=0
        )
        for term_id, (term, max_edits) in enumerate(terms):
            if not 0 < len(term) <= MAX_TERM_LETTERS or not 0 <= max_edits <= MAX_EDITS:
                raise ValueError(
                    f"{term!r} needs 1 to {MAX_TERM_LETTERS} letters and 0 to {MAX_EDITS} edits"
                )
            node = self._root
            for letter in term:
                node = node.children.setdefault(letter, _TrieNode())
                node.most_edits = max(node.most_edits, max_edits)
            node.endings.append((term_id, max_edits))

    def matches(self, words: RaggedArray) -> np.ndarray:
        """Match words, given as code points, and return ``(word index, term id, distance)`` rows."""
        eligible = np.flatnonzero(words.lengths <= self._longest)
        words = words.take(eligible)
        letter_masks = self._letter_bits(words)
        accept_mask = np.uint32(1) << words.lengths.astype(np.uint32)
        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]

        results = [np.empty((0, 3), np.int64)]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active, states = stack.pop()
            for term_id, max_edits in node.endings:
                distance = sum(
                    state & accept_mask[active] == 0
                    for state in states[: max_edits + 1]
                )
                matched = np.flatnonzero(distance <= max_edits)
                term_ids = np.full(len(matched), term_id)
                results.append(
                    np.column_stack(
                        [eligible[active[matched]], term_ids, distance[matched]]
                    )
                )
            for letter, child in node.children.items():
                next_states = _read(
                    states[: child.most_edits + 1], letter_masks[letter][active]
                )
                if len(viable := np.flatnonzero(next_states[-1] != 0)):
                    stack.append(
                        (
                            child,
                            active[viable],
                            [state[viable] for state in next_states],
                        )
                    )
        return np.concatenate(results)

    def _letter_bits(self, words: RaggedArray) -> dict[str, np.ndarray]:
        """Build a bitmask per trie letter and word, with bit i set if it is the word's i-th letter."""
        codepoints = [ord(letter) for letter in self._letters]
        letter_ids = np.full(max(codepoints, default=0) + 2, len(codepoints))
        letter_ids[codepoints] = np.arange(len(codepoints))
        masks = np.zeros((len(codepoints) + 1, len(words)), np.uint32)
        flat_idx = (
            letter_ids.take(words.values, mode="clip") * len(words)
            + words.row_numbers()
        )
        np.add.at(
            masks.ravel(), flat_idx, np.uint32(2) << words.places().astype(np.uint32)
        )
        return dict(zip(self._letters, masks))


def _read(states: list[np.ndarray], letter_mask: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one letter, allowing a match, insertion, substitution or deletion."""
    next_states = [(states[0] << 1) & letter_mask]
    for prev_level, state in zip(states, states[1:]):
        next_states.append(
            ((state << 1) & letter_mask)
            | prev_level
            | ((prev_level | next_states[-1]) << 1)
        )
    return next_states
