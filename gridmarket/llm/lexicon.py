"""A trie-based lexicon that uses Levenshtein automata for fuzzy matching of misspelled terms."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

from gridmarket.llm.batches import expand_counts

MAX_TERM_LENGTH = 40
STEM_MARKER = "-"

_MAX_EDITS = 2
_ONE = np.uint64(1)


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Stems and short terms must match exactly to avoid false positives."""
    return (
        0
        if term.endswith(STEM_MARKER) or len(term) < 5
        else 1 if len(term) < 9 else _MAX_EDITS
    )


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    most_edits: int = (
        0  # Maximum edit distance allowed by any term in this node's subtree.
    )


class Lexicon:
    """A set of whole-word terms and stems. A stem such as ``idiot-`` matches every word with that prefix."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.terms = tuple(sorted(set(terms)))
        self._root = _Node()
        for term in self.terms:
            if not 0 < len(term.removesuffix(STEM_MARKER)) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"A term needs 1 to {MAX_TERM_LENGTH} characters, got {term!r}"
                )
            node = self._root
            for letter in term.removesuffix(STEM_MARKER):
                node = node.children.setdefault(letter, _Node())
                node.most_edits = max(node.most_edits, max_edit_distance(term))
            node.terms.append(term)
        self._alphabet = {
            letter: index
            for index, letter in enumerate(sorted(set("".join(self.terms))))
        }

    def match(self, words: Sequence[str]) -> list[tuple[str, int] | None]:
        """For each word, return ``(term, edits)`` for the closest term within its allowed edit distance, or ``None``.

        An edit is an insertion, deletion, substitution or transposition of adjacent letters. Each word has a
        bit-parallel automaton in which bit ``i`` of state row ``e`` is set if the current trie path is within ``e``
        edits of the word's first ``i`` letters. All automata traverse the trie together, and each is pruned from a
        branch as soon as its state is empty.
        """
        if not words or not self.terms:
            return [None] * len(words)
        # Truncation cannot change the result: a word of this length is already too long to match any whole-word term.
        truncated_words = [word[: MAX_TERM_LENGTH + _MAX_EDITS + 1] for word in words]
        lengths = np.array([len(word) for word in truncated_words])
        letter_masks = self._letter_places(truncated_words, lengths)
        accept_masks = _ONE << lengths.astype(np.uint64)
        best_terms = np.full(len(words), None)
        best_edits = np.full(len(words), _MAX_EDITS + 1)

        initial_state = np.repeat(
            np.uint64([[(2 << edits) - 1] for edits in range(_MAX_EDITS + 1)]),
            len(words),
            axis=1,
        )
        stack = [
            (
                self._root,
                np.arange(len(words)),
                initial_state,
                np.zeros_like(initial_state),
            )
        ]
        while stack:
            node, word_idx, state, swaps = stack.pop()
            for term in node.terms:
                accepted = (
                    state
                    if term.endswith(STEM_MARKER)
                    else state & accept_masks[word_idx]
                )
                edits = (accepted == 0).sum(axis=0)
                is_better = (edits <= max_edit_distance(term)) & (
                    edits < best_edits[word_idx]
                )
                best_terms[word_idx[is_better]], best_edits[word_idx[is_better]] = (
                    term,
                    edits[is_better],
                )
            for letter, child in node.children.items():
                n_rows = child.most_edits + 1
                next_state, next_swaps = _advance_automata(
                    state[:n_rows],
                    swaps[:n_rows],
                    letter_masks[self._alphabet[letter]][word_idx],
                )
                if len(active := np.flatnonzero(next_state[-1] | next_swaps[-1])):
                    stack.append(
                        (
                            child,
                            word_idx[active],
                            next_state[:, active],
                            next_swaps[:, active],
                        )
                    )
        return [
            term and (term, edits)
            for term, edits in zip(
                best_terms.tolist(), best_edits.tolist(), strict=True
            )
        ]

    def _letter_places(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask per alphabet letter and word, with bit ``i + 1`` set if the word has that letter at index ``i``."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        alphabet = np.array([ord(letter) for letter in self._alphabet])
        letter_idx = np.searchsorted(alphabet, code_points) % len(alphabet)
        in_alphabet = alphabet[letter_idx] == code_points
        word_idx, positions = expand_counts(lengths)
        masks = np.zeros((len(alphabet), len(words)), np.uint64)
        np.add.at(
            masks.ravel(),
            (letter_idx * len(words) + word_idx)[in_alphabet],
            _ONE << (positions[in_alphabet] + 1).astype(np.uint64),
        )
        return masks


def _advance_automata(
    state: np.ndarray, swaps: np.ndarray, letter_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automata by one letter. ``swaps`` holds the states awaiting the second letter of a transposition."""
    next_state = (state << _ONE) & letter_masks
    next_swaps = np.zeros_like(state)
    for edits in range(1, len(state)):
        prev_row = state[edits - 1]
        next_state[edits] |= (
            prev_row
            | (prev_row | next_state[edits - 1]) << _ONE
            | swaps[edits] & letter_masks << _ONE
        )
        next_swaps[edits] = prev_row << np.uint64(2) & letter_masks
    return next_state, next_swaps
