"""Fuzzy matching of words against a lexicon by Levenshtein distance."""

from __future__ import annotations

from collections.abc import Sequence

# A term ending in this wildcard is a prefix pattern: it matches every longer word with that prefix.
SUFFIX_WILDCARD = "-"

_DEAD_STATE = 0


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term: 0 for prefix patterns and short terms, to avoid false positives."""
    return (
        0
        if len(term) < 4 or term.endswith(SUFFIX_WILDCARD)
        else 1 if len(term) < 7 else 2
    )


class LexiconAutomaton:
    """A Levenshtein automaton intersected with a lexicon trie.

    A position is a (trie node, edit count) pair, and a state is the set of positions reachable with the input read
    so far. States and transitions are built lazily and cached, after which matching a word costs one lookup per
    character, regardless of lexicon size. Most words reach the dead state after a few characters.
    """

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._term_at: dict[int, tuple[int, int]] = {}
        for term_idx, term in enumerate(terms):
            self._add(term_idx, term)
        self._numbers: dict[frozenset, int] = {}
        self._positions: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._accepted: list[tuple[tuple[int, int], ...]] = []
        self._state([])
        self._start = self._state([(0, 0)])

    def __len__(self) -> int:
        """Return the number of states built so far."""
        return len(self._positions)

    def matches(self, word: str) -> tuple[tuple[int, int], ...]:
        """Return (term index, edit distance) for every term within its ``max_edit_distance`` of the word."""
        state, transitions = self._start, self._moves
        for char in word:
            next_state = transitions[state].get(char)
            if next_state is None:
                next_state = transitions[state][char] = self._step(state, char)
            if next_state == _DEAD_STATE:
                return ()
            state = next_state
        return self._accepted[state]

    def _add(self, term_idx: int, term: str) -> None:
        """Insert a term into the trie. Each node's edit budget is the maximum over the terms in its subtree."""
        node, budget = 0, max_edit_distance(term)
        self._budgets[0] = max(self._budgets[0], budget)
        for char in term:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
            node = self._children[node][char]
            self._budgets[node] = max(self._budgets[node], budget)
        self._term_at[node] = term_idx, budget
        if term.endswith(SUFFIX_WILDCARD):
            self._children[node][SUFFIX_WILDCARD] = node

    def _step(self, state: int, char: str) -> int:
        """Compute the next state by consuming ``char`` as a match, a substitution or an insertion."""
        next_positions = []
        for node, edits in self._positions[state]:
            children = self._children[node]
            next_positions += [
                (children[edge], edits)
                for edge in (char, SUFFIX_WILDCARD)
                if edge in children
            ]
            if edits < self._budgets[node]:
                next_positions += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        return self._state(next_positions)

    def _state(self, pending: list[tuple[int, int]]) -> int:
        """Get or create the state for the given positions and all positions reachable from them by deletions."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if edits < self._budgets[node]:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        positions = frozenset(min_edits.items())
        if positions not in self._numbers:
            self._numbers[positions] = len(self._positions)
            self._positions.append(positions)
            self._moves.append({})
            terminals = (
                (*self._term_at[node], edits)
                for node, edits in min_edits.items()
                if node in self._term_at
            )
            self._accepted.append(
                tuple(
                    sorted(
                        (idx, edits)
                        for idx, budget, edits in terminals
                        if edits <= budget
                    )
                )
            )
        return self._numbers[positions]
