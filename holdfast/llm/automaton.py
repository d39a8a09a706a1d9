"""Fuzzy matching of words against a lexicon.

The lexicon is stored as a trie, and a Levenshtein automaton traverses all its branches at once. An
NFA state is a trie node plus the number of edits used to reach it, and a DFA state is a set of NFA
states. DFA states and transitions are built lazily and cached, so once the cache is warm a word
costs one lookup per character, and most words reach the dead state after three.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_DEAD_STATE = 0
_LETTERS_PER_EDIT = 4
_MAX_TRANSITIONS = 500_000

# (trie node, edits used, next character required to complete a transposition or "" if none)
_NfaState = tuple[int, int, str]


class LexiconMatch(NamedTuple):
    """A lexicon term and its edit distance from the matched word."""

    edits: int
    term: str


class LexiconAutomaton:
    """Finds the nearest term, counting insertions, deletions, substitutions and transpositions.

    Terms of at least five characters allow one edit and terms of at least nine allow two, capped at
    `max_edits`.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._terms: dict[int, tuple[str, int]] = {}
        for term in filter(None, terms):
            self._add(term, min(max_edits, (len(term) - 1) // _LETTERS_PER_EDIT))
        self._forget()

    def nearest(self, word: str) -> LexiconMatch | None:
        """Return the match with the fewest edits, breaking ties alphabetically, or None."""
        if self._learned > _MAX_TRANSITIONS:
            self._forget()
        state = self._start
        transitions = self._transitions
        for char in word:
            next_state = transitions[state].get(char)
            state = self._advance(state, char) if next_state is None else next_state
            if state == _DEAD_STATE:
                return None
        return self._matches[state]

    def _add(self, term: str, edit_budget: int) -> None:
        path = [0]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budgets.append(0)
        for node in path:
            self._budgets[node] = max(self._budgets[node], edit_budget)
        self._terms[path[-1]] = term, edit_budget

    def _forget(self) -> None:
        """Reset the DFA state cache, which bounds memory regardless of alphabet size."""
        self._numbers: dict[frozenset[_NfaState], int] = {}
        self._states: list[frozenset[_NfaState]] = []
        self._transitions: list[dict[str, int]] = []
        self._matches: list[LexiconMatch | None] = []
        self._learned = 0
        self._state([])
        self._start = self._state([(0, 0, "")])

    def _advance(self, state: int, char: str) -> int:
        successors: list[_NfaState] = []
        for node, edits, swap_char in self._states[state]:
            if swap_char:
                successors += [(node, edits, "")] if char == swap_char else []
                continue
            successors.append((node, edits + 1, ""))
            for expected, child in self._children[node].items():
                successors.append((child, edits + (char != expected), ""))
                if char in self._children[child]:
                    successors.append(
                        (self._children[child][char], edits + 1, expected)
                    )
        self._learned += 1
        next_state = self._transitions[state][char] = self._state(successors)
        return next_state

    def _state(self, pending: list[_NfaState]) -> int:
        """Get or create the DFA state id for the epsilon closure (deletions) of `pending`."""
        closure = set()
        while pending:
            node, edits, swap_char = nfa_state = pending.pop()
            if edits <= self._budgets[node] and nfa_state not in closure:
                closure.add(nfa_state)
                if not swap_char and edits < self._budgets[node]:
                    pending += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        nfa_states = frozenset(closure)
        if nfa_states not in self._numbers:
            self._numbers[nfa_states] = len(self._states)
            self._states.append(nfa_states)
            self._transitions.append({})
            self._matches.append(min(self._accepted(nfa_states), default=None))
        return self._numbers[nfa_states]

    def _accepted(self, nfa_states: frozenset[_NfaState]) -> Iterable[LexiconMatch]:
        for node, edits, swap_char in nfa_states:
            term, edit_budget = self._terms.get(node, ("", -1))
            if edits <= edit_budget and not swap_char:
                yield LexiconMatch(edits, term)
