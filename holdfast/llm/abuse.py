"""Detect abusive language in a text using lexicon matches weighted by their context."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from holdfast.llm.automaton import LexiconAutomaton, LexiconMatch

_TOKEN_PATTERN = re.compile(r"[\w@$]+|[“”„«»]")
_OPENING_QUOTE_PATTERN = re.compile(r'(?<![^\s(\[:=])"(?=\S)')
_SINGLE_QUOTED_PATTERN = re.compile(
    r"(?<![^\s(\[:])['‘]([^\s'‘’][^'‘’\n]{0,200})['’](?!\w)"
)
# Maps each quotation mark to its closing mark, or to None if it never opens a quote.
_QUOTE_PAIRS = {"“": "”", "„": "“", "«": "»", "”": None, "»": None}
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

# Context cues: words that direct an insult at the reader, and words that report, discuss or
# negate one.
_SECOND_PERSON_WORDS = frozenset("you your yours yourself youre ur".split())
_MENTION_CUE_WORDS = frozenset(
    "said says wrote quoted called calling word words term insult slur means not never".split()
)
_MAX_CUE_DISTANCE = 4
_MAX_QUOTE_TOKENS = 25
_WINDOW_WORDS = 200
_WORD_CACHE_SIZE = 200_000
_AIMED = 2.0
_MENTIONED = 0.3
_QUOTED = 0.1
_PER_EDIT = 0.7


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1, plus a `harmless` allowlist of words that resemble a term."""

    weights: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    max_edits: int = 1

    @classmethod
    def of(cls, entries: Iterable[tuple[str, float | None]], max_edits: int) -> Lexicon:
        """Build a lexicon from (word, weight) pairs. A weight of None marks a word as harmless."""
        weights = dict(entries)
        terms = {word: weight for word, weight in weights.items() if weight is not None}
        return cls(terms, frozenset(weights.keys() - terms.keys()), max_edits)


class AbuseAnalysis(NamedTuple):
    """A text's matched `terms`, direct and quoted hit counts, and scoring features (`evidence`)."""

    terms: list[str]
    n_direct: int
    n_quoted: int
    evidence: tuple[float, ...]


def tokenize_text(text: str) -> list[str]:
    """Split text into lowercase words and quotation marks, converting straight quotes to curly."""
    if '"' in text:
        text = _OPENING_QUOTE_PATTERN.sub("“", text).replace('"', "”")
    if "'" in text or "‘" in text:
        text = _SINGLE_QUOTED_PATTERN.sub(r"“\1”", text)
    return _TOKEN_PATTERN.findall(text.lower())


def undisguised(word: str) -> str:
    """Replace leetspeak digits and symbols with letters, leaving all-digit words unchanged."""
    return (
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_TABLE)
    )


class AbuseAnalyzer:
    """Matches texts against a lexicon. Lookups are cached, so reuse one instance per task."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = LexiconAutomaton(lexicon.weights, lexicon.max_edits)
        self._met: set[str] = set()
        self._matched: dict[str, LexiconMatch] = {}

    def match(self, word: str) -> LexiconMatch | None:
        """Return the lexicon match for `word`, if any, allowing for misspellings and leetspeak."""
        if word in self._lexicon.harmless:
            return None
        return self._automaton.nearest(
            word if word in self._lexicon.weights else undisguised(word)
        )

    def read(self, text: str) -> AbuseAnalysis:
        """Find all lexicon hits and sum their scores. Consecutive repeats of a word count once.

        The features are a bias term followed by the log1p of the total score, the highest window
        score, and the text length in windows, which controls for incidental hits in long texts.
        """
        tokens = tokenize_text(text)
        matches = self._matches(set(tokens))
        positions = (
            [pos for pos, word in enumerate(tokens) if word in matches]
            if matches
            else []
        )
        positions = [
            pos for pos in positions if not pos or tokens[pos - 1] != tokens[pos]
        ]
        context_weights = [_context(tokens, pos) for pos in positions]
        hits = (matches[tokens[pos]] for pos in positions)
        scores = (
            self._lexicon.weights[term] * _PER_EDIT**edits * context_weight
            for (edits, term), context_weight in zip(hits, context_weights)
        )
        cumsum = [0.0, *accumulate(scores)]
        ends = (bisect_left(positions, pos + _WINDOW_WORDS) for pos in positions)
        peak_score = max(
            (cumsum[end] - prefix for end, prefix in zip(ends, cumsum)), default=0.0
        )
        n_direct = sum(context_weight >= 1 for context_weight in context_weights)
        features = 1.0, *map(
            math.log1p, (cumsum[-1], peak_score, len(tokens) / _WINDOW_WORDS)
        )
        terms = sorted({match.term for match in matches.values()})
        return AbuseAnalysis(terms, n_direct, len(positions) - n_direct, features)

    def _matches(self, words: set[str]) -> dict[str, LexiconMatch]:
        """Return the lexicon matches among `words`, running the automaton only on cache misses."""
        if len(self._met) > _WORD_CACHE_SIZE:
            self._met, self._matched = set(), {}
        uncached = words - self._met
        self._met |= uncached
        self._matched |= {
            word: match for word in uncached if (match := self.match(word))
        }
        return {word: self._matched[word] for word in self._matched.keys() & words}


def _context(tokens: Sequence[str], pos: int) -> float:
    """Return the weight multiplier for the hit at `pos`, based on the surrounding tokens."""
    before = tokens[max(pos - _MAX_QUOTE_TOKENS, 0) : pos]
    after = tokens[pos + 1 : pos + 1 + _MAX_QUOTE_TOKENS]
    opening_quote = next(
        (token for token in reversed(before) if token in _QUOTE_PAIRS), None
    )
    closing_quote = next((token for token in after if token in _QUOTE_PAIRS), None)
    if closing_quote and _QUOTE_PAIRS.get(opening_quote) == closing_quote:
        return _QUOTED
    for token in reversed(before[-_MAX_CUE_DISTANCE:]):
        if token in _MENTION_CUE_WORDS:
            return _MENTIONED
        if token in _SECOND_PERSON_WORDS:
            return _AIMED
    return 1.0 if _SECOND_PERSON_WORDS.isdisjoint(after[:_MAX_CUE_DISTANCE]) else _AIMED
