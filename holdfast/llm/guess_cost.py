"""Estimate the number of guesses needed to crack a password by pattern matching (Wheeler, 2016).

Matchers generate candidate segments: ranked words, dates, repeats, keyboard walks and alphabet
sequences. Unmatched substrings are scored as brute force. Dynamic programming finds the
minimum-cost segmentation. Words and repeated units may have any length. Candidates are streamed
during the scan, so a long value needs little more memory than three numbers per character.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import copy
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import ahocorasick

# Well-known weak passwords and placeholders, most likely first.
COMMON_PASSWORDS = """
    password admin secret changeme example test default letmein welcome login root user guest pass
    token key api your my here none null true false redacted hidden required dummy sample
    placeholder iloveyou monkey dragon master hello sunshine princess football baseball shadow
    superman trustno hunter summer winter spring autumn love
""".split()

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (plain, shifted, indent) in enumerate(_KEYBOARD_ROWS)
    for keys in (plain, shifted)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_DATE_PATTERNS = [
    (re.compile(f"(?=({'[-./_]?'.join(parts)}))", re.ASCII), guesses)
    for parts, guesses in (
        ([_YEAR], 120),
        ([_YEAR, _MONTH, _DAY], 120 * 365),
        ([_DAY, _MONTH, rf"(?:{_YEAR}|\d\d)"], 120 * 365),
        ([_MONTH, _DAY, rf"(?:{_YEAR}|\d\d)"], 120 * 365),
    )
]
# Regexes match repeated units up to this length; `_find_long_repeats` handles longer ones.
_MAX_SHORT_UNIT_LENGTH = 24
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{_MAX_SHORT_UNIT_LENGTH}}}{lazy})\1", re.DOTALL)
    for lazy in ("?", "")
]
_SEPARATORS = " ._-"
_SEGMENT_COST = math.log10(4)


class Segment(NamedTuple):
    """A span of a value, its matched pattern, and its cost in log10 guesses."""

    start: int
    end: int
    pattern: str
    cost: float


# A run of a repeated substring, as (start, end, repeated unit).
_Repeat = tuple[int, int, str]


class GuessModel:
    """A guess estimator whose dictionary ranks common passwords first, then `words` in order."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked_words = dict.fromkeys(chain(COMMON_PASSWORDS, words))
        self._dictionaries = [
            _automaton({word: rank for rank, word in enumerate(ranked_words, 1)})
        ]

    def knowing(self, ranks: Mapping[str, int]) -> GuessModel:
        """Return a copy of this model with an additional dictionary of ranked words."""
        extended = copy(self)
        extended._dictionaries = list(
            filter(len, [*self._dictionaries, _automaton(ranks)])
        )
        return extended

    def segments(
        self, value: str, unit_costs: dict[str, float] | None = None
    ) -> list[Segment]:
        """Return the minimum-cost segmentation, with a per-segment penalty for pattern choice.

        `unit_costs` caches the costs of repeated units, which are segmented recursively.
        """
        candidates = self.proposals(value, unit_costs)
        candidates_by_end = defaultdict(list)
        char_cost = brute_force_cost(value)
        next_candidate = next(candidates, None)
        min_costs = array("d", [0])
        starts = array("q", [0])
        patterns = [""]
        brute_start = 0
        for end in range(1, len(value) + 1):
            while next_candidate and _discovery_position(next_candidate) <= end:
                candidates_by_end[next_candidate.end].append(next_candidate)
                next_candidate = next(candidates, None)
            if (
                min_costs[end - 1]
                < min_costs[brute_start] + (end - 1 - brute_start) * char_cost
            ):
                brute_start = end - 1
            best = Segment(brute_start, end, "brute", (end - brute_start) * char_cost)
            if end in candidates_by_end:
                best = min(
                    best,
                    *candidates_by_end.pop(end),
                    key=lambda s: min_costs[s.start] + s.cost,
                )
            min_costs.append(min_costs[best.start] + best.cost + _SEGMENT_COST)
            starts.append(best.start)
            patterns.append(best.pattern)
        selected, end = [], len(value)
        while end:
            start = starts[end]
            cost = min_costs[end] - min_costs[start] - _SEGMENT_COST
            selected.append(Segment(start, end, patterns[end], cost))
            end = start
        return selected[::-1]

    def proposals(
        self, value: str, unit_costs: dict | None = None
    ) -> Iterator[Segment]:
        """Return an iterator over the candidate segments from all matchers, left to right."""
        unit_costs = {} if unit_costs is None else unit_costs
        variants = (_lower_preserving_length(value), 1), (normalize_leetspeak(value), 4)
        levels = range((len(value) // _MAX_SHORT_UNIT_LENGTH).bit_length())
        repeats = [_find_short_repeats(value, pattern) for pattern in _REPEAT_PATTERNS]
        repeats += [
            _find_long_repeats(value, _MAX_SHORT_UNIT_LENGTH // 2 << level)
            for level in levels
        ]
        return heapq.merge(
            *(
                _words(value, *variant, automaton)
                for variant in variants
                for automaton in self._dictionaries
            ),
            _find_walks(
                value,
                "keyboard",
                _keyboard_step,
                len(_KEY_POSITIONS) / 2,
                len(_ADJACENT_KEY_OFFSETS),
            ),
            _find_walks(value, "sequence", _alphabet_step, 36, 2),
            _matches(
                value, "separator", re.compile(f"([{_SEPARATORS}])"), len(_SEPARATORS)
            ),
            *(_matches(value, "date", *date) for date in _DATE_PATTERNS),
            *(self._priced(matches, unit_costs) for matches in repeats),
            key=_discovery_position,
        )

    def _priced(
        self, repeats: Iterable[_Repeat], unit_costs: dict
    ) -> Iterator[Segment]:
        for start, end, unit in repeats:
            if unit not in unit_costs:
                unit_costs[unit] = total_cost(self.segments(unit, unit_costs))
            repeat_count = (end - start) // len(unit)
            yield Segment(
                start, end, "repeat", unit_costs[unit] + math.log10(repeat_count)
            )


def normalize_leetspeak(value: str) -> str:
    """Lowercase the value and replace leetspeak digits and symbols with letters."""
    return _lower_preserving_length(value).translate(_LEETSPEAK_TABLE)


def total_cost(segments: Iterable[Segment]) -> float:
    """Return the total cost of a segmentation in log10 guesses."""
    return math.fsum(segment.cost + _SEGMENT_COST for segment in segments)


def brute_force_cost(value: str) -> float:
    """Return log10 of the size of the smallest standard character set that covers `value`."""
    char_classes = (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9a-zA-Z]", 33))
    size = sum(size for pattern, size in char_classes if re.search(pattern, value))
    is_hex = re.fullmatch("[0-9a-f]*|[0-9A-F]*", value)
    return math.log10(max(min(size, 16) if is_hex else size, 1))


def _discovery_position(segment: Segment) -> int:
    """Return the merge key: word matches are ordered by end offset, all others by start offset."""
    return segment.end if segment.pattern == "word" else segment.start


def _lower_preserving_length(value: str) -> str:
    """Lowercase without shifting offsets by replacing the only character that would expand."""
    return value.replace("İ", "I").lower()


def _automaton(ranks: Mapping[str, int]) -> ahocorasick.Automaton:
    """Build an automaton mapping words of 2+ characters, also reversed, to (guesses, length)."""
    automaton = ahocorasick.Automaton()
    for word, rank in ranks.items():
        for variant, guesses in (
            ((word, rank), (word[::-1], 2 * rank)) if len(word) > 1 else ()
        ):
            entry = guesses, len(word)
            automaton.add_word(variant, min(entry, automaton.get(variant, entry)))
    automaton.make_automaton()
    return automaton


def _words(
    value: str, normalized: str, multiplier: int, automaton: ahocorasick.Automaton
) -> Iterator[Segment]:
    for last_index, (guesses, length) in automaton.iter(normalized):
        start = last_index + 1 - length
        end = last_index + 1
        cost = math.log10(guesses * multiplier * _count_case_variants(value[start:end]))
        yield Segment(start, end, "word", cost)


def _matches(
    value: str, name: str, pattern: re.Pattern, guesses: int
) -> Iterator[Segment]:
    return (
        Segment(*match.span(1), name, math.log10(guesses))
        for match in pattern.finditer(value)
    )


def _find_repeat_end(value: str, start: int, unit: str) -> int:
    while value.startswith(unit, start):
        start += len(unit)
    return start


def _find_short_repeats(value: str, pattern: re.Pattern) -> Iterator[_Repeat]:
    end = 0
    while match := pattern.search(value, end):
        end = _find_repeat_end(value, match.start(), match[1])
        yield match.start(), end, match[1]


def _find_long_repeats(value: str, block_size: int) -> Iterator[_Repeat]:
    """Find repeated units 2-4 blocks long. Each has a full block that recurs one unit later."""
    covered_end = 0
    for start in range(0, len(value), block_size):
        next_start = value.find(
            value[start : start + block_size],
            start + 2 * block_size + 1,
            start + 5 * block_size,
        )
        if next_start < 0 or start < covered_end:
            continue
        while start > covered_end and value[start - 1] == value[next_start - 1]:
            start, next_start = start - 1, next_start - 1
        unit = value[start:next_start]
        if (end := _find_repeat_end(value, next_start, unit)) > next_start:
            covered_end = end
            if unit not in (unit + unit)[1:-1]:
                yield start, end, unit


def _count_case_variants(word: str) -> int:
    upper = sum(map(str.isupper, word))
    lower = sum(map(str.islower, word))
    if upper == 0:
        return 1
    if lower == 0 or word.istitle():
        return 2
    return sum(
        math.comb(upper + lower, count) for count in range(min(upper, lower) + 1)
    )


def _keyboard_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    offset = (
        _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0],
        _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1],
    )
    return offset if offset in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(first: str, second: str) -> int | None:
    offset = ord(second) - ord(first)
    return offset if abs(offset) == 1 else None


def _find_walks(
    value: str,
    pattern: str,
    step_fn: Callable[[str, str], object],
    n_starts: float,
    n_directions: int,
) -> Iterator[Segment]:
    """Yield maximal runs of adjacent keys or characters. Each direction change adds to the cost."""
    start = 0
    for is_walk, run in groupby((step_fn(*pair) for pair in pairwise(value)), key=bool):
        steps = list(run)
        if is_walk and len(steps) >= 2:
            n_straight_runs = sum(1 for _ in groupby(steps))
            cost = math.log10(n_starts * len(steps)) + n_straight_runs * math.log10(
                n_directions
            )
            yield Segment(start, start + len(steps) + 1, pattern, cost)
        start += len(steps)
