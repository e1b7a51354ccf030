"""Estimate the number of guesses needed to crack a password by an attacker who knows common patterns.

The value is matched against dictionary words, dates, repeats, sequences and keyboard walks. Dynamic programming then
finds the minimum-cost segmentation into those matches and brute-force spans (based on Wheeler, "zxcvbn: low-budget
password strength estimation", 2016). Costs are log10 guess counts, so they are additive. Time and memory are linear
in the input length, with memory at about 20 bytes per character.
"""

from __future__ import annotations

import heapq
import math
import re
import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

# Documentation placeholders, common passwords and password fragments, ordered from most to least likely.
COMMON_WORDS = """
password secret token test example changeme admin your my the here key api access auth user pass passwd default dummy
sample placeholder redacted none null true false string value todo insert enter replace change me this is not a to
real fake goes foo bar baz demo temp root guest login hidden required optional undefined private public client app
dev prod local db super top new old get read from env config name id letmein welcome monkey dragon master hello world
love iloveyou sunshine princess football baseball soccer hockey shadow superman batman trustno freedom whatever starwars
computer internet summer winter spring autumn flower cookie cheese orange banana apple pepper ginger hunter killer
ranger tigger buster charlie michael jessica ashley daniel thomas robert jordan andrew matthew jennifer michelle
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the row above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for layer in (_KEYBOARD_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(layer)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Normalize uppercase and leetspeak to lowercase letters. "1" can mean "i" or "l", so all three map to "i".
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "l4@31!05$7",
    string.ascii_lowercase.replace("l", "i") + "iaaeiiosst",
)
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
_OTHER_ALPHABET_SIZE = 100
# Cost of each separator that may follow a word. A space is free because an attacker tries it first.
_SEPARATOR_COSTS = {" ": 0.0} | dict.fromkeys("_-.!?", math.log10(6))

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_NUM_YEARS = 200
# Maps each date regex to the number of dates it covers. The lookahead allows overlapping matches.
_DATE_PATTERN_GUESSES = {f"(?=({_YEAR}))": _NUM_YEARS} | {
    rf"(?=({first}([-/._]?){second}\2{third}))": 366 * _NUM_YEARS
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
}
# A regex finds repeated units of up to twice this length. Longer units are found via recurring substrings (anchors).
_ANCHOR_LENGTH = 16
_SHORT_REPEAT = re.compile(rf"(.{{1,{2 * _ANCHOR_LENGTH}}}?)\1++", re.DOTALL)
_PATTERNS = ("brute_force", "word", "date", "repeat", "sequence", "keyboard_walk")
_MIN_RUN_LENGTH = 3
# Cost of guessing the next segment's pattern type. Waived after a word plus separator, which implies another word.
_SEGMENT_PENALTY = math.log10(6)


class Segment(NamedTuple):
    """The span ``[start, end)`` of a value, with its pattern type and cost in log10 guesses."""

    pattern: str
    start: int
    end: int
    cost: float


def build_word_ranks(*dictionaries: Sequence[str]) -> dict[str, int]:
    """Map each word to its best 1-based rank in any dictionary. Non-word prefixes map to 0 so that lookups continue."""
    ranked_words = sorted(
        (rank, word.translate(_LEET_TRANSLATION))
        for words in dictionaries
        for rank, word in enumerate(words, 1)
    )
    prefixes = {
        word[:length]: 0 for _, word in ranked_words for length in range(1, len(word))
    }
    return prefixes | {word: rank for rank, word in reversed(ranked_words)}


def guess_cost(value: str, ranks: dict[str, int]) -> tuple[float, Iterator[Segment]]:
    """Return the minimum total cost of a value and its optimal segmentation. An empty value has cost 0 and no segments."""
    cost_per_char = brute_force_cost(value)
    size = len(value) + 1
    # min_costs[n] is the minimum cost of the first n characters; starts[n] and patterns[n] describe the last segment.
    # The best start of a brute-force span is independent of its end, so only one start needs to be tracked.
    min_costs = array("d", [math.inf]) * size
    starts = array("i", [0]) * size
    patterns = bytearray(size)
    min_costs[0], brute_force_start, matches = (
        -_SEGMENT_PENALTY,
        0,
        find_pattern_matches(value, ranks),
    )
    segment = next(matches, None)
    for end in range(1, size):
        while segment and segment.start < end:
            if (
                total := min_costs[segment.start] + _SEGMENT_PENALTY + segment.cost
            ) < min_costs[segment.end]:
                min_costs[segment.end], starts[segment.end] = total, segment.start
                patterns[segment.end] = _PATTERNS.index(segment.pattern)
            segment = next(matches, None)
        brute_force_total = (
            min_costs[brute_force_start] + (end - brute_force_start) * cost_per_char
        )
        if brute_force_total + _SEGMENT_PENALTY <= min_costs[end]:
            min_costs[end], starts[end], patterns[end] = (
                brute_force_total + _SEGMENT_PENALTY,
                brute_force_start,
                0,
            )
        elif min_costs[end] < brute_force_total:
            brute_force_start = end
    boundaries = array("i", [len(value)])
    while boundaries[-1]:
        boundaries.append(starts[boundaries[-1]])
    segments = (
        Segment(
            _PATTERNS[patterns[end]],
            start,
            end,
            min_costs[end] - min_costs[start] - _SEGMENT_PENALTY,
        )
        for start, end in pairwise(reversed(boundaries))
    )
    return max(min_costs[-1], 0.0), segments


def brute_force_cost(value: str) -> float:
    """Return the per-character brute-force cost over the union of the alphabets used in the value."""
    unique_chars = set(value)
    alphabet_size = sum(
        len(alphabet)
        for alphabet in _ALPHABETS
        if not unique_chars.isdisjoint(alphabet)
    )
    return math.log10(
        max(
            alphabet_size
            + _OTHER_ALPHABET_SIZE * bool(unique_chars.difference(*_ALPHABETS)),
            1,
        )
    )


def find_pattern_matches(value: str, ranks: dict[str, int]) -> Iterator[Segment]:
    """Return all pattern matches in a value, ordered by start position. Matches may overlap."""
    dates = [
        _match_dates(value, pattern, num_guesses)
        for pattern, num_guesses in _DATE_PATTERN_GUESSES.items()
    ]
    repeats = [
        _match_repeats(value, spans, ranks)
        for spans in (_find_short_repeats(value), _find_long_repeats(value))
    ]
    match_iterators = (
        _words(value, ranks),
        *dates,
        *repeats,
        _match_sequences(value),
        _match_keyboard_walks(value),
    )
    return heapq.merge(*match_iterators, key=lambda segment: segment.start)


def _words(value: str, ranks: dict[str, int]) -> Iterator[Segment]:
    normalized = value.translate(_LEET_TRANSLATION)
    for start in range(len(value)):
        end = start + 1
        while (
            end <= len(value) and (rank := ranks.get(normalized[start:end])) is not None
        ):
            if rank:
                cost = math.log10(rank) + _variation_cost(value[start:end])
                yield Segment("word", start, end, cost)
                if (separator := value[end : end + 1]) in _SEPARATOR_COSTS:
                    yield Segment(
                        "word",
                        start,
                        end + 1,
                        cost + _SEPARATOR_COSTS[separator] - _SEGMENT_PENALTY,
                    )
            end += 1


def _match_dates(value: str, pattern: str, num_guesses: int) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), math.log10(num_guesses))
        for match in re.finditer(pattern, value)
    )


def _match_repeats(
    value: str, spans: Iterator[tuple[int, int, int]], ranks: dict[str, int]
) -> Iterator[Segment]:
    for start, unit_length, repeat_count in spans:
        cost = guess_cost(value[start : start + unit_length], ranks)[0] + math.log10(
            repeat_count
        )
        yield Segment("repeat", start, start + unit_length * repeat_count, cost)


def _find_short_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, unit_length, repeat_count)`` for each repeat of a short unit."""
    return (
        (match.start(), len(match[1]), len(match[0]) // len(match[1]))
        for match in _SHORT_REPEAT.finditer(value)
    )


def _find_long_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, unit_length, repeat_count)`` for long units by extending anchor matches in both directions."""
    anchor_positions, match_end = {}, 0
    for pos in range(len(value) - _ANCHOR_LENGTH + 1):
        anchor = value[pos : pos + _ANCHOR_LENGTH]
        if pos >= match_end and (
            unit_length := pos - anchor_positions.get(anchor, pos)
        ):
            match_start, prev_match_end = pos, match_end
            while (
                match_start > max(unit_length, prev_match_end)
                and value[match_start - 1] == value[match_start - 1 - unit_length]
            ):
                match_start -= 1
            match_end = next(
                (
                    i
                    for i in range(pos, len(value))
                    if value[i] != value[i - unit_length]
                ),
                len(value),
            )
            if 2 * _ANCHOR_LENGTH < unit_length <= match_end - match_start:
                yield match_start - unit_length, unit_length, (
                    match_end - match_start
                ) // unit_length + 1
                anchor_positions.clear()
        if pos % _ANCHOR_LENGTH == 0 and pos >= match_end:
            anchor_positions[anchor] = pos


def _match_sequences(value: str) -> Iterator[Segment]:
    for start, num_steps, _ in _find_runs(value, _alphabet_step, turns=False):
        yield Segment(
            "sequence",
            start,
            start + num_steps + 1,
            math.log10(2 * len(string.ascii_lowercase) * num_steps),
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    for start, num_steps, num_straight_runs in _find_runs(value, _key_step, turns=True):
        end = start + num_steps + 1
        num_shifted = sum(
            any(key in row for row in _SHIFTED_ROWS) for key in value[start:end]
        )
        cost = math.log10(
            len(_KEY_POSITIONS) * num_steps
        ) + num_straight_runs * math.log10(len(_ADJACENT_KEY_OFFSETS))
        yield Segment(
            "keyboard_walk",
            start,
            end,
            cost
            + _log_choose(num_steps, num_straight_runs - 1)
            + _log_choose(num_steps + 1, num_shifted),
        )


def _variation_cost(word: str) -> float:
    """Return the added cost of capitalization and leetspeak. Attackers try uppercase and title case first."""
    num_uppercase = sum(map(str.isupper, word))
    has_common_casing = word.isupper() or word.istitle()
    num_substitutions = sum(not character.isalpha() for character in word)
    return (
        math.log10(2) if has_common_casing else _log_choose(len(word), num_uppercase)
    ) + num_substitutions * math.log10(2)


def _alphabet_step(left: str, right: str) -> int | None:
    step = ord(right) - ord(left)
    return step if abs(step) == 1 and left.isalnum() and right.isalnum() else None


def _key_step(left: str, right: str) -> tuple[int, int] | None:
    if left not in _KEY_POSITIONS or right not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[right][0] - _KEY_POSITIONS[left][0],
        _KEY_POSITIONS[right][1] - _KEY_POSITIONS[left][1],
    )
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _find_runs(
    value: str, step_fn: Callable[[str, str], object], turns: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, num_steps, num_straight_runs)`` for each maximal run of characters adjacent under ``step_fn``."""
    start = 0
    for is_run, group in groupby(
        (step_fn(*pair) for pair in pairwise(value)), bool if turns else None
    ):
        num_steps = num_straight_runs = 0
        for _, straight_run in groupby(group):
            num_steps = num_steps + sum(1 for _ in straight_run)
            num_straight_runs = num_straight_runs + 1
        if is_run and num_steps + 1 >= _MIN_RUN_LENGTH:
            yield start, num_steps, num_straight_runs
        start += num_steps


def _log_choose(n: int, k: int) -> float:
    return (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    ) / math.log(10)
