"""Tests for guess cost estimation and secret scanning. All passwords and keys are synthetic."""

import functools
import math
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rubric_spark.llm.guess_cost import (
    COMMON_WORDS,
    brute_force_cost,
    guess_cost,
    find_pattern_matches,
    build_word_ranks,
)
from rubric_spark.llm.secret_scan import FIXED_KINDS, find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, column, make_documents

RANKS = build_word_ranks(COMMON_WORDS)


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Summer2019", ["word", "date"]),
        ("24.12.1987", ["date"]),
        ("xkxkxkxkxk", ["repeat"]),
        ("zxcvbnm", ["keyboard_walk"]),
        ("1qazxsw2", ["keyboard_walk"]),
        ("mnopqrs", ["sequence"]),
        ("dragonX7#qZ!ffffff", ["word", "brute_force", "repeat"]),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    assert [segment.pattern for segment in guess_cost(value, RANKS)[1]] == patterns


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from("pass word a Z 9 ! _ 1999 qwer abc é my 0101".split()),
        max_size=7,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    matches = list(find_pattern_matches(value, RANKS))

    @functools.cache
    def min_cost(start):
        options = [
            (end, (end - start) * brute_force_cost(value))
            for end in range(start + 1, len(value) + 1)
        ]
        options += [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        return min(
            (
                cost + (end < len(value)) * math.log10(6) + min_cost(end)
                for end, cost in options
            ),
            default=0,
        )

    cost, segments = guess_cost(value, RANKS)
    assert cost == pytest.approx(min_cost(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    ("length", "lead"), [(33, ""), (40, "dragon"), (500, "Summer2019")]
)
def test_repetition_adds_little_cost_regardless_of_unit_length(length, lead):
    unit = "".join(random.Random(length).choices("BGJKQXZ#%&268", k=length))
    assert guess_cost(lead + unit * 3, RANKS)[0] < guess_cost(lead + unit, RANKS)[0] + 2


def test_peak_memory_per_character_is_bounded_for_long_values():
    rng = random.Random(11)
    value = (
        "".join(rng.choices([*"abcXYZ019", "pass", "qwer", "1999"], k=20_000))
        + "we" * 10_000
    )
    tracemalloc.start()
    segment_count = sum(1 for _ in guess_cost(value, RANKS)[1])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert segment_count > 1000 and peak_bytes < 40 * len(value)


def test_detects_hard_to_guess_values_in_credential_contexts(spark):
    expected = {
        'db_pwd = "T7#kq zLp9!"': ["T7#kq zLp9!"],
        "😀 My passphrase is vX9$2mQ!r4.": ["vX9$2mQ!r4"],
        "postgres://app:Zq8!xLm2Rt@db/main": ["Zq8!xLm2Rt"],
        "Authorization: Bearer aK9zQ2xLp7Rv": ["aK9zQ2xLp7Rv"],
        "tool --api-key Hs73kLq0Zx run": ["Hs73kLq0Zx"],
        "pwd=xkqzvbnwrtplmdhg": ["xkqzvbnwrtplmdhg"],
        "mysql --password xkqzvbnwrtplmdhg": ["xkqzvbnwrtplmdhg"],
        "passphrase: 'walnut harbor sleeve gravel'": ["walnut harbor sleeve gravel"],
        "the token is 'expired'": [],
        'pwd = "database"': [],
        '"pwd": "Enter your current one"': [],
        "pwd: Password123": [],
        "pwd = 'your_api_key'": [],
        'pwd = "xxxxxxxxxxxxxxxxxxxxxxxx"': [],
        "pwd=${DATABASE_PASSWORD_FILE}": [],
        "pwd = settings.database_password": [],
        "The secret is perseverance, and the token is well-established!": [],
        "Zq8!xLm2Rt stands in no such place": [],
    }
    findings = column(find_secrets(make_documents(spark, list(expected))), "secrets")
    actual = {
        text: [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(expected, findings)
    }
    assert actual == expected


def test_fixed_patterns_match_reference_implementation(spark):
    rng = random.Random(10)
    tokens = "password TOKEN api_key ApiKey paſſword toKen = = : \" ' AKIA Q7Q7Q7Q7 0123456789ab abc é 😀 -"
    texts = [
        "".join(rng.choices([*tokens.split(), " ", "\n"], k=rng.randrange(40)))
        for _ in range(1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=" + "".join(rng.choices("abcXYZ019", k=30_000)),
        "pwd=" * 20_000,
        "token=abcde",
    ]
    findings = column(find_secrets(make_documents(spark, texts)), "secrets")
    fixed_spans = [
        [tuple(span.values())[:3] for span in spans if span["kind"] in FIXED_KINDS]
        for spans in findings
    ]
    assert fixed_spans == [brute_force.fixed_secrets(text) for text in texts]
    assert {span[0] for spans in fixed_spans for span in spans} == set(FIXED_KINDS)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f"é token={'0a1b' * 8} and AKIA{'Q7' * 8}.",
        "password=abc123!Xy#9 next",
        "nothing here",
        "",
        None,
    ]
    assert column(redact_secrets(make_documents(spark, texts)), "text") == [
        "é [REDACTED] and [REDACTED].",
        "[REDACTED] next",
        *texts[2:],
    ]
