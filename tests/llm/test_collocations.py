"""Tests for phrase counting with partitioned suffix trees and collocation ranking. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rubric_spark.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    score_phrases,
)
from rubric_spark.llm.phrase_counts import CountingConfig, PrefixGroups, count_phrases
from rubric_spark.llm.suffix_trees import SuffixForest, Suffixes
from tests.llm.corpora import ASCII_LOWER, EDGE_CASE_TEXTS, make_documents

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    parts = ["the"] * 6 + [
        "of",
        "A",
        "a",
        "é",
        "z",
        "Ｚ",
        "😀",
        "New York",
        "ad hoc rule",
        "one of the very few ways",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:20], "la " * 300]
    return texts, [
        rng.choice(["en", "en", "de", "und", None, "", "x y"]) for _ in texts
    ]


def reference_counts(texts, langs, max_words):
    counts = Counter()
    for text, lang in zip(texts, langs):
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start:end]) for end in ends
                )
    return counts


def reference_ranking(counts, min_count, subsumption_pct, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    scored = {}
    for (lang, *words), freq in candidates.items():
        phrase, total = " ".join(words), counts[(lang,)]
        longer = [
            (key, count)
            for key, count in candidates.items()
            if key[0] == lang and len(key) > len(words) + 1
        ]
        if not any(
            f" {phrase} " in f" {' '.join(key[1:])} "
            and 100 * count >= subsumption_pct * freq
            for key, count in longer
        ):
            splits = [
                (counts[(lang, *words[:k])], counts[(lang, *words[k:])])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 1000 * freq * total // (split[0] * split[1])
            )
            scored.setdefault(lang, []).append(
                (
                    phrase,
                    freq,
                    left,
                    right,
                    total,
                    1000 * freq * total // (left * right),
                )
            )
    return [
        (lang, rank, *row)
        for lang, rows in sorted(scored.items())
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[5], -row[1], row[0].encode()))[:top_k], 1
        )
    ]


@pytest.mark.parametrize(
    "config",
    [
        CountingConfig(5, 1),
        CountingConfig(5, 3, 20_000),
        CountingConfig(1, 2),
        CountingConfig(7, 2, 60_000),
    ],
    ids=str,
)
def test_counts_match_brute_force_across_memory_budgets(spark, corpus, config):
    texts, langs = corpus
    actual = count_phrases(
        make_documents(spark, texts, lang=langs).repartition(3), config
    ).collect()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in reference_counts(
            texts, langs, config.max_words
        ).items()
        if count >= config.min_count
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("percent", "top"), [(100, 2000), (60, 7)])
def test_ranking_matches_brute_force(spark, corpus, percent, top):
    texts, langs = corpus
    conflicting_columns = dict.fromkeys(
        ("phrase", "count", "seed", "salt", "part", "with.dot"), ["own"] * len(texts)
    )
    docs = make_documents(
        spark, texts, [None] * len(texts), lang=langs, **conflicting_columns
    )
    ranked_df = mine_collocations(
        docs, CollocationConfig(CountingConfig(min_count=4), percent, top)
    )
    assert (
        sorted(ranked_df.collect())
        == reference_ranking(reference_counts(texts, langs, 5), 4, percent, top)
        != []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**15 + 1
    left = 3 * 10**14 + 7
    right = 10**14 + 3
    freq = 10**13 + 11
    counts = [
        ("en", "", 0, total),
        ("en", "ad", 1, left),
        ("en", "hoc", 1, right),
        ("en", "ad hoc", 2, freq),
    ]
    actual = score_phrases(spark.createDataFrame(counts, COUNTS_SCHEMA)).collect()
    assert actual == [
        (
            "en",
            "ad hoc",
            freq,
            left,
            right,
            total,
            1000 * freq * total // (left * right),
        )
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_input_without_words_returns_no_phrases(spark, texts):
    docs = make_documents(spark, texts, lang=pa.nulls(len(texts), pa.string()))
    assert (
        mine_collocations(
            docs, CollocationConfig(CountingConfig(min_count=1))
        ).collect()
        == []
    )


def test_prefix_groups_fit_budget_and_only_oversized_buckets_are_extended():
    loads = np.random.default_rng(2).zipf(1.6, (3, 400))
    loads[:, 7] = 5000
    groups = PrefixGroups.within(loads, 100)
    assert np.array_equal(groups.table < 0, loads > 100)
    assert np.bincount(groups.table[loads <= 100], loads[loads <= 100]).max() <= 100
    assert groups.spare >= 50 and groups.count == groups.table.max() + 1 + groups.spare


def test_skewed_phrase_is_salted_across_spare_groups():
    groups = PrefixGroups.within(np.full((2, 1), 1000), 100)
    suffixes = Suffixes.of(pa.array(["la la"]), 2)
    group_ids = {
        int(groups.route(suffixes, np.zeros(1, np.uint64), salt)[0][0])
        for salt in range(100)
    }
    assert group_ids == set(range(groups.count - groups.spare, groups.count))


def test_leaves_remain_distinct_when_paths_overflow_one_sort_key():
    vocabulary = pa.array(
        [b"w%d" % word_id for word_id in range(2**16)], pa.large_binary()
    )
    paths = np.array([[1, 0, 1], *[[9, 9, 9]] * 5])
    _, phrases, totals = SuffixForest.of(
        vocabulary, np.zeros(3, int), paths, np.array([2, 5, 1])
    ).nodes(6, 1)
    assert (phrases.to_pylist(), totals.tolist()) == (
        ["w0 w9 w9 w9 w9 w9", "w1 w9 w9 w9 w9 w9"],
        [5, 3],
    )
