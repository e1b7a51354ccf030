"""Tests for language identification, using synthetic languages of a few syllables each."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rubric_spark.llm.language_id import (
    MAX_LANGUAGES,
    LanguageFilters,
    identify_language,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    random_words,
    get_physical_plan,
)

SYLLABLES = {
    "ru": "ко ра ми ну ст жи",
    "ja": "日 本 の テ キ 語",
    "hi": "कि ता बें मु ने",
    **{
        f"l{consonant}": " ".join(consonant + vowel for vowel in "aeiou") + " an en"
        for consonant in "bcdfghjk"
    },
}


def make_synthetic_corpus(seed, docs_per_language, words_per_doc):
    rng = random.Random(seed)
    languages = [*SYLLABLES] * docs_per_language + ["lb"] * docs_per_language
    return [
        " ".join(random_words(rng, words_per_doc, SYLLABLES[language]))
        for language in languages
    ], languages


@pytest.fixture(scope="module")
def filters(spark):
    texts, languages = make_synthetic_corpus(12, 20, 60)
    return LanguageFilters.fit(
        make_documents(
            spark, [*texts, None, "123", "text"], lang=[*languages, "xx", "yy", None]
        )
    )


def test_identifies_unseen_short_texts_case_insensitively(spark, filters):
    texts, languages = make_synthetic_corpus(13, 10, 8)
    predictions_df = identify_language(
        make_documents(spark, [f"12. {text.upper()}!" for text in texts]), filters
    )
    assert sorted(filters.languages) == sorted(SYLLABLES) and len(filters.masks) == 2
    assert column(predictions_df, "lang_pred") == languages
    assert all(0.5 < score <= 1 for score in column(predictions_df, "lang_score"))
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_predictions_match_exact_ngram_sets(spark, filters):
    def extract_ngrams(text):
        padded = f" {text} "
        return [
            padded[i : i + size]
            for size in filters.sizes
            for i in range(len(padded) - size + 1)
        ]

    counts = {language: Counter() for language in filters.languages}
    for text, language in zip(*make_synthetic_corpus(12, 20, 60)):
        counts[language].update(extract_ngrams(text))
    lang_freqs = [
        {ngram: count / total for ngram, count in counter.items()}
        for counter in counts.values()
        for total in [counter.total()]
    ]
    profiles = [
        {
            ngram
            for ngram in freqs
            if 4 * freqs[ngram] >= max(other.get(ngram, 0) for other in lang_freqs)
        }
        for freqs in lang_freqs
    ]
    rng = random.Random(16)
    texts = [
        " ".join(random_words(rng, 12, " ".join(rng.sample([*SYLLABLES.values()], 2))))
        for _ in range(100)
    ]
    for row in identify_language(make_documents(spark, texts), filters).collect():
        hit_rates = [
            sum(ngram in profile for ngram in extract_ngrams(row.text))
            / len(extract_ngrams(row.text))
            for profile in profiles
        ]
        assert (
            hit_rates[filters.languages.index(row.lang_pred)]
            == max(hit_rates)
            == pytest.approx(row.lang_score, abs=1e-6)
        )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_most_frequent_language(
    spark, filters
):
    predictions_df = identify_language(
        make_documents(spark, [None, "", "12 ½ 😀 \u0301_", "ω"]).coalesce(1), filters
    )
    assert column(predictions_df, "lang_pred") == ["und", "und", "und", "lb"]
    assert column(predictions_df, "lang_score") == [0, 0, 0, 0]


def test_long_text_is_scored_without_truncation(spark, filters):
    rng = random.Random(14)
    text = " ".join(
        random_words(rng, 40_000, SYLLABLES["lc"])
        + random_words(rng, 60_000, SYLLABLES["ld"])
    )
    assert column(
        identify_language(make_documents(spark, [text]), filters), "lang_pred"
    ) == ["ld"]


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    masks = filters.masks.copy()
    masks[0] |= np.random.default_rng(0).random(masks.shape[1]) < 0.9
    rng = random.Random(15)
    unseen_words = random_words(rng, 400, " ".join("αβγδεζηθικλμνξοπρτυφχψω"))
    docs = make_documents(
        spark, [" ".join(random_words(rng, 150, SYLLABLES["ru"]) + unseen_words)]
    )
    assert column(
        identify_language(docs, replace(filters, masks=masks)), "lang_pred"
    ) == ["ru"]


def test_predicts_undetermined_without_labeled_examples(spark):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS, lang=pa.nulls(len(EDGE_CASE_TEXTS), pa.string())
    )
    assert set(
        column(identify_language(docs, LanguageFilters.fit(docs)), "lang_pred")
    ) == {"und"}


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        LanguageFilters.fit(
            make_documents(spark, ["a"] * (MAX_LANGUAGES + 1)), lang_col="doc_id"
        )
