"""Tests for the log-frequency Bloom filter and the language model built on it. All texts are synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubric_spark.llm import frequency_filter, ngram_store
from rubric_spark.llm.language_model import (
    MAX_BROADCAST_BYTES,
    LanguageModel,
    LanguageModelConfig,
    score_texts,
)
from tests.llm.brute_force import NON_SPACE
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    random_words,
    get_physical_plan,
)

# Use enough bits per entry that no lookup in these tests is a false positive.
HIGH_CAPACITY_CONFIG = LanguageModelConfig(bits_per_entry=2000, shard_text_bytes=30_000)
END_TOKEN = " "
parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)


def make_sentences(rng, count):
    """Generate texts from a Markov chain in which each word has only three possible successors."""
    vocabulary = sorted(set(random_words(random.Random(1), 80)))
    texts = []
    for _ in range(count):
        word_ids = [rng.randrange(len(vocabulary))]
        for _ in range(30):
            word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % len(vocabulary))
        texts.append(" ".join(vocabulary[word_id] for word_id in word_ids))
    return texts


def tokens(text):
    return [
        END_TOKEN,
        *NON_SPACE.findall((text or "").translate(ASCII_LOWER)),
        END_TOKEN,
    ]


def reference_counts(texts, order):
    return Counter(
        tuple(doc_tokens[i - context_len : i + 1])
        for doc_tokens in map(tokens, texts)
        for i in range(1, len(doc_tokens))
        for context_len in range(min(order, i + 1))
    )


def reference_scores(text, counts, config):
    bounds = sorted({math.ceil(config.base**power) for power in range(60)})
    total, vocab_size = (
        sum(map(cast, (n for ngram, n in counts.items() if len(ngram) == 1)))
        for cast in (int, bool)
    )

    def estimate_count(ngram):
        ranges = [
            (low, high)
            for low, high in zip(bounds, bounds[1:])
            if low <= counts[tuple(ngram)] < high
        ]
        return math.sqrt(ranges[0][0] * (ranges[0][1] - 1)) if ranges else 0

    doc_tokens, score = tokens(text), 0
    for i in range(1, len(doc_tokens)):
        probability = (min(estimate_count(doc_tokens[i : i + 1]), total) + 1) / (
            total + vocab_size + 1
        )
        for context_len in range(1, min(config.order, i + 1)):
            if context_count := estimate_count(doc_tokens[i - context_len : i]):
                weight = (
                    config.context_weight
                    * context_count
                    / (context_count + config.half_trust)
                )
                probability = (
                    weight
                    * estimate_count(doc_tokens[i - context_len : i + 1])
                    / context_count
                    + (1 - weight) * probability
                )
        score += math.log10(probability)
    unigram_counts = [counts[(token,)] for token in doc_tokens[1:]]
    base_score = sum(
        math.log10((count + 1) / (total + vocab_size + 1)) for count in unigram_counts
    )
    return len(unigram_counts), sum(map(bool, unigram_counts)), base_score, score


@pytest.fixture(scope="module")
def model(spark):
    config = LanguageModelConfig(shard_text_bytes=20_000)
    return LanguageModel.fit(
        make_documents(spark, make_sentences(random.Random(2), 400)), config
    )


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(4)
    bounds = frequency_filter.level_lower_bounds(1.5)
    keys, absent_keys = np.split(rng.integers(0, 2**64, 100_000, np.uint64), 2)
    counts = np.append(rng.zipf(1.7, len(keys) - 1), 2**50)
    bits = frequency_filter.build(keys, counts, bounds, 12)
    level_errors = frequency_filter.probe(bits, keys, len(bounds)) - np.searchsorted(
        bounds, counts, "right"
    )
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.02
    assert np.mean(frequency_filter.probe(bits, absent_keys, len(bounds)) > 0) < 0.02
    quantized_counts = frequency_filter.level_representative_counts(bounds)[
        np.searchsorted(bounds, counts, "right")
    ]
    assert np.abs(np.log(quantized_counts / counts)).max() < math.log(1.5) / 2 + 1e-9


@pytest.mark.parametrize(
    ("order", "limit"),
    [(1, MAX_BROADCAST_BYTES), (2, -1), (3, MAX_BROADCAST_BYTES), (4, -1)],
)
def test_scores_match_brute_force_over_quantized_counts(
    spark, monkeypatch, order, limit
):
    monkeypatch.setattr(ngram_store, "_MERGE_AFTER", 50)
    rng = random.Random(order)
    config = replace(HIGH_CAPACITY_CONFIG, order=order)
    train_texts = [*make_sentences(rng, 40) * 2, *EDGE_CASE_TEXTS]
    texts = [
        *train_texts[-20:],
        *make_sentences(rng, 20),
        " ".join(random_words(rng, 50)),
    ]
    fitted = LanguageModel.fit(
        make_documents(spark, train_texts).repartition(3), config
    )
    counts = reference_counts(train_texts, order)
    scored_df = score_texts(
        make_documents(spark, texts), fitted, max_broadcast_bytes=limit
    )
    rows = sorted(
        scored_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        ).collect()
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference_scores(text, counts, config)) for text in texts
    ]
    assert fitted.size.n_grams == len(counts) and fitted.size.shards > 3


def test_unseen_sentences_have_lower_perplexity_than_permuted_copies(spark, model):
    rng = random.Random(3)
    fluent_texts = make_sentences(rng, 50)
    scored_df = score_texts(
        make_documents(
            spark,
            fluent_texts
            + [" ".join(rng.sample(text.split(), 31)) for text in fluent_texts],
        ),
        model,
    )
    perplexities, scores, base_scores = (
        column(scored_df, name) for name in ("perplexity", "score", "base_score")
    )
    assert max(perplexities[:50]) < min(perplexities[50:])
    assert all(
        score > base_score for score, base_score in zip(scores[:50], base_scores)
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_broadcast_and_shuffle_strategies_match_on_edge_cases(spark, model):
    texts = [*EDGE_CASE_TEXTS, *make_sentences(random.Random(5), 5)] * 2
    conflicting_columns = dict.fromkeys(
        ("_scores", "_block", "_text", "row", "scores", "with.dot", "SCORE"),
        ["own"] * len(texts),
    )
    docs = make_documents(spark, texts, [None] * len(texts), **conflicting_columns)
    docs = docs.union(
        docs.limit(1).withColumn("text", F.unhex(F.lit("6120FFC3")).cast("string"))
    )
    broadcast_rows, shuffle_rows = (
        Counter(
            score_texts(docs, model, max_broadcast_bytes=limit)
            .withColumn("text", F.md5("text"))
            .collect()
        )
        for limit in (MAX_BROADCAST_BYTES, 0)
    )
    assert broadcast_rows == shuffle_rows and sorted(broadcast_rows.values()) == [1] + [
        2
    ] * (len(texts) // 2)
    assert all(row.score < 0 and row[2:8] == ("own",) * 6 for row in shuffle_rows)


@parametrize_join_strategies
def test_handles_empty_scoring_and_training_input(spark, model, limit):
    assert (
        score_texts(
            make_documents(spark, []), model, max_broadcast_bytes=limit
        ).collect()
        == []
    )
    untrained = LanguageModel.fit(make_documents(spark, []))
    scored_df = score_texts(
        make_documents(spark, ["two words", None]), untrained, max_broadcast_bytes=limit
    )
    assert sorted(
        scored_df.select("n_tokens", "n_known", "base_score", "score").collect()
    ) == [(1, 0, 0, 0), (3, 0, 0, 0)]


def test_save_load_round_trip_preserves_scores(spark, output):
    docs = make_documents(spark, make_sentences(random.Random(6), 10))
    fitted = LanguageModel.fit(docs, HIGH_CAPACITY_CONFIG, path=output)
    loaded = LanguageModel.load(spark, output)
    assert (loaded.config, loaded.size.n_tokens) == (HIGH_CAPACITY_CONFIG, 10 * 32)
    assert column(score_texts(docs, loaded), "score") == column(
        score_texts(docs, fitted), "score"
    )
