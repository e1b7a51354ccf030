"""Compare the pruned text similarity search with a brute-force search. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from rubric_spark import runtime
from rubric_spark.operators import joins, retrieval, tiles
from rubric_spark.operators.retrieval import find_nearest_texts
from tests.support import assert_same_rows, make_df

TEXTS_SCHEMA = "ingest_seq long, prompt_id string, response_text_norm string"


def brute_force_top_k(queries, corpus, k, same_prompt_only):
    doc_freq = Counter(
        word for _, _, text in corpus for word in set((text or "").split())
    )

    def compute_normalized_tfidf(text):
        term_freq = Counter((text or "").split())
        weights = {
            word: n * (1 + math.log((1 + len(corpus)) / (1 + doc_freq[word])))
            for word, n in term_freq.items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    neighbors = []
    doc_vectors = [
        (seq, prompt, compute_normalized_tfidf(text)) for seq, prompt, text in corpus
    ]
    for seq, prompt, text in queries:
        query_vector = compute_normalized_tfidf(text)
        similarities = [
            (
                doc_seq,
                sum(
                    weight * doc_vector.get(word, 0)
                    for word, weight in query_vector.items()
                ),
            )
            for doc_seq, doc_prompt, doc_vector in doc_vectors
            if query_vector.keys() & doc_vector.keys()
            and (not same_prompt_only or doc_prompt == prompt is not None)
        ]
        top_k = sorted(similarities, key=lambda pair: (-round(pair[1], 9), pair[0]))[:k]
        neighbors += [(seq, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    return neighbors


@pytest.mark.parametrize(("k", "within"), [(3, "prompt_id"), (1, None)])
def test_nearest_texts_match_brute_force(spark, monkeypatch, k, within):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    rng = random.Random(k)
    vocabulary = [f"w{i}" for i in range(300)]

    def generate_text():
        return " ".join(
            rng.choices(
                vocabulary, [1 / rank for rank in range(1, 301)], k=rng.randrange(1, 25)
            )
        )

    edge_cases = [None, "", "idk", "idk idk", "Idk.", "w0", "unheard of", "w1 " * 3000]
    texts = [generate_text() for _ in range(500)] + edge_cases[:6] * 12
    rng.shuffle(texts)
    corpus = [
        (seq, rng.choice(["hot"] * 6 + ["", "cold", None]), text)
        for seq, text in enumerate(texts)
    ]
    corpus.append((900, "lonely", "w0 w5"))
    queries = [
        (seq, rng.choice(["hot", "", "lonely", "unknown", None]), generate_text())
        for seq in range(80)
    ]
    queries += [(seq, "hot", text) for seq, text in enumerate(edge_cases, 100)]
    result_df = find_nearest_texts(
        make_df(spark, TEXTS_SCHEMA, queries),
        make_df(spark, TEXTS_SCHEMA, corpus),
        k,
        within,
    )
    assert_same_rows(
        result_df.collect(), brute_force_top_k(queries, corpus, k, bool(within))
    )


def test_candidate_generation_skips_terms_common_to_all_texts(spark, monkeypatch):
    query_terms = []
    find_candidates = retrieval._contenders
    monkeypatch.setattr(
        retrieval,
        "_contenders",
        lambda *args: query_terms.extend(args[0].collect()) or find_candidates(*args),
    )
    corpus = [(seq, "P", f"the of and topic{seq % 100} own{seq}") for seq in range(600)]
    queries = [(seq, "P", f"the of and topic{seq}") for seq in range(30)]
    result_df = find_nearest_texts(
        make_df(spark, TEXTS_SCHEMA, queries),
        make_df(spark, TEXTS_SCHEMA, corpus),
        3,
        "prompt_id",
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, corpus, 3, True))
    assert {row.term for row in query_terms if not row.is_skipped} == {
        f"topic{seq}" for seq in range(30)
    }


def test_empty_corpus_returns_no_neighbors(spark):
    assert (
        find_nearest_texts(
            make_df(spark, TEXTS_SCHEMA, [(1, "P", "word")]),
            make_df(spark, TEXTS_SCHEMA, []),
            3,
        ).collect()
        == []
    )


def make_single_prompt_corpus(num_texts, num_queries):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]

    def generate_text():
        return " ".join(
            rng.choices(vocabulary[:30], k=12) + rng.choices(vocabulary, k=2)
        )

    return [
        [(seq, "P", generate_text()) for seq in range(count)]
        for count in (num_queries, num_texts)
    ]


def test_many_queries_for_one_prompt_do_not_materialize_pairs(spark, monkeypatch):
    materialized_dfs = []
    materialize = runtime.materialize
    monkeypatch.setattr(
        runtime,
        "materialize",
        lambda *args: materialized_dfs.append(materialize(*args))
        or materialized_dfs[-1],
    )
    queries, corpus = make_single_prompt_corpus(600, 200)
    result_df = find_nearest_texts(
        make_df(spark, TEXTS_SCHEMA, queries),
        make_df(spark, TEXTS_SCHEMA, corpus),
        3,
        "prompt_id",
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, corpus, 3, True))
    assert max(df.count() for df in materialized_dfs) <= len(corpus)


def test_tie_breaking_is_consistent_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_BYTES", 3000)
    queries, corpus = make_single_prompt_corpus(200, 80)
    corpus += [(seq, "P", "w1 " * (seq - 299)) for seq in range(300, 330)] + [
        (400, "P", ""),
        (401, "blank", None),
    ]
    queries += [
        (100, "P", "w1"),
        (101, "P", None),
        (102, "P", "unheard of"),
        (103, "blank", ""),
    ]
    result_df = find_nearest_texts(
        make_df(spark, TEXTS_SCHEMA, queries),
        make_df(spark, TEXTS_SCHEMA, corpus),
        3,
        "prompt_id",
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, corpus, 3, True))
