"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from rubric_spark.llm import jaccard_join, overlaps
from rubric_spark.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from rubric_spark.operators import joins
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
    get_physical_plan,
)


def numbered_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def make_synthetic_texts():
    """Generate near-duplicates around the threshold, a transitive chain, boilerplate, and pairs at and below 0.75."""
    rng = random.Random(16)
    corpus = [
        numbered_words("at", 20),
        numbered_words("at", 16),
        numbered_words("below", 21),
        numbered_words("below", 16),
    ]
    for _ in range(12):
        original = random_words(rng, rng.randrange(20, 120))
        corpus += [
            replace_random_words(rng, original[rng.randrange(6) :], rng.randrange(4))
            for _ in range(rng.randrange(1, 25))
        ]
    chain_words = numbered_words("chain", 200)
    boilerplate = random_words(rng, 60)
    corpus += [chain_words[start : start + 50] for start in range(0, 150, 5)]
    corpus += [random_words(rng, rng.randrange(30)) + boilerplate for _ in range(60)]
    corpus += [rng.choices("ab", k=rng.randrange(1, 30)) for _ in range(120)]
    texts = (
        [" ".join(words) for words in corpus]
        + EDGE_CASE_TEXTS * 2
        + ["two\twords\n", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "config",
    [JaccardConfig(), JaccardConfig(3, 0.6, fragments=3, block_bytes=20_000)],
    ids=str,
)
def test_groups_match_brute_force(spark, config):
    texts = make_synthetic_texts()
    expected = brute_force.near_duplicate_groups(
        texts, config.shingle_words, str(config.threshold)
    )
    assert (
        sorted(find_similar_groups(make_documents(spark, texts), config).collect())
        == expected
    )


def test_returns_all_similar_pairs_of_distinct_sets_with_overlap(spark):
    texts = make_synthetic_texts()
    sets = [brute_force.shingle_set(text) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    overlaps = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    scored_pairs = [
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for a, b, overlap in overlaps
        if overlap
    ]
    pairs_df, members_df = find_similar_pairs(make_documents(spark, texts))
    assert sorted(pairs_df.collect()) == [
        pair for pair in scored_pairs if pair[-1] >= 0.75
    ]
    assert sorted(members_df.collect()) == [
        (i, len(shingles), canonical_ids[i]) for i, shingles in enumerate(sets)
    ]


@pytest.fixture
def sets_sent(monkeypatch):
    """Record the number of shingle sets passed to each `links_in_tiles` call."""
    set_counts = []
    original_links_in_tiles = jaccard_join.links_in_tiles

    def spy_links_in_tiles(assignments_df, *args, **kwargs):
        set_counts.append(assignments_df.count())
        return original_links_in_tiles(assignments_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "links_in_tiles", spy_links_in_tiles)
    return set_counts


def test_comparisons_scale_linearly_for_large_near_duplicate_group(spark, sets_sent):
    rng = random.Random(17)
    original = numbered_words("word", 150)
    texts = [" ".join(replace_random_words(rng, original, 2)) for _ in range(1200)] + [
        "one exact copy"
    ] * 1200
    group_sizes_df = (
        find_similar_groups(
            make_documents(spark, texts), JaccardConfig(block_bytes=100_000)
        )
        .groupBy("component_id")
        .count()
    )
    assert sorted(group_sizes_df.collect()) == [(0, 1200), (1200, 1200)]
    assert sum(sets_sent) < 10 * 1200


def test_templated_texts_are_shuffled_per_block_not_per_pair(spark, sets_sent):
    rng = random.Random(19)
    template = numbered_words("word", 300)
    texts = [
        " ".join(
            f"{word}-{rng.randrange(4)}" if i % 15 == 7 else word
            for i, word in enumerate(template)
        )
        for _ in range(400)
    ]
    groups = sorted(
        find_similar_groups(
            make_documents(spark, texts), JaccardConfig(block_bytes=500_000)
        ).collect()
    )
    assert (
        groups == brute_force.near_duplicate_groups(texts)
        and 1 < len({row.component_id for row in groups}) < 400
    )
    assert sum(sets_sent) <= 2 * 4 * 400


def test_partial_overlaps_are_exact_for_rare_and_common_shingles(monkeypatch):
    monkeypatch.setattr(overlaps, "_SHINGLES_AT_ONCE", 7)
    monkeypatch.setattr(overlaps, "_PAIRS_AT_ONCE", 20)
    rng = random.Random(20)
    sets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(40))}
        for _ in range(90)
    ]
    left, right = (
        pa.array(map(list, side), pa.list_(pa.int64()))
        for side in (sets[:50], sets[50:])
    )
    assert overlaps._partial_overlaps(left, right).tolist() == [
        [len(a & b) for b in sets[50:]] for a in sets[:50]
    ]


def test_text_column_is_shuffled_once_after_groups_are_computed(
    spark, monkeypatch, output, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    make_documents(spark, ["a copy", "A copy", "another text"]).write.parquet(output)
    deduped_df = drop_near_duplicates(session.read.parquet(output))
    deduped_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )
    assert "Aggregate" not in get_physical_plan(deduped_df) and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [0, 2]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = " ".join(numbered_words("word", 40))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, "own"),
        (None, "OWN"),
    ]
    rows += [(5, "same id, other text"), (7, None), (8, None), (9, ""), (9, "")]
    ids, texts = zip(*rows)
    docs = make_documents(
        spark, texts, ids, _row_key=["own"] * len(rows), node=["own"] * len(rows)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(
        ((row.doc_id, row.text and row.text.lower()) for row in deduped_df.collect()),
        key=str,
    ) == sorted([rows[1], (None, "own"), *rows[6:10]], key=str)


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"threshold": 0}, {"threshold": 1.1}, {"fragments": 0}, {"shingle_words": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        JaccardConfig(**settings)
