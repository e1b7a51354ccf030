"""Tests for the built-in queries against the sample tables."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from rubric_spark import Table
from rubric_spark.llm import queries, queries_sql
from rubric_spark.llm.__main__ import main
from rubric_spark.sources.readers import table_path
from tests.llm import brute_force
from tests.support import assert_same_rows


def table(sample_dir, name):
    arrow_table = pq.read_table(table_path(sample_dir, name))
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def run_sql(sample_dir, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    return connection.sql(statement)


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


@pytest.fixture(scope="module")
def docs(sample_dir):
    return table(sample_dir, "documents")


@pytest.fixture
def with_docs(spark, sample_dir, docs):
    return lambda query: list(
        zip(sorted(query(spark, sample_dir).collect()), docs, strict=True)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.benchmark_overlap,
            queries_sql.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="near_duplicate_groups",
        ),
        pytest.param(
            queries.embedding_clusters,
            queries_sql.EMBEDDING_CLUSTERS,
            id="embedding_clusters",
        ),
        pytest.param(
            queries.top_collocations,
            queries_sql.TOP_COLLOCATIONS,
            id="top_collocations",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result = query(spark, sample_dir)
    expected = run_sql(sample_dir, statement)
    assert result.columns == expected.columns
    assert sorted(result.collect()) == sorted(expected.fetchall()) != []


def test_language_model_scores(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    expected = run_sql(sample_dir, queries_sql.UNIGRAM_SCORES)
    assert_same_rows(
        [[row[name] for name in expected.columns] for row in rows], expected.fetchall()
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_url_verdicts(spark, sample_dir):
    rows = sorted(queries.url_verdicts(spark, sample_dir).collect())
    for row, page in zip(rows, table(sample_dir, "pages"), strict=True):
        assert f"://{row.host}{row.path}" in page["url"]
        matching_rules = [
            rule for rule in queries.URL_RULES if f".{rule}" in f".{row.host}{row.path}"
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if row.blocked_alias else "allow"
        )


def test_quality_verdicts(with_docs):
    for row, doc in with_docs(queries.quality_verdicts):
        assert row[1:6] == brute_force.text_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rejected_by is None)


def test_license_findings(with_docs):
    hints = {
        "Apache": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
        "MIT License": "MIT",
    }
    hints["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    for row, doc in with_docs(queries.license_findings):
        expected = sorted(
            license_id for hint, license_id in hints.items() if hint in doc["text"]
        )
        assert row.licenses == ",".join(expected)
        assert row.license in (expected or [None])


def test_toxicity_scores(with_docs, sample_dir):
    rows = {row.doc_id: row for row, _ in with_docs(queries.toxicity_scores)}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    held_out_labels = [
        label for label in table(sample_dir, "labels") if rows[label["doc_id"]].held_out
    ]
    for toxic, min_recall in ((1, 0.7), (0, 0.95)):
        correct = [
            rows[label["doc_id"]].predicted == toxic
            for label in held_out_labels
            if label["toxic"] == toxic
        ]
        assert sum(correct) >= min_recall * len(correct)


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.secret_findings,
            brute_force.fixed_secrets,
            ("assign", "access", "hex"),
        ),
        (
            queries.personal_data_findings,
            brute_force.certain_pii,
            ("email", "ip", "card", "phone"),
        ),
    ],
)
def test_span_findings(with_docs, query, find, kinds):
    for row, doc in with_docs(query):
        spans = find(doc["text"])
        assert [row[f"n_{kind}"] for kind in kinds] == [
            [span[0] for span in spans].count(kind) for kind in kinds
        ]
        assert row.base_sha256 == brute_force.sha256(format_spans(spans))
        assert ",".join(
            span for span in row.spans.split(",") if span.partition(":")[0] in kinds
        ) == format_spans(spans)
        assert bool(row.spans) == bool(spans)
        if "span_scores" in row and spans:
            assert [0 < float(score) <= 1 for score in row.span_scores.split(",")] == [
                True
            ] * len(row.spans.split(","))


def test_token_round_trip(with_docs):
    encoding = brute_force.load_tiktoken_encoding()
    for row, doc in with_docs(queries.token_round_trip):
        ids = encoding.encode_ordinary(doc["text"])
        assert row[1:] == (
            len(ids),
            brute_force.sha256(" ".join(map(str, ids))),
            brute_force.sha256(doc["text"]),
        )


def test_cli_writes_query_result(spark, sample_dir, docs, output, capsys):
    main(["secret_findings", "--input", sample_dir, "--output", output])
    assert (
        int(capsys.readouterr().out) == Table(spark, output).read().count() == len(docs)
    )


def test_language_predictions(with_docs):
    correct = [
        row.lang_pred == doc["lang"]
        for row, doc in with_docs(queries.language_predictions)
        if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0
