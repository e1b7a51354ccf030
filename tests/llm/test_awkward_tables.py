"""Contract tests for all row-wise operators: empty tables, duplicate rows, null ids and pass-through columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rubric_spark import MissingColumnsError
from rubric_spark.llm import bpe
from rubric_spark.llm.decision_list import DecisionList
from rubric_spark.llm.decontamination import find_contamination
from rubric_spark.llm.language_id import LanguageFilters, identify_language
from rubric_spark.llm.licenses import find_licenses
from rubric_spark.llm.pii import find_pii
from rubric_spark.llm.quality_rules import apply_quality_rules
from rubric_spark.llm.secret_scan import find_secrets
from rubric_spark.llm.text_statistics import add_text_statistics
from rubric_spark.llm.toxicity import ToxicityModel, add_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


def contamination(docs):
    return find_contamination(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'x' AS text")
    )


OPERATORS = {
    "kept": lambda docs: apply_quality_rules(add_text_statistics(docs), DecisionList()),
    "n_hit": contamination,
    "licenses": find_licenses,
    "toxicity": lambda docs: add_toxicity(docs, ToxicityModel({}, {}, 32, 24)),
    "secrets": find_secrets,
    "token_ids": lambda docs: bpe.encode(
        docs, bpe.Vocabulary.of([bytes([value]) for value in range(256)])
    ),
    "pii": find_pii,
    "lang_pred": lambda docs: identify_language(
        docs, LanguageFilters(["en"], np.zeros((1, 1 << 20), np.uint8), (2,))
    ),
}
INTERNAL_COLUMN_NAMES = (
    "_scan",
    "_words",
    "_WINDOWS",
    "lang",
    "score",
    "start",
    "with.dot",
)
parametrize_operators = pytest.mark.parametrize(
    ("added", "operator"), OPERATORS.items(), ids=list(OPERATORS)
)


@parametrize_operators
def test_preserves_rows_and_unrelated_columns(spark, added, operator):
    texts = EDGE_CASE_TEXTS * 2
    extra_cols = {
        name: ["own"] * len(texts) for name in (*INTERNAL_COLUMN_NAMES, added.upper())
    }
    docs = make_documents(spark, texts, [None] * len(texts), **extra_cols)
    invalid_utf8_df = docs.limit(1).withColumn(
        "text", F.unhex(F.lit("6120FFC3")).cast("string")
    )
    result_df = operator(docs.union(invalid_utf8_df).coalesce(2)).withColumn(
        "text", F.md5("text")
    )
    rows = result_df.toArrow().to_pylist()
    assert [name.lower() for name in result_df.columns].count(added) == 1
    assert (
        len(rows) == len(texts) + 1
        and len({repr(row) for row in rows}) == len(EDGE_CASE_TEXTS) + 1
    )
    assert all(
        row[added] not in (None, "own")
        and {row[name] for name in INTERNAL_COLUMN_NAMES} == {"own"}
        for row in rows
    )


@parametrize_operators
def test_empty_input_returns_no_rows_and_missing_text_column_raises(
    spark, added, operator
):
    assert operator(make_documents(spark, [])).select(added).collect() == []
    with pytest.raises(MissingColumnsError, match="text"):
        operator(spark.range(1))
