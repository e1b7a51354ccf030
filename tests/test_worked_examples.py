"""Query tests on small synthetic datasets with hand-computed results, covering ties, nulls and NaN."""

from datetime import datetime
from math import inf, nan

import pytest

from rubric_spark.queries import (
    intake,
    metrics,
    preparation,
    reporting,
    splitting,
    tokens,
)
from tests.odd_tables import write_table
from tests.support import assert_same_rows

VALID_RESPONSE_TEXT = "This answer has enough words."
EARLY = datetime(2025, 9, 1)
LATE = datetime(2025, 9, 2)


@pytest.fixture
def result(spark, tmp_path):
    """Return a runner that writes the input tables, runs a query and collects its rows.

    Each table is a list containing a string of space-separated column names followed by the rows.
    """

    def run(query, **tables):
        for name, (columns, *rows) in tables.items():
            write_table(
                tmp_path,
                name,
                [dict(zip(columns.split(), row, strict=True)) for row in rows],
            )
        return query(spark, str(tmp_path)).collect()

    return run


def one_hot_logits(score):
    return [float(label == score) for label in range(5)]


def test_compare_models(result):
    responses = [
        (1, "a", 0),
        (2, "b", 1),
        (3, "c", 4),
        (4, "d", 4),
        (5, "a", 3),
        (6, "e", None),
        (7, None, 2),
    ]
    preds = [
        (1, "a", "Z", 0, LATE),
        (2, "a", "Z", 3, EARLY),
        (3, "b", "Z", 2, LATE),
        (4, "b", "Z", 4, LATE),
    ]
    preds += [
        (5, "c", "Z", 1, EARLY),
        (6, "c", "Z", 2, None),
        (7, "d", "Z", 4, None),
        (8, "d", "Z", None, LATE),
    ]
    preds += [
        (9, "a", "m", 0, LATE),
        (10, "b", "m", 1, LATE),
        (11, "c", "m", 4, LATE),
        (12, "d", "m", 4, LATE),
    ]
    preds += [
        (13, "e", "m", 1, LATE),
        (14, "e", "Z", 1, LATE),
        (15, None, "m", 2, LATE),
        (16, None, "lone", 2, LATE),
    ]
    rows = result(
        metrics.compare_models,
        responses=["ingest_seq response_id human_score", *responses],
        predictions=["prediction_id response_id model_name y_pred scored_ts", *preds],
    )
    assert_same_rows(rows, [("Z", "m", 4, 2, 0, 2, 7 / 11, 1.0)])


def test_review_queue(result):
    responses = [
        (seq, response_id, "P", VALID_RESPONSE_TEXT)
        for seq, response_id in enumerate("abcde", 1)
    ] + [(6, "f", "P", "ok"), (7, "a", "P", "")]
    preds = [
        (1, "a", "m", 1, 0.1),
        (2, "a", "m", 2, 0.5),
        (3, "b", "m", 3, 0.5),
        (4, "c", "m", 0, nan),
    ]
    preds += [
        (5, "d", "m", 4, None),
        (6, "e", "m", None, 0.0),
        (7, "f", "m", 1, 0.99),
        (8, "unknown", "m", 1, 0.0),
    ]
    rows = result(
        metrics.review_queue,
        responses=["ingest_seq response_id prompt_id response_text", *responses],
        predictions=["prediction_id response_id model_name y_pred confidence", *preds],
    )
    expected = [
        ("m", 1, 6, "f", True, 1, 0.99),
        ("m", 2, 3, "c", False, 0, nan),
        ("m", 3, 4, "d", False, 4, None),
        ("m", 4, 1, "a", False, 2, 0.5),
        ("m", 5, 2, "b", False, 3, 0.5),
    ]
    assert_same_rows(rows, expected)


def test_error_examples(result):
    preds = [
        (1, "a", "P", 0, 2),
        (2, "b", "P", 9, 0),
        (3, "a", "P", 4, 2),
        (4, "b", "P", 3, 1),
        (5, "a", "P", 2, 2),
    ]
    preds += [
        (6, None, None, 1, 0),
        (7, "unknown", None, 0, 1),
        (8, "a", None, None, 4),
    ]
    rows = result(
        metrics.error_examples,
        responses=[
            "ingest_seq response_id response_text",
            (2, "a", "resent"),
            (1, "a", " first"),
            (3, "b", None),
        ]
        + [(4, "b", "later"), (5, None, "no id")],
        predictions=[
            "model_name prediction_id response_id prompt_id y_true y_pred",
            *(("m", *row) for row in preds),
        ],
    )
    expected = [
        ("m", "P", 1, 2, "b", 9, 0, 9, None),
        ("m", "P", 2, 1, "a", 0, 2, 2, " first"),
        ("m", "P", 3, 3, "a", 4, 2, 2, " first"),
        ("m", None, 1, 6, None, 1, 0, 1, None),
        ("m", None, 2, 7, "unknown", 0, 1, 1, None),
    ]
    assert_same_rows(rows, expected)


def test_duplicate_conflicts(result):
    responses = [
        (1, "resent", "ﬁne  text", None, "P", None),
        (2, "resent", " fine text\n", None, "P", None),
        (4, None, "Text", 2, None, "S"),
        (3, None, "text", None, "P", "S"),
        (5, None, "text", 2, "P", "S"),
        (6, "Resent", "once", 1, "P", "S"),
    ]
    columns = "ingest_seq response_id response_text human_score prompt_id student_id"
    rows = result(preparation.duplicate_conflicts, responses=[columns, *responses])
    assert_same_rows(
        rows, [(1, "resent", 1, 0, 0, 0, 0, False), (3, None, 2, 1, 2, 1, 0, True)]
    )


def test_evaluate_by_student_group(result):
    students = [
        ("s", "North", 4, "learner"),
        ("s", "North", 4, "learner"),
        ("t", "North", None, "learner"),
    ]
    preds = [("m", "s", 0, 0), ("m", "s", 1, 4), ("m", "t", 4, 1), ("m", "t", 4, 4)]
    preds += [("m", "S", 4, 4), ("m", "s", None, 1)]
    rows = result(
        metrics.evaluate_by_student_group,
        students=["student_id school_id grade_level language_group", *students],
        predictions=["model_name student_id y_true y_pred", *preds],
    )
    expected = [
        ("m", "language_group", "learner", 4, 0.5, 0.5, 7 / 11, 0.0),
        ("m", "language_group", None, 1, 1.0, 1.0, None, 0.0),
        ("m", "school_id", "North", 4, 0.5, 0.5, 7 / 11, 0.0),
        ("m", "school_id", None, 1, 1.0, 1.0, None, 0.0),
        ("m", "grade_level", "4", 2, 0.5, 0.5, 2 / 3, 1.5),
        ("m", "grade_level", None, 3, 2 / 3, 2 / 3, 0.0, -1.0),
    ]
    assert_same_rows(rows, expected)


def test_evaluate_by_quality_flag(result):
    responses = [
        (1, "clean", "P", VALID_RESPONSE_TEXT),
        (2, "clean", "P", ""),
        (3, "noise", "P", "?!"),
        (4, None, "P", VALID_RESPONSE_TEXT),
    ]
    preds = [
        ("m", "clean", 0, 0),
        ("m", "clean", 4, 4),
        ("m", "noise", 1, 2),
        ("m", None, 0, 4),
        ("m", "other", 0, 4),
    ]
    rows = result(
        metrics.evaluate_by_quality_flag,
        responses=["ingest_seq response_id prompt_id response_text", *responses],
        predictions=["model_name response_id y_true y_pred", *preds],
    )
    expected_flagged = [
        ("m", flag, 1, 0.0, 1.0, 0.0)
        for flag in ("flag_too_short", "flag_mostly_punct")
    ]
    assert_same_rows(rows, [("m", "none", 2, 1.0, 1.0, 1.0), *expected_flagged])


CHUNKS = [
    "response_id chunk_index logits",
    ("long", 0, [nan, 0, 0, 0, 99]),
    ("long", 1, [1, 0, 0, 0, -9]),
    ("long", 2, [0, 0, 3, 0, 6]),
    ("long", 2, [0, 0, 3, 0, 6]),
    ("tied", 0, [0, 2, 2, 0, 0]),
    ("tied", 1, [9, 0, 0]),
    ("unusable", 0, [0, None, 0, 0, 0]),
    ("unusable", 1, [0, inf, 0, 0, 0]),
    ("unusable", 2, None),
]


def test_pool_chunk_logits(result):
    expected = [
        ("long", 2, [0.5, 0.0, 1.5, 0.0, -1.5], [1.0, 0.0, 3.0, 0.0, 6.0], 2, 4),
        ("tied", 1, [0.0, 2.0, 2.0, 0.0, 0.0], [0.0, 2.0, 2.0, 0.0, 0.0], 1, 1),
    ]
    assert_same_rows(result(tokens.pool_chunk_logits, chunk_scores=CHUNKS), expected)


def test_evaluate_pooling_methods(result):
    scores = [(1, "long", 2), (2, "tied", 2), (3, "unusable", 1), (4, "long", 0)]
    responses = ["ingest_seq response_id human_score", *scores]
    expected = [
        ("mean", True, 1, 1.0, 1.0, None),
        ("max", True, 1, 0.0, 0.0, 0.0),
        ("first", True, 1, 0.0, 0.0, 0.0),
    ]
    expected += [
        (method, False, 1, 0.0, 1.0, 0.0) for method in ("mean", "max", "first")
    ]
    assert_same_rows(
        result(
            metrics.evaluate_pooling_methods, responses=responses, chunk_scores=CHUNKS
        ),
        expected,
    )


def test_confidence_review_tradeoff(result):
    preds = [
        ("m", 0, 0, 0.9),
        ("m", 1, 4, 0.35),
        ("m", 2, 2, nan),
        ("m", 2, 2, None),
        ("m", None, 2, 1.0),
    ]
    rows = result(
        metrics.confidence_review_tradeoff,
        predictions=["model_name y_true y_pred confidence", *preds],
    )
    expected = [("m", percent, 0.5, 2, 0.5, 0.5, 2 / 3) for percent in range(0, 40, 5)]
    expected += [
        ("m", percent, 0.75, 1, 1.0, 1.0, None) for percent in range(40, 95, 5)
    ]
    expected += [("m", percent, 1.0, 0, None, None, None) for percent in (95, 100)]
    assert_same_rows(rows, expected)


def test_confusion_counts(result):
    preds = [
        ("m", 1, 1),
        ("m", 1, 1),
        ("m", 1, 2),
        ("m", 9, 2),
        ("m", None, 2),
        ("m", 1, None),
        ("n", 1, 1),
    ]
    rows = result(
        metrics.confusion_counts, predictions=["model_name y_true y_pred", *preds]
    )
    expected = [
        ("m", 1, 1, 2, 2 / 3, 1.0),
        ("m", 1, 2, 1, 1 / 3, 0.5),
        ("m", 9, 2, 1, 1.0, 0.5),
    ]
    assert_same_rows(rows, [*expected, ("n", 1, 1, 1, 1.0, 1.0)])


def test_metrics_from_logits(result):
    outputs = [
        ("a", 0, [5, 5, 0, 0, 0]),
        ("b", 1, [9, 0, 0, 0, nan]),
        ("c", 4, [0, 1]),
        ("d", 4, one_hot_logits(4)),
    ]
    outputs += [
        outputs[0],
        ("e", None, one_hot_logits(0)),
        ("f", 2, []),
        ("g", 2, [None, 1]),
        ("h", 2, None),
    ]
    logit_rows = [
        ("run", 1, "a", 2, one_hot_logits(2)),
        ("lone", 1, "a", 2, one_hot_logits(2)),
    ]
    logit_rows += [("run", epoch, *output) for epoch in (2, 3) for output in outputs]
    rows = result(
        metrics.metrics_from_logits,
        eval_logits=["run_id epoch response_id y_true logits", *logit_rows],
    )
    expected = [
        ("lone", 1, 1, 1.0, 1.0, None, True),
        ("run", 1, 1, 1.0, 1.0, None, False),
        ("run", 2, 4, 0.5, 0.5, 7 / 11, True),
        ("run", 3, 4, 0.5, 0.5, 7 / 11, False),
    ]
    assert_same_rows(rows, expected)


def test_truncate_tokens(result):
    max_length_ids = list(range(256))
    sequences = [
        (1, [0, 1, 2, 1, 1], [1, 1, 1, 0, 0]),
        (2, max_length_ids, [1] * 256),
        (3, [*max_length_ids, 7, 2, 1], [1] * 258 + [0]),
    ]
    sequences += [(4, [], []), (5, [1, 1], [0, 0])]
    rows = result(
        tokens.truncate_tokens,
        token_sequences=["sequence_id tok_input_ids tok_attention_mask", *sequences],
    )
    expected = [
        (1, [0, 1, 2], [1, 1, 1], 0),
        (2, max_length_ids, [1] * 256, 0),
        (3, [*range(255), 2], [1] * 256, 2),
    ]
    assert_same_rows(rows, [*expected, (4, [], [], 0), (5, [], [], 0)])


UPLOADS = [
    "source_file record_no raw_record",
    (
        "a.jsonl",
        1,
        '{"response_id": "known", "prompt_id": null, "created_ts": "2025-09-01T08:00:00"}',
    ),
    (
        "a.jsonl",
        1,
        '{"response_id": "known", "prompt_id": null, "created_ts": "2025-09-01T08:00:00"}',
    ),
    ("a.jsonl", 2, '{"response_text": "cut off'),
    ("a.jsonl", 3, '{"extra": {"response_text": "nested"}}'),
    ("b.csv", 1, 'response_text,"prompt_id",response_id,note'),
    ("b.csv", 2, "text,P,known,"),
    ("b.csv", 3, "text,P,Known,"),
    ("b.csv", 4, "too,few"),
    ("c.csv", 1, "Response_id,prompt_id, response_text"),
    ("c.csv", 2, "known,P,text"),
    ("header-only.csv", 1, "response_id,prompt_id,response_text"),
    ("headless.csv", 2, "known,P,text"),
]


def test_intake_report(result):
    responses = ["ingest_seq response_id", (1, "known"), (2, "known"), (3, None)]
    expected = [
        ("a.jsonl", 3, 2, 1, 0, 1, 2, 1),
        ("b.csv", 3, 2, 1, 0, 2, 0, 1),
        ("c.csv", 1, 0, 0, 1, 0, 0, 0),
        ("headless.csv", 1, 0, 0, 1, 0, 0, 0),
    ]
    assert_same_rows(
        result(intake.intake_report, upload_records=UPLOADS, responses=responses),
        expected,
    )


def test_validate_upload_schemas(result):
    expected = [
        ("a.jsonl", 3, ["response_text"], False),
        ("b.csv", 4, [], True),
        ("c.csv", 2, ["response_id", "response_text"], False),
        ("header-only.csv", 1, [], True),
        ("headless.csv", 1, ["response_id", "prompt_id", "response_text"], False),
    ]
    assert_same_rows(
        result(intake.validate_upload_schemas, upload_records=UPLOADS), expected
    )


def test_qc_threshold_sweep(result):
    ten_words = "one two three four five six seven eight nine ten"
    texts = [
        None,
        "just three words",
        "word " * 300,
        "ab??! " * 10,
        f"{ten_words} {'z' * 10}",
        ten_words,
    ]
    responses = [(seq, f"R{seq}", "P", text) for seq, text in enumerate(texts)] + [
        (9, "R5", "P", "resent")
    ]
    columns = "ingest_seq response_id prompt_id response_text"
    rows = result(reporting.qc_threshold_sweep, responses=[columns, *responses])
    expected = [
        *[("min_words", 3, 0, 2), ("min_words", 5, 1, 3), ("min_words", 10, 1, 3)],
        *[
            ("max_chars_outlier", 1000, 1, 4),
            ("max_chars_outlier", 1500, 0, 3),
            ("max_chars_outlier", 3000, 0, 3),
        ],
        *[
            ("punct_percent", 40, 1, 3),
            ("punct_percent", 60, 1, 3),
            ("punct_percent", 80, 0, 2),
        ],
        *[
            ("repeated_char_run", 10, 1, 4),
            ("repeated_char_run", 20, 0, 3),
            ("repeated_char_run", 40, 0, 3),
        ],
    ]
    assert_same_rows(rows, expected)


def test_split_leakage_audit(result):
    # Of the 20 deduplicated rows, the latest 3 go to test and the previous 3 to val. Null timestamps sort last.
    train = [(seq, f"R{seq}", "P", "S", EARLY) for seq in range(4, 18)]
    val = [
        (18, "v1", "P", None, LATE),
        (19, "v2", "P", None, LATE),
        (20, "v3", "p", None, LATE),
    ]
    test = [
        (21, "t1", "p", "S", LATE),
        (1, "t2", None, "T", None),
        (2, "t3", "Q", "T", None),
    ]
    duplicate = (22, "t3", "Q", "T", EARLY)
    responses = [
        "ingest_seq response_id prompt_id student_id created_ts",
        *train,
        *val,
        *test,
        duplicate,
    ]
    expected = [
        ("prompt_id", "val", 3, 2, 1, 2, 2 / 3),
        ("prompt_id", "test", 2, 2, 0, 0, 0.0),
        ("student_id", "val", 0, 0, 0, 0, None),
        ("student_id", "test", 3, 2, 1, 1, 1 / 3),
    ]
    assert_same_rows(
        result(splitting.split_leakage_audit, responses=responses), expected
    )


def test_split_composition(result):
    # A single prompt is assigned to the test split regardless of the seed.
    responses = [
        (1, "a", "P", 9),
        (2, "b", "P", None),
        (3, "c", "P", 10),
        (4, "a", "Q", 1),
        (5, "d", None, 2),
    ]
    columns = "ingest_seq response_id prompt_id human_score"
    expected = [
        ("P", "test", 3, 1.0, 1, "P:3", "9:1; 10:1; None:1"),
        (None, "unassigned", 1, 1.0, 1, "None:1", "2:1"),
    ]
    assert_same_rows(
        result(preparation.split_composition, responses=[columns, *responses]), expected
    )
