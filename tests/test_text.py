"""Tests for text metrics, quality flags, normalization and prompt layouts. All malformed text is synthetic."""

import math
import unicodedata

import pytest

from rubric_spark import (
    MissingColumnsError,
    PromptConfig,
    QualityConfig,
    add_length_bin,
    add_normalized_text,
    add_prompt_context,
    add_quality_flags,
    missing_columns,
)
from rubric_spark.operators.quality import (
    add_text_measures,
    add_timestamp_flag,
    get_flag_columns,
    build_review_reasons,
)
from tests.support import column, make_df

RESPONSE_SCHEMA = "response_id string, prompt_id string, response_text string"

FLAG_CASES = [
    (None, {"missing_required", "blank"}),
    ("", {"blank"}),
    (" " * 19, {"blank"}),
    (" " * 20, {"blank", "repeated_char_run"}),
    ("\n" * 20, {"blank"}),
    ("\r" * 20, {"blank", "repeated_char_run"}),
    ("one two three four", {"too_short"}),
    ("one two\xa0three\u3000four\tfive", set()),
    ("ab!!!", {"too_short", "mostly_punct"}),
    ("abc!!!", {"too_short"}),
    ("___", {"too_short"}),
    ("\u200b", {"too_short", "mostly_punct"}),
    ("a\x1fb c d e", {"non_printable"}),
    ("a b c d e\x80", set()),
    ("\U0001f600" * 10, {"too_short", "mostly_punct"}),
    ("\U0001f600" * 20, {"too_short", "mostly_punct", "repeated_char_run"}),
    ("aA" * 750, {"too_short"}),
    ("A" * 1501, {"too_short", "repeated_char_run", "outlier_length"}),
]


def collect_review_reasons(flagged_df):
    reasons = column(
        flagged_df.withColumn(
            "reasons", build_review_reasons(get_flag_columns(flagged_df))
        ),
        "reasons",
    )
    return [
        {name.removeprefix("flag_") for name in flag_names} for flag_names in reasons
    ]


def test_quality_flag_boundary_cases(spark):
    flagged_df = add_quality_flags(
        make_df(spark, RESPONSE_SCHEMA, [("R", "P", text) for text, _ in FLAG_CASES])
    )
    assert collect_review_reasons(flagged_df) == [
        expected for _, expected in FLAG_CASES
    ]
    assert column(flagged_df, "needs_review") == [
        bool(expected) for _, expected in FLAG_CASES
    ]


def test_thresholds_and_required_columns_are_configurable(spark):
    df = make_df(
        spark,
        "weight double, response_text string",
        [(1.0, "hi you"), (math.nan, "hmmm, well")],
    )
    config = QualityConfig(
        ("weight",),
        min_words=2,
        max_chars_outlier=6,
        punct_ratio_thresh=0.1,
        repeated_char_run=3,
    )
    assert collect_review_reasons(add_quality_flags(df, config)) == [
        set(),
        {"missing_required", "outlier_length", "mostly_punct", "repeated_char_run"},
    ]


def test_upstream_flag_columns_trigger_review(spark):
    valid_row = ("R", "P", "five words are quite enough")
    df = make_df(
        spark,
        f"{RESPONSE_SCHEMA}, `flag_v1.2` boolean, flag_count int",
        [(*valid_row, True, 0), (*valid_row, None, None), (*valid_row, False, 2)],
    )
    assert column(add_quality_flags(df), "needs_review") == [True, False, True]


def test_invalid_timestamps_are_flagged(spark):
    df = make_df(
        spark, "created_ts string", [("2026-01-12 08:00:00",), ("yesterday",), (None,)]
    )
    assert column(add_timestamp_flag(df), "flag_bad_timestamp") == [False, True, True]


def test_missing_columns_preserves_order_and_is_case_sensitive(spark):
    df = make_df(spark, "Response_Id string, prompt_id string", [])
    assert missing_columns(df, QualityConfig().required_cols) == [
        "response_id",
        "response_text",
    ]
    with pytest.raises(MissingColumnsError, match="response_id, response_text"):
        add_quality_flags(df)


def test_normalizes_whitespace_and_unicode_but_preserves_case_and_punctuation(spark):
    cases = {
        None: "",
        "This   is \n a   test.": "This is a test.",
        "Hello\u200bWorld": "HelloWorld",
        "Hello\u200b  World": "Hello World",
        "I Don't like it!!!": "I Don't like it!!!",
        " padded ": "padded",
        "ﬁ\u200bＡ\xa0x": "fiA x",
        "a\x07b\r\nc": "a b c",
        "e\u0301": "\xe9",
        "e\u200b\u0301": "e\u0301",
    }
    df = add_normalized_text(
        make_df(spark, "answer string", [(text,) for text in cases]), "answer"
    )
    assert df.columns == ["answer", "answer_raw", "answer_norm"]
    assert dict(df.select("answer_raw", "answer_norm").collect()) == cases


@pytest.mark.parametrize(
    ("config", "expected"),
    [
        (
            PromptConfig(),
            [
                "Q? [SEP] r",
                " [SEP] r",
                "[PROMPT_ID=P1] [SEP] ",
                "[PROMPT_ID=UNKNOWN] [SEP] r",
            ],
        ),
        (
            PromptConfig(sep="|", include_prompt_text=False),
            [
                "[PROMPT_ID=P1]|r",
                "[PROMPT_ID=P1]|r",
                "[PROMPT_ID=P1]|",
                "[PROMPT_ID=UNKNOWN]|r",
            ],
        ),
        (
            PromptConfig("template", prompt_prefix="Q: ", response_prefix="A: "),
            [
                "Q: Q?\nA: r",
                "Q: \nA: r",
                "Q: [PROMPT_ID=P1]\nA: ",
                "Q: [PROMPT_ID=UNKNOWN]\nA: r",
            ],
        ),
        (
            PromptConfig("id_prefix"),
            [
                "[PROMPT_ID=P1] r",
                "[PROMPT_ID=P1] r",
                "[PROMPT_ID=P1] ",
                "[PROMPT_ID=None] r",
            ],
        ),
    ],
)
def test_prompt_layouts(spark, config, expected):
    df = make_df(
        spark,
        "prompt_id string, prompt_text string, response_text_norm string",
        [("P1", "Q?", "r"), ("P1", "", "r"), ("P1", None, None), (None, None, "r")],
    )
    assert column(add_prompt_context(df, config), "model_text") == expected


def test_prompt_context_requires_only_response_column(spark):
    df = make_df(spark, "answer string", [("r",)])
    assert column(add_prompt_context(df, response_col="answer"), "model_text") == [
        "[PROMPT_ID=UNKNOWN] [SEP] r"
    ]
    with pytest.raises(KeyError, match="response_text_norm"):
        add_prompt_context(df)


def test_length_bins_are_right_inclusive(spark):
    bins = {
        0: "[0,50]",
        50: "[0,50]",
        51: "(50,150]",
        300: "(150,300]",
        10_000: "(300,10000]",
        10_001: None,
    }
    df = make_df(
        spark, "text string", [(None,), *[("\U0001f600" * length,) for length in bins]]
    )
    assert (
        dict(add_length_bin(df, "text").select("text_length", "len_bin").collect())
        == bins
    )
    with pytest.raises(ValueError, match="ascending"):
        add_length_bin(df, "text", edges=(5, 5))
