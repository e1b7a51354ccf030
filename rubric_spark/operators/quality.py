"""Data quality metrics and review flags. Checks run on the raw text and flag rows without dropping them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rubric_spark.config import QualityConfig, require_choice
from rubric_spark.functions import text as measure
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.operators.dedupe import deduplicate_with_counts

FLAG_PREFIX = "flag_"
QUALITY_FLAGS = (
    "flag_missing_required",
    "flag_blank",
    "flag_too_short",
    "flag_mostly_punct",
    "flag_non_printable",
    "flag_outlier_length",
    "flag_repeated_char_run",
)


def add_text_measures(df: DataFrame, text_col: str = "response_text") -> DataFrame:
    """Add the non-null columns ``char_count``, ``word_count`` and ``punct_ratio``."""
    require_columns(df, text_col)
    text = named(text_col)
    return df.withColumns(
        {
            "char_count": measure.char_count(text),
            "word_count": measure.word_count(text),
            "punct_ratio": measure.punct_ratio(text),
        }
    )


def add_quality_flags(
    df: DataFrame,
    config: QualityConfig = QualityConfig(),
    text_col: str = "response_text",
) -> DataFrame:
    """Add the text metrics, the seven quality flags and ``needs_review``.

    A row needs review if any column named ``flag_*`` is true, so upstream producers can add custom flags.
    """
    require_columns(df, *config.required_cols)
    flagged = add_text_measures(df, text_col).withColumns(
        _build_flag_expressions(df, config, text_col)
    )
    return flagged.withColumn(
        "needs_review", _any_of(map(_is_flag_set, get_flag_columns(flagged)))
    )


def add_timestamp_flag(df: DataFrame, time_col: str = "created_ts") -> DataFrame:
    """Add ``flag_bad_timestamp`` for null or unparseable timestamps. Call before :func:`add_quality_flags`."""
    require_columns(df, time_col)
    return df.withColumn(
        "flag_bad_timestamp", named(time_col).try_cast("timestamp_ntz").isNull()
    )


def get_flag_columns(df: DataFrame) -> list[str]:
    """Return the names of all review flag columns, including custom flags added upstream."""
    return [name for name in df.columns if name.startswith(FLAG_PREFIX)]


def build_review_reasons(flags: Iterable[str]) -> Column:
    """Build a non-null array of the names of the flags that are true, in alphabetical order."""
    return F.array_compact(
        F.array(*[F.when(_is_flag_set(flag), flag) for flag in sorted(flags)])
    )


def missing_required(df: DataFrame, required_cols: Sequence[str]) -> Column:
    """Return whether any required column is null, or NaN for float columns. Empty strings do not count as missing."""
    float_cols = [
        name
        for name in required_cols
        if isinstance(df.schema[name].dataType, FloatType | DoubleType)
    ]
    return _any_of(
        [
            *(named(name).isNull() for name in required_cols),
            *(F.isnan(named(name)) for name in float_cols),
        ]
    )


def build_flag_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``n``, an ``n_*`` count per quality flag, and ``needs_review_rate``."""
    return [
        F.count("*").alias("n"),
        *[
            F.count_if(flag).alias("n_" + flag.removeprefix(FLAG_PREFIX))
            for flag in QUALITY_FLAGS
        ],
        F.avg(F.col("needs_review").cast("double")).alias("needs_review_rate"),
    ]


def compute_flag_rates(flagged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the quality flag counts, review rate and mean word count for each group."""
    return flagged.groupBy(*by).agg(
        *build_flag_aggregates(), F.avg("word_count").alias("mean_words")
    )


def sweep_thresholds(
    responses: DataFrame,
    candidates: Mapping[str, Sequence[int]],
    config: QualityConfig = QualityConfig(),
    text_col: str = "response_text",
) -> DataFrame:
    """Compute the review workload for each value in ``candidates`` in a single pass, varying one threshold at a time.

    Only the first row for each ID is counted. ``n_flagged`` counts rows marked by the swept flag, and
    ``n_needs_review`` counts rows marked by any quality flag.
    """
    require_columns(responses, *config.required_cols)
    flag_exprs = _build_flag_expressions(responses, config, text_col)
    trial_aggs = []
    for setting, thresholds in candidates.items():
        require_choice("threshold", setting, _SWEEP_CHECKS)
        swept_flag, build_flag = _SWEEP_CHECKS[setting]
        has_other_flag = _any_of(
            F.col(flag) for flag in QUALITY_FLAGS if flag != swept_flag
        )
        for threshold in thresholds:
            trial_col = f"trial_{len(trial_aggs)}"
            flag_exprs[trial_col] = build_flag(named(text_col), threshold)
            trial_aggs.append(
                F.struct(
                    F.lit(setting).alias("setting"),
                    F.lit(threshold).alias("threshold"),
                    F.count_if(trial_col).alias("n_flagged"),
                    F.count_if(F.col(trial_col) | has_other_flag).alias(
                        "n_needs_review"
                    ),
                )
            )
    flagged = deduplicate_with_counts(
        add_text_measures(responses, text_col).withColumns(flag_exprs)
    )
    return flagged.agg(F.array(*trial_aggs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _build_flag_expressions(
    df: DataFrame, config: QualityConfig, text_col: str
) -> dict[str, Column]:
    text = named(text_col)
    return {
        "flag_missing_required": missing_required(df, config.required_cols),
        "flag_blank": ~measure.has_min_words(text, 1),
        "flag_too_short": _is_too_short(text, config.min_words),
        "flag_mostly_punct": _is_mostly_punct(text, config.punct_ratio_thresh),
        "flag_non_printable": measure.has_non_printable(text),
        "flag_outlier_length": _is_too_long(text, config.max_chars_outlier),
        "flag_repeated_char_run": measure.has_char_run(text, config.repeated_char_run),
    }


def _is_too_short(text: Column, min_words: int) -> Column:
    return ~measure.has_min_words(text, min_words) & measure.has_min_words(text, 1)


def _is_too_long(text: Column, max_chars: int) -> Column:
    return measure.char_count(text) > max_chars


def _is_mostly_punct(text: Column, min_ratio: float) -> Column:
    return (F.col("punct_ratio") >= min_ratio) & measure.has_min_words(text, 1)


# Maps each sweepable setting to its flag name and a function that builds the flag from (text, threshold).
_SWEEP_CHECKS = {
    "min_words": ("flag_too_short", _is_too_short),
    "max_chars_outlier": ("flag_outlier_length", _is_too_long),
    "punct_percent": (
        "flag_mostly_punct",
        lambda text, percent: _is_mostly_punct(text, percent / 100),
    ),
    "repeated_char_run": ("flag_repeated_char_run", measure.has_char_run),
}


def _is_flag_set(flag: str) -> Column:
    return F.coalesce(named(flag).try_cast("boolean"), F.lit(False))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
