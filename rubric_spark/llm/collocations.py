"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm.phrase_counts import CountingConfig, count_phrases
from rubric_spark.operators.columns import unpivot_columns
from rubric_spark.operators.joins import salted_join
from rubric_spark.operators.ranking import top_k_per_group

# Use decimals because the products can overflow 64 bits.
_SCORE_SQL = "(1000 * CAST(a AS DECIMAL(19)) * n) div (CAST(l AS DECIMAL(19)) * r)"


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for phrase counting and the number of collocations reported per language.

    A phrase is subsumed by a longer one that contains it and covers at least ``absorb_percent`` of its occurrences.
    """

    counting: CountingConfig = CountingConfig()
    absorb_percent: int = 100
    top: int = 2000

    def __post_init__(self) -> None:
        if min(self.absorb_percent, self.top) < 1:
            raise ValueError("absorb_percent and top must be at least 1")


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the top phrases per language according to :func:`score_phrases`, with a 1-based ``rank``.

    Phrases are ranked by descending score, then descending count, then byte order. Texts, null languages, duplicate
    rows and empty input are handled as in :func:`~rubric_spark.llm.phrase_counts.count_phrases`.
    """
    counts = runtime.materialize(
        count_phrases(docs, config.counting, text_col, lang_col), "phrases"
    )
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    top_phrases = top_k_per_group(
        score_phrases(counts, config.absorb_percent),
        ["lang"],
        order_by,
        config.top,
        "rank",
    )
    return top_phrases.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(
    counts: DataFrame, absorb_percent: int = CollocationConfig.absorb_percent
) -> DataFrame:
    """Score every counted multi-word phrase that is not subsumed by a longer one.

    A phrase that occurs ``a`` times among ``n`` words, and whose left and right parts occur ``l`` and ``r`` times,
    scores ``floor(1000 * a * n / (l * r))``, so 1000 is chance level. The lowest-scoring split point is used, and
    ties go to the earliest.
    """
    candidates = counts.filter(F.col("n_words") > 1).withColumnRenamed("count", "a")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    part_exprs = {
        "l": F.expr("substring_index(phrase, ' ', cut)"),
        "r": F.expr("substring_index(phrase, ' ', cut - n_words)"),
        "n": F.lit(""),
    }
    parts = splits.select(
        "lang", "phrase", "a", "cut", unpivot_columns("side", "part", part_exprs)
    )
    count_lookup = counts.select("lang", F.col("phrase").alias("part"), "count")
    parts = runtime.materialize(
        salted_join(parts, count_lookup, ["lang", "part"], "phrase"), "phrase-parts"
    )

    part_counts = [
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(side)
        for side in part_exprs
    ]
    min_scores = (
        parts.groupBy("lang", "phrase", "a", "cut")
        .agg(*part_counts)
        .groupBy("lang", "phrase", "a")
        .agg(
            F.min(
                F.struct(F.expr(_SCORE_SQL).alias("score"), "cut", *part_exprs)
            ).alias("weakest")
        )
        .select(
            "lang",
            "phrase",
            "a",
            *(f"weakest.{name}" for name in (*part_exprs, "score")),
        )
    )
    # Checking the split parts is enough: any subsuming phrase contains a one-word extension of the subsumed phrase
    # that is at least as frequent.
    subsumed = parts.filter(
        100 * F.col("a") >= absorb_percent * F.col("count")
    ).selectExpr("lang", "part AS phrase")
    return min_scores.join(subsumed.distinct(), ["lang", "phrase"], "left_anti")
