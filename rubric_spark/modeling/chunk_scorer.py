"""Chunk-and-pool scoring, which handles long responses without truncation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark.config import ChunkConfig, TokenizerConfig
from rubric_spark.functions.scores import POOLING_METHODS, pool
from rubric_spark.modeling.scorer import (
    Scorer,
    ScorerConfig,
    filter_labelled,
    with_features,
)
from rubric_spark.operators.chunking import explode_chunks
from rubric_spark.operators.model_input import add_model_text
from rubric_spark.operators.tokenization import tokenize_untruncated


@dataclass(frozen=True)
class ChunkScorer:
    """A scorer that uses each chunk's token ids as features, bundled with its tokenizer and chunking configs."""

    scorer: Scorer
    tokenizer: TokenizerConfig
    chunks: ChunkConfig

    @classmethod
    def fit(
        cls,
        responses: DataFrame,
        config: ScorerConfig = ScorerConfig(),
        tokenizer_config: TokenizerConfig = TokenizerConfig(),
        chunk_config: ChunkConfig = ChunkConfig(pad_to_chunk=False),
    ) -> ChunkScorer:
        """Fit on all chunks of the labelled responses, using each response's score as the label for its chunks."""
        features_df = _build_chunk_features(
            filter_labelled(responses, config.num_labels),
            config,
            tokenizer_config,
            chunk_config,
        )
        return cls(
            Scorer.fit_features(features_df, config), tokenizer_config, chunk_config
        )

    def score(self, responses: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with each response's ordered ``chunk_scores`` and their mean and maximum.

        The ``keep`` columns must uniquely identify a row. A chunk's score is its expected rubric score, and ``y_pred``
        is the mean rounded half up. Each collected list holds one value per chunk of a single response, so it is far
        smaller than the source row.
        """
        features_df = _build_chunk_features(
            responses, self.scorer.config, self.tokenizer, self.chunks
        )
        predictions_df = self.scorer.predict_features(features_df)
        labels = range(self.scorer.config.num_labels)
        expected_score = F.least(
            sum(label * F.col("probabilities")[label] for label in labels),
            F.lit(labels[-1]),
        )
        ordered_scores = F.sort_array(
            F.collect_list(F.struct("chunk_index", expected_score.alias("score")))
        )["score"]
        return (
            predictions_df.groupBy(*keep, "num_chunks")
            .agg(ordered_scores.alias("chunk_scores"))
            .withColumns(
                {
                    f"{method}_score": pool(F.col("chunk_scores"), method)
                    for method in POOLING_METHODS
                }
            )
            .withColumn("y_pred", F.round("mean_score").cast("int"))
        )


def _build_chunk_features(
    responses: DataFrame,
    config: ScorerConfig,
    tokenizer_config: TokenizerConfig,
    chunk_config: ChunkConfig,
) -> DataFrame:
    tokenized_df = tokenize_untruncated(
        add_model_text(responses, config.prompt), tokenizer_config
    )
    return with_features(explode_chunks(tokenized_df, chunk_config), F.col("input_ids"))
