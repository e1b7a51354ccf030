"""Split long token sequences into chunks, and pool per-chunk model outputs into one result per response."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark.config import NUM_LABELS, ChunkConfig, require_choice
from rubric_spark.functions import tokens
from rubric_spark.functions.scores import POOLING_METHODS, argmax, has_valid_logits
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.operators.tokenization import IDS, MASK

CHUNK_KEY = ["response_id", "chunk_index"]
LOGIT_POOLING_METHODS = (*POOLING_METHODS, "first")

_AGGREGATES = {
    "mean": F.avg,
    "max": F.max,
    "first": lambda value: F.min_by(value, "chunk_index"),
}


class ChunkColumns(NamedTuple):
    """Output column names for the token id chunks, the attention mask chunks and the chunk count."""

    ids: str
    mask: str
    number: str

    @classmethod
    def prefixed(cls, prefix: str) -> ChunkColumns:
        return cls(
            f"{prefix}input_ids_chunks",
            f"{prefix}attention_mask_chunks",
            f"{prefix}num_chunks",
        )


def add_chunks(
    df: DataFrame,
    config: ChunkConfig = ChunkConfig(),
    ids_col: str = IDS,
    mask_col: str = MASK,
    output_cols: ChunkColumns | None = None,
) -> DataFrame:
    """Add each row's chunks, by default as ``<ids_col>_chunks``, ``<mask_col>_chunks`` and ``num_chunks``.

    Existing padding is chunked like any other token, and no special tokens are added to individual chunks.
    """
    require_columns(df, ids_col, mask_col)
    output_cols = output_cols or ChunkColumns(
        f"{ids_col}_chunks", f"{mask_col}_chunks", "num_chunks"
    )
    return df.withColumns(
        {
            output_cols.ids: tokens.chunks(named(ids_col), config, config.pad_token_id),
            output_cols.mask: tokens.chunks(named(mask_col), config, 0),
            output_cols.number: tokens.chunk_count(F.size(named(ids_col)), config),
        }
    )


def explode_chunks(
    df: DataFrame,
    config: ChunkConfig = ChunkConfig(),
    ids_col: str = IDS,
    mask_col: str = MASK,
) -> DataFrame:
    """Explode to one row per chunk, replacing the full sequence with the chunk's ``input_ids`` and ``attention_mask``.

    Also adds ``num_chunks``, ``chunk_index`` and ``start_offset``. An empty sequence produces no rows.
    """
    require_columns(df, ids_col, mask_col)
    length = F.size(ids_col)
    offset = F.col("start_offset")
    return (
        df.withColumn("num_chunks", tokens.chunk_count(length, config))
        .select(
            "*",
            F.posexplode(tokens.chunk_offsets(length, config)).alias(
                "chunk_index", "start_offset"
            ),
        )
        .withColumn(
            "input_ids",
            tokens.chunk_at(F.col(ids_col), offset, config, config.pad_token_id),
        )
        .withColumn(
            "attention_mask", tokens.chunk_at(F.col(mask_col), offset, config, 0)
        )
        .drop(*{ids_col, mask_col} - {"input_ids", "attention_mask"})
    )


def pool_scores(
    chunk_scores: DataFrame, methods: Sequence[str] = POOLING_METHODS
) -> DataFrame:
    """Return ``n_chunks`` and a ``<method>_score`` per method for each response with at least one scored chunk.

    Chunks are deduplicated on ``CHUNK_KEY``. NaN scores propagate to the pooled score so they are not hidden.
    """
    for method in methods:
        require_choice("pooling method", method, POOLING_METHODS)
    chunks_df = (
        chunk_scores.filter(F.col("score").isNotNull())
        .select(*CHUNK_KEY, "score")
        .dropDuplicates(CHUNK_KEY)
    )
    agg_exprs = [
        _AGGREGATES[method]("score").alias(f"{method}_score") for method in methods
    ]
    return chunks_df.groupBy("response_id").agg(
        F.count("*").alias("n_chunks"), *agg_exprs
    )


def pool_scores_for_responses(
    responses: DataFrame,
    chunk_scores: DataFrame,
    methods: Sequence[str] = POOLING_METHODS,
) -> DataFrame:
    """Left join :func:`pool_scores` onto all response ids; those without chunks get ``n_chunks`` 0 and null scores."""
    response_ids_df = responses.select("response_id").dropna().distinct()
    return response_ids_df.join(
        pool_scores(chunk_scores, methods), "response_id", "left"
    ).fillna({"n_chunks": 0})


def pool_logits(chunk_scores: DataFrame, num_labels: int = NUM_LABELS) -> DataFrame:
    """Return ``n_chunks``, ``<method>_logits`` and ``y_pred_<method>`` per response, for mean, max and first pooling.

    Only chunks with one finite logit per label are used, deduplicated on ``CHUNK_KEY``.
    """
    logit_cols = {
        f"logit_{label}": F.get("logits", label) for label in range(num_labels)
    }
    chunks_df = (
        chunk_scores.filter(has_valid_logits(F.col("logits"), num_labels))
        .select(*CHUNK_KEY, *[logit.alias(name) for name, logit in logit_cols.items()])
        .dropDuplicates(CHUNK_KEY)
    )
    agg_exprs = [
        F.array(*map(_AGGREGATES[method], logit_cols)).alias(f"{method}_logits")
        for method in LOGIT_POOLING_METHODS
    ]
    return (
        chunks_df.groupBy("response_id")
        .agg(F.count("*").alias("n_chunks"), *agg_exprs)
        .withColumns(
            {
                f"y_pred_{method}": argmax(F.col(f"{method}_logits"))
                for method in LOGIT_POOLING_METHODS
            }
        )
    )
