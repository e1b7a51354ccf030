"""Text scoring with an n-gram language model whose counts are stored in log-frequency Bloom filters.

A token's probability interpolates its relative frequency at each context length with its probability at the next
shorter length, down to add-one smoothed unigrams (Jelinek and Mercer, 1980). All of these counts come from probing the
filters. An n-gram's count is capped by the counts of the two (n-1)-grams it contains, which removes most false
positives (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

The filters are broadcast, so scoring takes a single pass without a shuffle. If they exceed ``max_broadcast_bytes``,
the lookup keys are shuffled to the filter shards instead, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from rubric_spark import files, runtime
from rubric_spark.llm import frequency_filter, ngram_store
from rubric_spark.llm.batches import to_struct_array, sanitize_text_column, text_udf
from rubric_spark.llm.ngram_store import (
    PAYLOAD_COLUMNS,
    SLICE_BYTES,
    NGrams,
    packed,
    shard_ranges,
    unpack_binary,
)
from rubric_spark.operators.columns import (
    column_or_null,
    named,
    make_unique_column_name,
)

MAX_BROADCAST_BYTES = 256 << 20
_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
# Estimated size of a row in a block, excluding its text.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings for the n-gram order, count storage and smoothing.

    Counts are quantized in powers of ``base``, and 12 ``bits_per_entry`` give a false positive rate of about 1% per
    probe. A context seen ``c`` times has the weight ``context_weight * c / (c + half_trust)``. There is one shard for
    every ``shard_text_bytes`` of training text.
    """

    order: int = 2
    base: float = 1.5
    bits_per_entry: int = 12
    context_weight: float = 0.7
    half_trust: float = 200.0
    shard_text_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.order, self.bits_per_entry, self.shard_text_bytes) < 1:
            raise ValueError(
                "order, bits_per_entry and shard_text_bytes must be at least 1"
            )
        if self.base < 1.2:
            raise ValueError(
                "base must be at least 1.2, so that a level fits in a byte"
            )
        if not (0 <= self.context_weight < 1 and self.half_trust > 0):
            raise ValueError(
                "context_weight must be from 0 to below 1, and half_trust above 0"
            )


@dataclass(frozen=True)
class CorpusSize:
    """Training corpus counts (tokens, distinct tokens and distinct n-grams), plus the model's size and shard count."""

    n_tokens: int
    n_types: int
    n_grams: int
    stored_bytes: int
    shards: int


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram language model backed by persisted ``shards`` (:mod:`rubric_spark.llm.ngram_store`)."""

    shards: DataFrame
    size: CorpusSize
    config: LanguageModelConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: LanguageModelConfig = LanguageModelConfig(),
        text_col: str = "text",
        path: str | None = None,
    ) -> LanguageModel:
        """Count the n-grams of all texts, and save the model to the new directory ``path`` or to scratch space.

        Text is split on ASCII whitespace, with A to Z lowercased, and an end-of-text token is appended. A null or
        blank text consists of that token alone. Long texts are not truncated, and duplicate rows are all counted. A
        model fitted on empty input has an empty vocabulary and gives every text a log-probability of 0.
        """
        spark = docs.sparkSession
        texts = docs.select(sanitize_text_column(docs, text_col).alias("text"))
        path = path or runtime.scratch_path(spark, "language-model")
        num_shards = _estimate_partition_count(texts, config.shard_text_bytes)
        lower_bounds = frequency_filter.level_lower_bounds(config.base)
        shards = ngram_store.build_shards(
            texts, num_shards, config.order, lower_bounds, config.bits_per_entry
        )
        shards.withColumn(
            "stored_bytes", sum(map(F.octet_length, PAYLOAD_COLUMNS))
        ).write.parquet(f"{path}/shards")
        totals = map(F.sum, ("n_tokens", "n_types", "n_grams", "stored_bytes"))
        size = CorpusSize(
            *(
                total or 0
                for total in spark.read.parquet(f"{path}/shards").agg(*totals).first()
            ),
            num_shards,
        )
        files.write_json(
            spark,
            f"{path}/model.json",
            {"size": asdict(size), "settings": asdict(config)},
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model that :meth:`fit` saved to ``path``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        shards = spark.read.parquet(f"{path}/shards")
        return cls(
            shards,
            CorpusSize(**metadata["size"]),
            LanguageModelConfig(**metadata["settings"]),
        )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    id_col: str = "doc_id",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the model's log10 probability of the text, and its per-token ``perplexity``.

    Also adds ``n_tokens``, the in-vocabulary token count ``n_known``, and the baseline ``base_score``, the log10
    probability under add-one smoothed unigrams with exact counts. The id is only used to spread duplicate texts across
    partitions, and may be null or missing.

    A null or blank text is a single end-of-text token. Long texts are not truncated, duplicate rows get identical
    results, empty input yields empty output, and existing columns with the same names as the output columns are
    overwritten.
    """
    scores_col = make_unique_column_name("scores", docs)
    if model.size.stored_bytes <= max_broadcast_bytes:
        scored = _score_with_broadcast(docs, model, text_col, scores_col)
    else:
        scored = _score_with_shuffle(docs, model, text_col, id_col, scores_col)
    output_cols = {field.name: F.col(scores_col)[field.name] for field in _SCORES_TYPE}
    return scored.withColumns(
        {
            **output_cols,
            "perplexity": F.pow(10.0, -output_cols["score"] / output_cols["n_tokens"]),
        }
    ).drop(scores_col)


def _estimate_partition_count(texts: DataFrame, partition_bytes: int) -> int:
    return max(
        math.ceil(
            (
                texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[
                    0
                ]
                or 0
            )
            / partition_bytes
        ),
        1,
    )


def _score_with_broadcast(
    docs: DataFrame, model: LanguageModel, text_col: str, out_col: str
) -> DataFrame:
    """Score texts by distributing the shards to every executor as a single file.

    Workers memory-map the file instead of each loading a copy, so executor memory does not grow with the core count.
    """
    spark = docs.sparkSession
    size = model.size
    config = model.config
    text = sanitize_text_column(docs, text_col)
    max_level = len(frequency_filter.level_lower_bounds(config.base))
    path = runtime.scratch_path(spark, "filters")
    shard_offsets = {}

    def iter_shard_payloads() -> Iterator[bytes]:
        start = 0
        for shard, *payloads in model.shards.select(
            "shard", *PAYLOAD_COLUMNS
        ).toLocalIterator():
            shard_offsets[shard] = start, np.cumsum(
                [len(payload) for payload in payloads]
            )
            start += sum(map(len, payloads))
            yield from payloads

    files.write_bytes(spark, path, iter_shard_payloads())
    spark.sparkContext.addFile(files.get_uri(spark, path))

    def mmap_shard(shard: int) -> dict[str, np.ndarray]:
        start, ends = shard_offsets[shard]
        data = np.memmap(
            SparkFiles.get(path.rpartition("/")[2]),
            mode="r",
            offset=start,
            shape=ends[-1],
        )
        return dict(zip(PAYLOAD_COLUMNS, np.split(data, ends[:-1])))

    def score_with_filters(texts: pa.Array) -> pa.Array:
        ngrams = NGrams.of(texts, config.order)
        shard_ids, offsets = shard_ranges(ngrams.keys, size.shards)
        lookup_results = [
            ngram_store.look_up(
                mmap_shard(shard) if shard in shard_offsets else None, keys, max_level
            )
            for shard, keys in zip(
                shard_ids.tolist(), np.split(ngrams.keys, offsets[1:-1])
            )
        ]
        return _scores(ngrams, *map(np.concatenate, zip(*lookup_results)), size, config)

    return docs.withColumn(
        out_col, text_udf(score_with_filters, _SCORES_TYPE, SLICE_BYTES)(text)
    )


def _score_with_shuffle(
    docs: DataFrame, model: LanguageModel, text_col: str, id_col: str, out_col: str
) -> DataFrame:
    """Score texts by hash-partitioning rows into blocks and looking up each block's distinct n-grams once."""
    size, config = model.size, model.config
    text = sanitize_text_column(docs, text_col)
    num_blocks = max(
        _estimate_partition_count(docs.select(text.alias("text")), SLICE_BYTES),
        runtime.estimate_task_slots(docs.sparkSession),
    )
    block_col = make_unique_column_name("block", docs)
    sanitized_col = make_unique_column_name("text", docs)
    with_block_id = docs.withColumn(
        block_col,
        F.pmod(F.xxhash64(column_or_null(docs, id_col), text), F.lit(num_blocks)).cast(
            "int"
        ),
    )
    blocks = with_block_id.repartitionById(num_blocks, block_col).withColumn(
        sanitized_col, text
    )
    # Cast to binary so that invalid UTF-8 round-trips unchanged.
    blocks = blocks.withColumn(text_col, named(text_col).cast("binary"))

    def extract_ngrams(rows: pa.Table) -> NGrams:
        return NGrams.of(rows[sanitized_col].combine_chunks(), config.order)

    def build_lookup_requests(rows: pa.Table) -> pa.Table:
        keys = extract_ngrams(rows).keys
        shard_ids, offsets = shard_ranges(keys, size.shards)
        return pa.table(
            {
                "shard": shard_ids,
                "asker": pa.repeat(rows[block_col][0], len(shard_ids)),
                "keys": packed(keys, offsets),
            }
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        levels = unpack_binary(responses["levels"], np.uint8)
        counts = unpack_binary(responses["counts"], np.int64)
        return rows.select(["row"]).append_column(
            "scores", _scores(extract_ngrams(rows), levels, counts, size, config)
        )

    rows = blocks.select(
        block_col, sanitized_col, F.struct(*map(named, docs.columns)).alias("row")
    )
    requests = rows.groupBy(block_col).applyInArrow(
        build_lookup_requests, "shard int, asker int, keys binary"
    )
    max_level = len(frequency_filter.level_lower_bounds(config.base))
    responses = ngram_store.look_up_requests(
        model.shards, size.shards, requests, max_level
    )
    schema = StructType([rows.schema["row"]]).add(
        "scores", from_arrow_type(_SCORES_TYPE)
    )
    responses_by_block = responses.repartitionById(num_blocks, "asker").groupBy("asker")
    scored = (
        rows.groupBy(block_col)
        .cogroup(responses_by_block)
        .applyInArrow(score_block, schema)
    )
    flattened = scored.select("row.*", F.col("scores").alias(out_col))
    return flattened.withColumn(text_col, named(text_col).cast("string"))


def _scores(
    ngrams: NGrams,
    levels: np.ndarray,
    token_counts: np.ndarray,
    size: CorpusSize,
    config: LanguageModelConfig,
) -> pa.StructArray:
    """Compute each text's scores from the filter level and exact token count of each of its n-gram keys."""
    counts_by_level = frequency_filter.level_representative_counts(
        frequency_filter.level_lower_bounds(config.base)
    )
    denominator = size.n_tokens + size.n_types + 1
    current_levels, *higher_order_levels = np.append(levels, np.uint8(0))[ngrams.codes]
    probabilities = (
        np.minimum(counts_by_level[current_levels], size.n_tokens) + 1
    ) / denominator
    for raw_levels, codes in zip(higher_order_levels, ngrams.codes[1:]):
        context_levels = np.roll(current_levels, 1) * (codes >= 0)
        current_levels = np.minimum(
            raw_levels, np.minimum(context_levels, current_levels)
        )
        weight_per_count = config.context_weight / (
            counts_by_level[context_levels] + config.half_trust
        )
        probabilities += weight_per_count * (
            counts_by_level[current_levels]
            - counts_by_level[context_levels] * probabilities
        )

    is_predicted = ngrams.places > 0
    exact_counts = token_counts[ngrams.codes[0]]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(ngrams.texts, values * is_predicted)

    return to_struct_array(
        n_tokens=sum_per_text(is_predicted).astype(np.int64),
        n_known=sum_per_text(exact_counts > 0).astype(np.int64),
        base_score=sum_per_text(np.log10((exact_counts + 1) / denominator)),
        score=sum_per_text(np.log10(probabilities)),
    )
