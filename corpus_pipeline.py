"""Corpus preprocessing: toxicity filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. Null and empty
texts pass every stage and produce no tokens, long texts are not truncated, and empty input gives empty output. Nulls in
other columns have no effect, and extra columns pass through regardless of their names. Duplicate rows are treated
identically until the second stage deduplicates them.

    spark-submit corpus_pipeline.py <input directory> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm import bpe
from rubric_spark.llm.decontamination import drop_contaminated
from rubric_spark.llm.jaccard_join import drop_near_duplicates
from rubric_spark.llm.queries import read, toxicity_model
from rubric_spark.llm.secret_scan import redact_secrets
from rubric_spark.llm.toxicity import drop_toxic
from rubric_spark.operators.columns import make_unique_column_name


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``labels``. Keep all if either class is missing."""
    return drop_toxic(runtime.repartition_if_small(docs), toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark passages. Keep all if the benchmark is empty."""
    return drop_contaminated(
        runtime.repartition_if_small(docs), read(spark, sf_dir, "benchmark")
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, and update ``n_chars`` where the text changed."""
    original_text_col = make_unique_column_name("original", docs)
    redacted_df = redact_secrets(
        runtime.repartition_if_small(docs).withColumn(original_text_col, F.col("text"))
    )
    if "n_chars" in docs.columns:
        new_length = F.when(
            F.col("text") != F.col(original_text_col),
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(new_length, "n_chars")
        )
    return redacted_df.drop(original_text_col)


def with_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the original text.

    Existing columns with these names are preserved and prefixed with an underscore.
    """
    docs = docs.withColumnsRenamed(
        {
            name: make_unique_column_name(name, docs)
            for name in ("token_ids", "n_tokens", "round_trip")
        }
    )
    decoded_col = make_unique_column_name("decoded", docs)
    encoded_df = bpe.encode(
        runtime.repartition_if_small(docs),
        bpe.Vocabulary.load(spark),
        decoded_col=decoded_col,
    )
    is_lossless = F.col(decoded_col) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "round_trip": is_lossless}
    ).drop(decoded_col)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("tokenization", with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each reads the last one's result from under ``spark.checkpoint.dir``."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = runtime.materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder of tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
