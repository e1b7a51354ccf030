"""Each operator with its production settings over a directory of Parquet tables, as a function of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Most queries return one row per
input row. Long lists are returned as SHA-256 digests so that runs can be compared without storing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm import bpe, pii, secret_scan, toxicity
from rubric_spark.llm.clustering import Centroids, assign_clusters, add_cluster_stats
from rubric_spark.llm.collocations import mine_collocations
from rubric_spark.llm.decontamination import find_contamination
from rubric_spark.llm.jaccard_join import find_similar_groups
from rubric_spark.llm.language_id import LanguageFilters, identify_language
from rubric_spark.llm.language_model import LanguageModel, score_texts
from rubric_spark.llm.licenses import find_licenses
from rubric_spark.llm.quality_rules import apply_quality_rules, learn_quality_rules
from rubric_spark.llm.text_statistics import add_text_statistics
from rubric_spark.llm.url_filter import classify_urls, build_rule_table
from rubric_spark.sources.readers import table_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(one_in: int = 4) -> Column:
    """Return a predicate that selects the documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return toxicity.ToxicityModel.fit(read(spark, data_dir, "documents"), labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its own URL rule, falling back to the rules of its aliases."""
    classified = classify_urls(
        read(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_alias"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, learn rejection rules from the labelled documents, and flag the documents to keep."""
    statistics = runtime.materialize(
        add_text_statistics(_read_texts(spark, data_dir)).drop("text"), "statistics"
    )
    verdicts = apply_quality_rules(
        statistics, learn_quality_rules(statistics, read(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length(F.col("item_ids")).alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the best match and the spans of all matches."""
    matches = F.col("license_matches")
    best_match = F.get(
        matches,
        (F.array_position(matches["dice"], F.array_max(matches["dice"])) - 1).cast(
            "int"
        ),
    )
    return find_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        _array_length(matches).alias("n_matches"),
        best_match["license_id"].alias("license"),
        best_match["dice"].alias("dice"),
        F.array_join("licenses", ",").alias("licenses"),
        _format_spans(matches, "license_id").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    scored = toxicity.add_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir), out_col="score"
    )
    predicted = (F.col("score") >= toxicity.DEFAULT_TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest for the fixed-pattern kinds."""
    findings = secret_scan.find_secrets(_read_texts(spark, data_dir))
    return findings.select(
        "doc_id", *_span_summary(F.col("secrets"), secret_scan.FIXED_KINDS)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    encoded = bpe.encode(
        _read_texts(spark, data_dir), bpe.Vocabulary.load(spark), decoded_col="decoded"
    )
    return encoded.select(
        "doc_id",
        _array_length(F.col("token_ids")).alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans and scores in each document, with counts and a digest for the high-confidence kinds."""
    findings = pii.find_pii(_read_texts(spark, data_dir))
    scores = F.array_join(F.col("pii.score").cast("array<string>"), ",").alias(
        "span_scores"
    )
    return findings.select(
        "doc_id", *_span_summary(F.col("pii"), pii.HIGH_CONFIDENCE_KINDS), scores
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag those held out from fitting the filters."""
    filters = LanguageFilters.fit(
        runtime.repartition_if_small(
            read(spark, data_dir, "documents").filter(~held_out())
        )
    )
    predictions = identify_language(_read_texts(spark, data_dir), filters)
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of the shingle similarity graph."""
    return find_similar_groups(read(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of 40 clusters, with its distance and the per-cluster and total inertia."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    centroids = Centroids.fit(vectors)
    with_stats = add_cluster_stats(
        assign_clusters(vectors, centroids).drop("embedding"), centroids
    )
    return with_stats.drop("cluster_size")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words with at least 100 occurrences."""
    return mine_collocations(
        runtime.repartition_if_small(
            read(spark, data_dir, "documents").select("text", "lang")
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus, and flag the held-out 1/7."""
    texts = _read_texts(spark, data_dir)
    is_held_out = held_out(one_in=7)
    model = LanguageModel.fit(texts.filter(~is_held_out))
    scored = score_texts(texts, model).withColumn(
        "train_tokens", F.lit(model.size.n_tokens).cast("long")
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), *metric_cols)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runtime.repartition_if_small(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def _array_length(values: Column) -> Column:
    return F.size(values).cast("long")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )


def _filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    counts = [
        _array_length(_filter_by_kind(spans, kind)).alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        _sha256(_format_spans(_filter_by_kind(spans, *base_kinds))).alias(
            "base_sha256"
        ),
        _format_spans(spans).alias("spans"),
    ]
