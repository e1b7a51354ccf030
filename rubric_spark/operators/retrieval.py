"""Exact top-k text similarity search, using the cosine similarity of TF-IDF vectors.

A scope is a group of queries and documents that may be compared with each other. Most scopes are scored in
:mod:`~rubric_spark.operators.tiles`, which never shuffles candidate pairs. An inverted index join does shuffle them,
so it is used only for scopes with few queries and many documents.

In the index, common terms have long posting lists and add little to any score, so they are skipped wherever that is
safe (MaxScore pruning; Turtle and Flood, "Query evaluation: strategies and optimizations", 1995):

1. Each term's highest-weighted postings supply candidates, whose exact scores give each query a lower bound on its
   k-th best score.
2. A query's most common terms are skipped as long as their maximum combined contribution stays below that bound.
3. The remaining terms are joined with the index, salting frequent ones. Documents that cannot reach the bound even
   with the maximum contribution of the skipped terms are pruned, and those terms are looked up only for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.functions.text import text_or_empty
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.operators.joins import lookup_join, salted_join
from rubric_spark.operators.ranking import top_k_per_group
from rubric_spark.operators.tiles import find_top_k_in_tiles

# Limits join fan-out: each posting in the index matches at most this many queries.
MAX_INDEXED_QUERIES = 32
MIN_INDEXED_TEXTS = 256
# Estimated per-row overhead in bytes, excluding the text.
_ROW_BYTES = 32
_DECIMALS = 9
# Subtracted from the lower bounds so that rounding and ties cannot prune a valid result.
_SCORE_TOLERANCE = 10.0 ** (1 - _DECIMALS)
_CANDIDATES_PER_RESULT = 3
_POSTING_LIST_KEY = ["scope", "term"]
_PAIR_KEY = ["query", "example"]


def find_nearest_texts(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    within: str | None = None,
    id_col: str = "ingest_seq",
    text_col: str = "response_text_norm",
) -> DataFrame:
    """Return the ``k`` most similar ``example`` ids per ``query`` id, with ``similarity`` and a 1-based ``rank_no``.

    Ids must be non-null and unique in each table. Text is split on spaces. A term that occurs in ``D`` of the corpus's
    ``N`` documents is weighted by its term frequency times ``1 + ln((1 + N) / (1 + D))``. Texts are compared only if
    they share a term and, when ``within`` is given, a non-null value in that column. Similarities equal to nine
    decimal places are treated as ties, which are broken by the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, doc_df = (
        _select_text_columns(df, id_col, text_col, within) for df in (queries, corpus)
    )
    doc_df = runtime.materialize(doc_df, "library")
    doc_freqs = (
        doc_df.select(F.explode(F.array_distinct(_words())).alias("term"))
        .groupBy("term")
        .count()
    )
    doc_freqs = runtime.materialize(doc_freqs, "terms")
    num_docs = doc_df.count()

    query_df = runtime.materialize(query_df, "queries")
    is_indexed = (F.col("query_rows") <= MAX_INDEXED_QUERIES) & (
        F.col("text_rows") >= MIN_INDEXED_TEXTS
    )
    scopes = _compute_scope_sizes(query_df, "query").join(
        _compute_scope_sizes(doc_df, "text"), "scope"
    )
    scopes = scopes.withColumns(
        {"scope_no": F.monotonically_increasing_id(), "is_indexed": is_indexed}
    )
    scopes = runtime.materialize(scopes.drop("query_rows"), "scopes")
    bytes_by_indexed = dict(
        scopes.groupBy("is_indexed")
        .agg(F.sum(F.col("query_bytes") + F.col("text_bytes")))
        .collect()
    )
    query_df, doc_df = (
        runtime.materialize(
            lookup_join(df.dropna(subset="scope"), scopes, ["scope"], "id"), "in-scope"
        )
        for df in (query_df, doc_df)
    )
    # Only the first k duplicates of a text can ever be returned, however many students gave the same answer.
    is_large_scope = F.col("text_rows") >= MIN_INDEXED_TEXTS
    doc_df = (
        top_k_per_group(doc_df.filter(is_large_scope), ["scope", "text"], ["id"], k)
        .drop("rank_no")
        .union(doc_df.filter(~is_large_scope))
    )

    tiled_dfs, indexed_dfs = (
        [df.filter(F.col("is_indexed") == use_index) for df in (query_df, doc_df)]
        for use_index in (False, True)
    )
    scored = find_top_k_in_tiles(
        *tiled_dfs, doc_freqs, num_docs, bytes_by_indexed.get(False, 0), k, _DECIMALS
    )
    if True in bytes_by_indexed:
        scored = scored.unionByName(_search_index(*indexed_dfs, doc_freqs, num_docs, k))
    top_k = top_k_per_group(
        scored, ["query"], [F.round("similarity", _DECIMALS).desc(), "example"], k
    )
    return top_k.select("query", "rank_no", "example", "similarity")


def _compute_scope_sizes(rows: DataFrame, side: str) -> DataFrame:
    total_bytes = F.sum(F.octet_length("text") + _ROW_BYTES)
    return rows.groupBy("scope").agg(
        F.count("*").alias(f"{side}_rows"), total_bytes.alias(f"{side}_bytes")
    )


def _search_index(
    query_df: DataFrame, doc_df: DataFrame, doc_freqs: DataFrame, size: int, k: int
) -> DataFrame:
    """Return the ``similarity`` of every pair that could be in its query's top ``k``."""
    query_df = runtime.materialize(
        _compute_normalized_weights(query_df, doc_freqs, size), "query-terms"
    ).withColumnRenamed("id", "query")
    postings = _compute_normalized_weights(doc_df, doc_freqs, size).withColumnsRenamed(
        {"id": "example", "weight": "held"}
    )
    postings = runtime.materialize(postings, "postings")
    planned = runtime.materialize(
        _plan_term_pruning(
            query_df, postings, _compute_similarity_lower_bounds(query_df, postings, k)
        ),
        "query-plans",
    )
    return _complete_partial_scores(
        _contenders(planned, postings), planned.filter("is_skipped"), postings
    )


def _select_text_columns(
    rows: DataFrame, id_col: str, text_col: str, within: str | None
) -> DataFrame:
    require_columns(rows, id_col, text_col, *filter(None, [within]))
    scope = named(within) if within else F.lit(0)
    return rows.select(
        named(id_col).alias("id"),
        scope.alias("scope"),
        text_or_empty(named(text_col)).alias("text"),
    )


def _words() -> Column:
    return F.array_remove(F.split("text", " "), "")


def _weight_product() -> Column:
    return F.col("weight") * F.col("held")


def _compute_normalized_weights(
    texts: DataFrame, doc_freqs: DataFrame, size: int
) -> DataFrame:
    """Return L2-normalized TF-IDF weights, with one row per text and distinct term."""
    terms = texts.select("id", "scope", F.explode(_words()).alias("term"))
    term_freqs = terms.groupBy(terms.columns).agg(F.count("*").alias("times"))
    weight = F.col("times") * (
        1 + F.log((1 + size) / (1 + F.coalesce("count", F.lit(0))))
    )
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("id")))
    term_stats = salted_join(
        term_freqs, doc_freqs, ["term"], "id", "left", sized_by=terms
    )
    return term_stats.select(*terms.columns, (weight / norm).alias("weight"))


def _compute_similarity_lower_bounds(
    query_terms: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Return a lower bound on each query's k-th best similarity, omitting queries with fewer than ``k`` candidates."""
    num_candidates = _CANDIDATES_PER_RESULT * k
    top_postings = top_k_per_group(
        postings, _POSTING_LIST_KEY, [F.desc("held"), "example"], num_candidates
    ).drop("rank_no")
    approx_scores = (
        salted_join(query_terms, top_postings, _POSTING_LIST_KEY, "query")
        .groupBy(_PAIR_KEY)
        .agg(F.sum(_weight_product()).alias("hint"))
    )
    candidates = top_k_per_group(
        approx_scores, ["query"], [F.desc("hint"), "example"], num_candidates
    ).select(*_PAIR_KEY, F.lit(0.0).alias("partial"))
    ranked = top_k_per_group(
        _complete_partial_scores(candidates, query_terms, postings),
        ["query"],
        [F.desc("similarity"), "example"],
        k,
    )
    return ranked.filter(F.col("rank_no") == k).select(
        "query", (F.col("similarity") - _SCORE_TOLERANCE).alias("floor")
    )


def _plan_term_pruning(
    query_terms: DataFrame, postings: DataFrame, lower_bounds: DataFrame
) -> DataFrame:
    """Return the indexed query terms with ``is_skipped`` and two upper bounds on the skipped terms' contribution.

    One bound uses each term's maximum posting weight. The other is the L2 norm of the skipped terms (Cauchy-Schwarz).
    """
    posting_stats = postings.groupBy(_POSTING_LIST_KEY).agg(
        F.count("*").alias("length"), F.max("held").alias("heaviest")
    )
    indexed_terms = (
        salted_join(query_terms, posting_stats, _POSTING_LIST_KEY, "query")
        .join(lower_bounds, "query", "left")
        .fillna({"floor": 0.0})
    )
    query_window = Window.partitionBy("query")
    cumulative_window = query_window.orderBy(F.desc("length"), "term").rowsBetween(
        Window.unboundedPreceding, 0
    )
    upper_bounds = {
        "skipped_most": F.sum(F.col("weight") * F.col("heaviest")).over(
            cumulative_window
        ),
        "skipped_norm": F.sqrt(F.sum(F.col("weight") ** 2).over(cumulative_window)),
    }
    skipped_bounds = {
        name: F.max(F.when(F.col("is_skipped"), F.col(name)).otherwise(0)).over(
            query_window
        )
        for name in upper_bounds
    }
    flagged_terms = indexed_terms.withColumns(upper_bounds).withColumn(
        "is_skipped", F.least(*upper_bounds) < F.col("floor")
    )
    return flagged_terms.withColumns(skipped_bounds).drop("length", "heaviest")


def _contenders(planned: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the pairs that can still reach their query's lower bound, with a ``partial`` score of unskipped terms."""
    matches = salted_join(
        postings, planned.filter("not is_skipped"), _POSTING_LIST_KEY, "example"
    )
    partial_scores = matches.groupBy(
        *_PAIR_KEY, "floor", "skipped_most", "skipped_norm"
    ).agg(
        F.sum(_weight_product()).alias("partial"),
        F.sum(F.col("held") ** 2).alias("used"),
    )
    residual_norm = F.sqrt(F.greatest(1 - F.col("used"), F.lit(0.0)) + _SCORE_TOLERANCE)
    upper_bound = F.col("partial") + F.least(
        "skipped_most", F.col("skipped_norm") * residual_norm
    )
    return partial_scores.filter(upper_bound >= F.col("floor")).select(
        *_PAIR_KEY, "partial"
    )


def _complete_partial_scores(
    pairs: DataFrame, remaining_terms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each pair's ``similarity``: its ``partial`` score plus the contribution of ``remaining_terms``."""
    pairs = runtime.materialize(pairs, "pairs")
    pair_terms = salted_join(
        pairs.select(_PAIR_KEY),
        remaining_terms.select("query", "term", "weight"),
        ["query"],
        "example",
    )
    contributions = salted_join(
        pair_terms, postings, ["example", "term"], "query"
    ).select(*_PAIR_KEY, _weight_product())
    return (
        pairs.union(contributions)
        .groupBy(_PAIR_KEY)
        .agg(F.sum("partial").alias("similarity"))
    )
