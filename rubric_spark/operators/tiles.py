"""Tiled comparison of queries with every document in their scope, without shuffling or storing candidate pairs.

A tile holds a block of queries, a block of documents and their term statistics. A large scope is partitioned into a
grid of tiles, while small scopes share a tile. Each task scores common terms with a dense matrix product and rare terms
with posting lists, and returns only the top matches for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate maximum size of the text on each side of a tile.
BLOCK_BYTES = 8 << 20
# Scopes share a tile if at least this many of their size would fit in one block.
_SCOPES_PER_TILE = 16
# Processing one posting costs about as much as this many cells of a matrix product.
_CELLS_PER_POSTING = 200
_MATRIX_CELLS = 1 << 22
_SCORE_CELLS = 1 << 20


class _SparseWeights(NamedTuple):
    """Sparse (COO) weights for ``size`` texts: one entry per text and distinct term, sorted by row (``owners``)."""

    size: int
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def texts(self, start: int, end: int) -> _SparseWeights:
        span = slice(*np.searchsorted(self.owners, [start, end]))
        return _SparseWeights(
            min(end, self.size) - start,
            self.owners[span] - start,
            self.terms[span],
            self.weights[span],
        )

    def pick(self, indexer: np.ndarray) -> _SparseWeights:
        return _SparseWeights(
            self.size, self.owners[indexer], self.terms[indexer], self.weights[indexer]
        )

    def matrix(self, columns: np.ndarray, num_columns: int) -> np.ndarray:
        """Return a dense matrix with one row per text. ``columns`` maps terms to columns; negative ones are omitted."""
        selected = self.pick(columns[self.terms] >= 0)
        dense = np.zeros((self.size, num_columns))
        dense[selected.owners, columns[selected.terms]] = selected.weights
        return dense


def find_top_k_in_tiles(
    queries: DataFrame,
    docs: DataFrame,
    doc_freqs: DataFrame,
    size: int,
    total_bytes: int,
    k: int,
    decimals: int,
) -> DataFrame:
    """Return the top ``k`` ``example`` ids with a positive ``similarity`` per ``query`` and document block.

    ``queries`` and ``docs`` both have ``id``, ``text``, and their scope's ``scope_no``, ``query_bytes`` and
    ``text_bytes``. The byte counts sum to ``total_bytes`` across scopes. ``doc_freqs`` holds the document frequency
    (``count``) of each ``term`` in the corpus of ``size`` documents.
    """
    is_small_scope = (
        F.col("query_bytes") + F.col("text_bytes")
    ) * _SCOPES_PER_TILE <= BLOCK_BYTES
    num_shared_tiles = max(math.ceil(2 * total_bytes / BLOCK_BYTES), 1)
    grid_id = F.when(
        is_small_scope, -1 - F.pmod(F.xxhash64("scope_no"), F.lit(num_shared_tiles))
    ).otherwise(F.col("scope_no"))

    def replicate_to_tiles(
        df: DataFrame, side: str, other_side: str
    ) -> tuple[DataFrame, DataFrame]:
        """Hash one side into blocks, and replicate their texts and distinct terms to every block of the other side."""
        num_blocks, num_other_blocks = (
            F.ceil(F.col(f"{name}_bytes") / BLOCK_BYTES) for name in (side, other_side)
        )
        block_cols = {
            "grid": grid_id,
            f"{side}_block": F.pmod(F.xxhash64("id"), num_blocks),
            "others": num_other_blocks,
        }
        block_texts = df.withColumns(block_cols).select(
            *block_cols, "scope_no", F.col("id").alias(f"{side}_id"), "text"
        )
        block_terms = (
            block_texts.select(
                *block_cols, F.explode(F.split("text", " ")).alias("term")
            )
            .distinct()
            .join(doc_freqs, "term")
        )
        other_block_id = F.explode(F.sequence(F.lit(0), F.col("others") - 1))
        return tuple(
            table.withColumn(f"{other_side}_block", other_block_id).drop("others")
            for table in (block_texts, block_terms)
        )

    def group_by_tile(query_df: DataFrame, doc_df: DataFrame) -> GroupedData:
        combined = query_df.unionByName(doc_df, allowMissingColumns=True)
        # Re-alias the columns, or Spark would find the cogroup keys of the texts and their terms ambiguous.
        return combined.toDF(*combined.columns).groupBy(
            "grid", "query_block", "text_block"
        )

    def search(tile: pa.Table, counts: pa.Table) -> pa.Table:
        return _search_tile(tile, counts, size, k, decimals)

    grouped_texts, grouped_terms = map(
        group_by_tile,
        replicate_to_tiles(queries, "query", "text"),
        replicate_to_tiles(docs, "text", "query"),
    )
    pair_schema = (
        StructType()
        .add("query", queries.schema["id"].dataType)
        .add("example", docs.schema["id"].dataType)
    )
    return grouped_texts.cogroup(grouped_terms).applyInArrow(
        search, pair_schema.add("similarity", "double")
    )


def _search_tile(
    tile: pa.Table, counts: pa.Table, size: int, k: int, decimals: int
) -> pa.Table:
    # Within each scope, documents sort first by id, followed by the queries, whose ``text_id`` is null.
    tile = tile.sort_by([("scope_no", "ascending"), ("text_id", "ascending")])
    weights = _compute_normalized_weights(tile["text"], counts, size)
    is_doc = tile["text_id"].is_valid().to_numpy()
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for start, end in pairwise(
        [*np.unique(tile["scope_no"].to_numpy(), return_index=True)[1], len(tile)]
    ):
        query_start = start + is_doc[start:end].sum()
        if start < query_start < end:
            for offset, scores in _iter_cosine_batches(
                weights.texts(start, end), query_start - start
            ):
                query_idx, doc_idx = _find_top_k_indices(scores, k, decimals)
                matches.append(
                    (
                        query_start + offset + query_idx,
                        start + doc_idx,
                        scores[query_idx, doc_idx],
                    )
                )
    query_idx, doc_idx, scores = map(np.concatenate, zip(*matches))
    pairs = {
        "query": tile["query_id"].take(query_idx),
        "example": tile["text_id"].take(doc_idx),
    }
    return pa.table(pairs | {"similarity": scores})


def _compute_normalized_weights(
    texts: pa.ChunkedArray, counts: pa.Table, size: int
) -> _SparseWeights:
    token_lists = pc.split_pattern(texts.combine_chunks(), " ")
    is_nonempty = pc.not_equal(token_lists.flatten(), "")
    tokens = token_lists.flatten().filter(is_nonempty).dictionary_encode()
    doc_freqs = (
        counts["count"]
        .take(pc.index_in(tokens.dictionary, value_set=counts["term"]))
        .fill_null(0)
        .to_numpy()
    )
    row_idx = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    vocab_size = max(len(doc_freqs), 1)
    flat_idx, term_freqs = np.unique(
        row_idx * vocab_size + tokens.indices.to_numpy(), return_counts=True
    )
    row_idx, terms = np.divmod(flat_idx, vocab_size)
    weights = term_freqs * (1 + np.log((1 + size) / (1 + doc_freqs)))[terms]
    return _SparseWeights(
        len(texts),
        row_idx,
        terms,
        weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx],
    )


def _iter_cosine_batches(
    scope: _SparseWeights, num_docs: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query batch's offset and its cosine similarities with the scope's first ``num_docs`` texts."""
    vocab, terms = np.unique(scope.terms, return_inverse=True)
    scope = scope._replace(terms=terms)
    docs = scope.texts(0, num_docs)
    queries = scope.texts(num_docs, scope.size)
    pair_counts = np.bincount(docs.terms, minlength=len(vocab)) * np.bincount(
        queries.terms, minlength=len(vocab)
    )
    num_dense_terms = min(
        np.count_nonzero(pair_counts * _CELLS_PER_POSTING >= num_docs * queries.size),
        _MATRIX_CELLS // num_docs,
    )
    columns = np.full(len(vocab), -1)
    columns[np.argsort(-pair_counts)[:num_dense_terms]] = np.arange(num_dense_terms)
    dense_docs = docs.matrix(columns, num_dense_terms).T
    is_sparse_term = (columns < 0) & (pair_counts > 0)
    postings = docs.pick(is_sparse_term[docs.terms])
    postings = postings.pick(np.argsort(postings.terms, kind="stable"))
    indptr = np.searchsorted(postings.terms, np.arange(len(vocab) + 1))

    batch_size = max(_SCORE_CELLS // max(num_docs, num_dense_terms), 1)
    for offset in range(0, queries.size, batch_size):
        batch = queries.texts(offset, offset + batch_size)
        scores = batch.matrix(columns, num_dense_terms) @ dense_docs
        sparse_batch = batch.pick(is_sparse_term[batch.terms])
        for row in np.unique(sparse_batch.owners):
            _, _, terms, weights = sparse_batch.texts(row, row + 1)
            lengths = indptr[terms + 1] - indptr[terms]
            posting_idx = np.repeat(
                indptr[terms + 1] - lengths.cumsum(), lengths
            ) + np.arange(lengths.sum())
            np.add.at(
                scores[row],
                postings.owners[posting_idx],
                postings.weights[posting_idx] * np.repeat(weights, lengths),
            )
        yield offset, scores


def _find_top_k_indices(
    scores: np.ndarray, k: int, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` positive scores. Ties at ``decimals`` places go to the lower index."""
    rounded = scores * 10.0**decimals
    rows = np.arange(len(scores))
    columns = []
    np.rint(rounded, out=rounded)
    rounded += scores > 0
    for _ in range(min(k, scores.shape[1])):
        columns.append(rounded.argmax(axis=1))
        rounded[rows, columns[-1]] = -1
    rows = np.tile(rows, len(columns))
    columns = np.concatenate(columns)
    has_shared_term = scores[rows, columns] > 0
    return rows[has_shared_term], columns[has_shared_term]
