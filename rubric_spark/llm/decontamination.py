"""Detect and remove benchmark contamination in training text.

A hash index of the benchmark's word windows (n-grams) is broadcast. Each task hashes every window of its documents,
looks it up in the index, and verifies each hit by comparing the actual words, so the result is exact and the corpus is
not shuffled. Benchmarks too large to broadcast fall back to a join (:mod:`rubric_spark.llm.benchmark_join`).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm.batches import (
    group_into_lists,
    ragged_indices,
    to_struct_array,
    sanitize_text_column,
    text_udf,
)
from rubric_spark.llm.benchmark_join import find_confirmed_hits
from rubric_spark.llm.spans import replace_spans_batch
from rubric_spark.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_windows
from rubric_spark.operators.columns import (
    column_or_null,
    named,
    require_columns,
    make_unique_column_name,
)
from rubric_spark.operators.joins import salted_join

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_OUTPUT_FIELDS = {
    "n_words": pa.int64(),
    "n_hit": pa.int64(),
    "item_ids": pa.list_(pa.string()),
    "hit_spans": _SPANS_TYPE,
}
_SCAN_RESULT_TYPE = pa.struct({**_OUTPUT_FIELDS, "remainder": pa.string()})
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Window length and broadcast threshold for benchmark text or hits. The index is eight times the text size."""

    window_words: int = 10
    broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.window_words, self.broadcast_bytes) < 1:
            raise ValueError("window_words and broadcast_bytes must be at least 1")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add the columns ``n_words``, ``n_hit``, ``item_ids`` (sorted), ``hit_spans`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than the window length is treated as a single window. A word is a
    hit if it falls within any occurrence of a benchmark window, and each span covers consecutive hit words.

    Null texts and texts with no words never match, in either input. Benchmark rows with the same id form one item.
    Items with a null id produce hits but are omitted from ``item_ids``. All items that share a matched window are
    listed. Long texts are not truncated, duplicate rows get identical results, empty input gives empty output, and
    existing columns with the same name as an output column are overwritten.
    """
    scanned_df, scan_col = _scan_documents(docs, benchmark, config, text_col, cut=False)
    output_cols = {name: F.col(scan_col)[name] for name in _OUTPUT_FIELDS}
    return scanned_df.withColumns(
        {**output_cols, "contaminated": output_cols["n_hit"] > 0}
    ).drop(scan_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`. Other rows, including null and empty texts, are unchanged."""
    scanned_df, scan_col = _scan_documents(docs, benchmark, config, text_col, cut=False)
    return scanned_df.filter(F.col(scan_col)["n_hit"] == 0).drop(scan_col)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text. All rows are kept, and nulls stay null."""
    scanned_df, scan_col = _scan_documents(docs, benchmark, config, text_col, cut=True)
    return scanned_df.withColumn(
        text_col, F.coalesce(F.col(scan_col)["remainder"], named(text_col))
    ).drop(scan_col)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig,
    text_col: str,
    cut: bool,
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of scan results, and the name of that column."""
    require_columns(benchmark, "item_id", "text")
    text = sanitize_text_column(docs, text_col)
    scan_col = make_unique_column_name("scan", docs)
    items_df = benchmark.select(
        F.col("item_id").cast("string"),
        sanitize_text_column(benchmark, "text").alias("text"),
    ).distinct()
    if _estimate_size_bytes(items_df) > config.broadcast_bytes:
        return (
            _scan_with_join(docs, items_df, config, text_col, cut, scan_col),
            scan_col,
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_index(items_df.toArrow(), config.window_words)
    )

    def scan_for_benchmark(texts: pa.Array) -> pa.Array:
        return _scan(texts, broadcast_index.value, cut)

    return (
        docs.withColumn(
            scan_col, text_udf(scan_for_benchmark, _SCAN_RESULT_TYPE)(text)
        ),
        scan_col,
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def _scan_with_join(
    docs: DataFrame,
    items_df: DataFrame,
    config: DecontaminationConfig,
    text_col: str,
    cut: bool,
    scan_col: str,
) -> DataFrame:
    """Find the hits for each distinct text, then join them back to the documents on the text's SHA-256 digest."""
    text = sanitize_text_column(docs, text_col)
    digest_col = make_unique_column_name("digest", docs)
    salt_col = make_unique_column_name("lot", docs)
    keyed_df = docs.withColumns(
        {
            digest_col: F.unhex(F.sha2(text, 256)),
            salt_col: column_or_null(docs, "doc_id"),
        }
    )
    hits_df = find_confirmed_hits(
        keyed_df.select(F.col(digest_col).alias("digest"), text.alias("text")),
        items_df,
        config.window_words,
    )
    hits_df = hits_df.select(
        F.col("digest").alias(digest_col),
        F.struct("n_hit", "item_ids", "hit_spans").alias(scan_col),
    )
    hits_df = runtime.materialize(hits_df, "findings")
    if _estimate_size_bytes(hits_df) <= config.broadcast_bytes:
        joined_df = keyed_df.join(F.broadcast(hits_df), digest_col, "left")
    else:
        joined_df = salted_join(keyed_df, hits_df, [digest_col], salt_col, "left")

    def cut_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        return replace_spans_batch(texts, spans, "")

    defaults = {"n_hit": F.lit(0), "item_ids": F.array(), "hit_spans": F.array()}
    result_fields = {
        name: F.coalesce(F.col(scan_col)[name], default)
        for name, default in defaults.items()
    }
    result_fields["n_words"] = F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")
    if cut:
        hit_text = F.when(F.col(scan_col).isNotNull(), text).otherwise("")
        result_fields["remainder"] = text_udf(cut_spans, pa.string())(
            hit_text, result_fields["hit_spans"]
        )
    return joined_df.withColumn(
        scan_col,
        F.struct(*(value.alias(name) for name, value in result_fields.items())),
    ).drop(digest_col, salt_col)


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Index the tokenized items, storing sorted hashes, start positions and a hash slot bitmap per window length."""
    words = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    word_hashes = words.hashes()
    windows = {}
    for length, window_starts in words.shingles(window_words).items():
        if len(window_starts):
            hashes = hash_windows(word_hashes, window_starts, length)
            sort_order = np.argsort(hashes)
            slot_bitmap = np.zeros(8 << len(window_starts).bit_length(), bool)
            slot_bitmap[_hash_slots(hashes, slot_bitmap)] = True
            windows[length] = (
                hashes[sort_order],
                window_starts[sort_order],
                slot_bitmap,
            )
    return {
        "words": vars(words),
        "item_ids": items["item_id"].combine_chunks(),
        "windows": windows,
    }


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _find_occurrences(
    words: TokenizedTexts, index: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[list[str | None]]]]:
    """Yield each window length with its confirmed hits' start positions and phrase ids, and the item ids per phrase."""
    item_words = TokenizedTexts(**index["words"])
    word_hashes = words.hashes()
    for length, (item_hashes, item_starts, slot_bitmap) in index["windows"].items():
        window_starts = words.windows(length)
        hashes = hash_windows(word_hashes, window_starts, length)
        candidates = np.flatnonzero(slot_bitmap[_hash_slots(hashes, slot_bitmap)])
        hits = candidates[
            item_hashes.take(item_hashes.searchsorted(hashes[candidates]), mode="clip")
            == hashes[candidates]
        ]

        phrases = words.phrases(window_starts[hits], length).dictionary_encode()
        phrase_ids = phrases.indices.to_numpy()
        phrase_hashes = np.empty(len(phrases.dictionary), np.uint64)
        phrase_hashes[phrase_ids] = hashes[hits]
        low = item_hashes.searchsorted(phrase_hashes)
        high = item_hashes.searchsorted(phrase_hashes, "right")
        pair_phrase_ids, offsets = ragged_indices(high - low)
        pair_item_starts = item_starts[low[pair_phrase_ids] + offsets]
        exact_matches = np.flatnonzero(
            pc.equal(
                phrases.dictionary.take(pair_phrase_ids),
                item_words.phrases(pair_item_starts, length),
            )
        )
        item_ids = index["item_ids"].take(
            item_words.text_numbers(pair_item_starts[exact_matches])
        )
        items_by_phrase = group_into_lists(
            pair_phrase_ids[exact_matches], item_ids, len(phrase_hashes)
        )
        is_confirmed = items_by_phrase.value_lengths().to_numpy()[phrase_ids] > 0
        yield length, window_starts[hits[is_confirmed]], phrase_ids[
            is_confirmed
        ], items_by_phrase.to_pylist()


def _scan(texts: pa.Array, index: dict, cut: bool) -> pa.StructArray:
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    is_hit = np.zeros(len(words.starts), bool)
    items_by_text = defaultdict(set)
    for length, window_starts, phrase_ids, items_by_phrase in _find_occurrences(
        words, index
    ):
        is_hit[window_starts[:, None] + np.arange(length)] = True
        for text_index, phrase_id in set(
            zip(words.text_numbers(window_starts).tolist(), phrase_ids.tolist())
        ):
            items_by_text[text_index].update(items_by_phrase[phrase_id])

    hit_positions = np.flatnonzero(is_hit)
    text_indices = words.text_numbers(hit_positions)
    # Adding the text index to each word position leaves a gap between texts, so spans never cross a text boundary.
    is_span_start = np.diff(hit_positions + text_indices, prepend=-2) != 1
    is_span_end = np.diff(hit_positions + text_indices, append=-2) != 1
    start, end = words.spans(hit_positions[is_span_start], hit_positions[is_span_end])
    spans = group_into_lists(
        text_indices[is_span_start], to_struct_array(start=start, end=end), len(texts)
    )
    item_ids = [
        sorted(items_by_text[text_index] - {None}) for text_index in range(len(texts))
    ]
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(text_indices, minlength=len(texts)),
        item_ids=pa.array(item_ids, _OUTPUT_FIELDS["item_ids"]),
        hit_spans=spans,
        remainder=(
            replace_spans_batch(texts, spans, "")
            if cut
            else pa.nulls(len(texts), pa.string())
        ),
    )
