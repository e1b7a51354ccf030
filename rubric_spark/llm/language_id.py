"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are interleaved so that each slot holds one
bit per language, and a few lookups return the bitmask of all languages containing an n-gram. A text's hits are counted
per language and corrected for each filter's false positive rate, and the language with the highest count is predicted.

The filters are built in Spark from the n-gram counts of all labelled texts. They use a fixed 128 kB per language.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm.batches import (
    sizes_to_offsets,
    slices,
    to_struct_array,
    sanitize_text_column,
    text_udf,
    utf8_bytes,
)
from rubric_spark.llm.words import GOLDEN_RATIO_64, mix64
from rubric_spark.operators.columns import named, require_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Each 64-bit hash is split into _NUM_PROBES slot indices of _SLOT_BITS bits each.
_NUM_PROBES = 3
_SLOT_BITS = 20
_SLICE_BYTES = 1 << 18
# A task flushes its partial counts for a language once it has buffered this many entries.
_ENTRIES_PER_TASK = 1 << 20
_GAP, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageConfig:
    """Criteria for including an n-gram in a language's filter.

    An n-gram of one of the ``sizes`` is included if it makes up at least ``min_rate`` of that language's n-grams,
    and is at least ``min_relative_rate`` times as frequent there as in the language that uses it most.
    """

    sizes: tuple[int, ...] = (2, 3, 4)
    min_rate: float = 1e-5
    min_relative_rate: float = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """The ``languages``, by descending n-gram count, and their Bloom filters.

    Bit ``b`` of ``masks[n]`` corresponds to language ``8n + b``.
    """

    languages: list[str]
    masks: np.ndarray
    sizes: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: LanguageConfig = LanguageConfig(),
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageFilters:
        """Fit the filters on all rows that have a language label and at least one letter.

        Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        require_columns(docs, lang_col)
        labelled = docs.select(
            named(lang_col).cast("string").alias("lang"),
            sanitize_text_column(docs, text_col).alias("text"),
        )
        counts = _count_ngrams(labelled.filter("lang is not null"), config.sizes)
        with runtime.cached(counts):
            totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
            totals = dict(
                totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
            )
            if len(totals) > MAX_LANGUAGES:
                raise ValueError(
                    f"{lang_col} has more than {MAX_LANGUAGES} values; is it the language column?"
                )
            masks = np.zeros((math.ceil(len(totals) / 8), 1 << _SLOT_BITS), np.uint8)
            if totals:
                for batch in (
                    _build_filter_bits(counts, totals, config).toArrow().to_batches()
                ):
                    lane, slot, bits = (column.to_numpy() for column in batch.columns)
                    masks[lane, slot] = bits
        return cls(list(totals), masks, config.sizes)

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.count_nonzero(self.masks[n // 8] & (1 << n % 8))
            for n in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / (1 << _SLOT_BITS)) ** _NUM_PROBES


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the estimated fraction of the text's n-grams that belong to that language.

    Ties go to the language with more training n-grams. A text that is null or has no letters is labelled ``und`` with
    a score of 0, as is every text if the filters contain no languages.

    Long texts are not truncated, duplicate rows get identical results, empty input yields empty output, and existing
    columns with the same names as the output columns are overwritten.
    """
    lookup_tables = (
        vars(filters),
        filters.false_positive_rates(),
        _build_char_class_table(),
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(lookup_tables)

    def predict_language(texts: pa.Array) -> pa.Array:
        fields, fp_rates, char_classes = broadcast_tables.value
        return _predict(texts, LanguageFilters(**fields), fp_rates, char_classes)

    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})
    prediction = text_udf(predict_language, result_type, _SLICE_BYTES)(
        sanitize_text_column(docs, text_col)
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a combining mark or neither."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = pa.array(list(code_points.tobytes().decode("utf-32-le", "replace")))
    is_mark, is_letter = (
        pc.match_substring_regex(characters, pattern).to_numpy(False)
        for pattern in (r"\pM", r"\pL")
    )
    return np.select([is_letter, is_mark], [_LETTER, _MARK], _GAP).astype(np.uint8)


def _hash_ngrams(
    texts: pa.Array, sizes: tuple[int, ...], char_classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and text index of every n-gram, one pair of arrays per size. Texts without letters are skipped.

    Each text is lowercased and normalized to a single space before, between and after its runs of letters.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    code_points = np.frombuffer(
        str(utf8_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    starts = sizes_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    char_class = char_classes.take(code_points)
    in_word = char_class != _GAP
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[starts] = True
    has_letter = np.logical_or.reduceat(char_class == _LETTER, starts)
    text_indices = np.repeat(np.arange(len(texts)), np.add.reduceat(keep_mask, starts))
    symbols = np.where(in_word, code_points, ord(" "))[keep_mask][
        has_letter[text_indices]
    ].astype(np.uint64)
    text_indices = text_indices[has_letter[text_indices]]
    rolling_hashes = np.ones(len(symbols) + 1, np.uint64)
    for size in range(1, max(sizes) + 1):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + symbols[size - 1 :]
        if size in sizes:
            within_text = (
                text_indices[: len(rolling_hashes)] == text_indices[size - 1 :]
            )
            yield mix64(rolling_hashes[within_text]).view(np.int64), text_indices[
                size - 1 :
            ][within_text]


def _count_ngrams(labelled: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    char_classes = labelled.sparkSession.sparkContext.broadcast(
        _build_char_class_table()
    )

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, counts in _partial_ngram_counts(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    sizes,
                    char_classes.value,
                ):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_grams, "lang string, gram long, count long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _partial_ngram_counts(
    texts: pa.Array, sizes: tuple[int, ...], char_classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct n-grams and their counts, pre-aggregated over as many slices as fit in a bounded buffer."""
    buffered_counts = []
    for text_slice in slices(texts, _SLICE_BYTES):
        buffered_counts += [
            pc.value_counts(hashes)
            for hashes, _ in _hash_ngrams(texts[text_slice], sizes, char_classes)
        ]
        if (
            text_slice.stop == len(texts)
            or sum(map(len, buffered_counts)) >= _ENTRIES_PER_TASK
        ):
            ngrams, counts = pa.concat_arrays(buffered_counts).flatten()
            ngrams = ngrams.dictionary_encode()
            yield ngrams.dictionary, np.bincount(ngrams.indices, counts).astype(
                np.int64
            )
            buffered_counts = []


def _build_filter_bits(
    counts: DataFrame, totals: dict[str, int], config: LanguageConfig
) -> DataFrame:
    """Return the non-zero ``bits`` for each ``lane`` and ``slot``. An n-gram has at most one input row per language."""
    lang_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    ngram_rates = counts.withColumn("number", lang_index)
    ngram_rates = ngram_rates.withColumn(
        "rate", F.col("count") / F.lit(list(totals.values()))[F.col("number")]
    )
    max_rate = F.max("rate").over(Window.partitionBy("gram"))
    rate_threshold = F.greatest(
        F.lit(config.min_rate), config.min_relative_rate * max_rate
    )
    selected_ngrams = ngram_rates.withColumn("least", rate_threshold).filter(
        F.col("rate") >= F.col("least")
    )
    slots = F.array(
        *(_slot_column(F.col("gram"), probe) for probe in range(_NUM_PROBES))
    )
    return (
        selected_ngrams.withColumn("slot", F.explode(slots))
        .groupBy(F.shiftright("number", 3).cast("byte").alias("lane"), "slot")
        .agg(F.expr("bit_or(shiftleft(1, number % 8))").cast("short").alias("bits"))
    )


def _slot_column(hashes: Column, probe: int) -> Column:
    return (
        F.shiftright(hashes, probe * _SLOT_BITS)
        .bitwiseAND((1 << _SLOT_BITS) - 1)
        .cast("int")
    )


def _slot_indices(hashes: np.ndarray, probe: int) -> np.ndarray:
    return (hashes >> probe * _SLOT_BITS) & ((1 << _SLOT_BITS) - 1)


def _predict(
    texts: pa.Array,
    filters: LanguageFilters,
    fp_rates: np.ndarray,
    char_classes: np.ndarray,
) -> pa.StructArray:
    num_languages = len(filters.languages)
    hits = np.zeros((num_languages, len(texts)))
    ngram_counts = np.zeros(len(texts))
    for hashes, text_indices in _hash_ngrams(texts, filters.sizes, char_classes):
        slots = [_slot_indices(hashes, probe) for probe in range(_NUM_PROBES)]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ngram_counts += np.diff(offsets)
        non_empty = np.flatnonzero(np.diff(offsets))
        for lane, table in enumerate(filters.masks):
            masks = np.bitwise_and.reduce(
                [table.take(probe_slots) for probe_slots in slots]
            )
            for lang_index in range(8 * lane, min(8 * lane + 8, num_languages)):
                hits[lang_index, non_empty] += np.add.reduceat(
                    masks >> lang_index % 8 & 1, offsets[non_empty], dtype=np.int32
                )
    # Hits include the true positives plus a known fraction of all other n-grams; solve for the true positives.
    true_hits = np.maximum(hits - np.outer(fp_rates, ngram_counts), 0) / (
        1 - fp_rates[:, None]
    )
    undetermined = np.where(ngram_counts > 0, -np.inf, np.inf)
    best_indices = np.vstack([true_hits, undetermined]).argmax(axis=0)
    scores = np.minimum(
        true_hits.max(axis=0, initial=0) / np.maximum(ngram_counts, 1), 1
    )
    return to_struct_array(
        lang=pa.array([*filters.languages, UNDETERMINED]).take(best_indices),
        score=scores,
    )
