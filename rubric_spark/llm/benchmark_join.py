"""Join-based overlap detection for benchmarks that are too large to broadcast.

Only a size-bounded Bloom filter of the benchmark's window hashes is broadcast. The corpus is hashed once, and the few
windows that pass the filter are verified by a join with the benchmark windows. The corpus is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm import frequency_filter
from rubric_spark.llm.batches import slices
from rubric_spark.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_windows
from rubric_spark.operators.joins import salted_join

# The filter stops growing at 16 million windows. Beyond that, it passes more false positives for the join to reject.
MAX_FILTER_BYTES = 64 << 20
_WINDOWS_PER_SLOT = 2
_CANDIDATE_SCHEMA = (
    "digest binary, phrase binary, first long, last long, start long, end long"
)


def find_confirmed_hits(
    texts: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Return ``n_hit``, ``item_ids`` and ``hit_spans`` per ``digest`` whose ``text`` overlaps a benchmark item."""
    windows = runtime.materialize(
        _extract_item_windows(items, window_words), "benchmark-windows"
    )
    candidates = runtime.materialize(
        _find_candidate_windows(texts, windows).distinct(), "candidate-windows"
    )
    benchmark_phrases = windows.select("phrase").distinct()
    hits = runtime.materialize(
        salted_join(candidates, benchmark_phrases, ["phrase"], "digest", "left_semi"),
        "hits",
    )

    phrase_items = windows.select("phrase", "item_id").distinct()
    matched_items = salted_join(
        hits.select("digest", "phrase").distinct(), phrase_items, ["phrase"], "digest"
    )
    item_ids = matched_items.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return _merge_spans(hits).join(item_ids, "digest")


def _extract_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, word_hashes in _iter_hashed_slices(batches):
            for length, starts in words.shingles(window_words).items():
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.text_numbers(starts)),
                        "phrase": words.phrases(starts, length).cast(pa.binary()),
                        "length": np.full(len(starts), length),
                        "hash": hash_windows(word_hashes, starts, length).view(
                            np.int64
                        ),
                    }
                )

    return items.mapInArrow(
        extract_windows, "item_id string, phrase binary, length long, hash long"
    )


def _build_window_filter(windows: DataFrame, num_slots: int) -> np.ndarray:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, masks = frequency_filter.bit_addresses(
                batch["hash"].to_numpy().view(np.uint64), 1, num_slots
            )
            yield pa.record_batch({"slot": slots, "mask": masks.view(np.int64)})

    entries = windows.select("hash").mapInArrow(
        compute_bit_masks, "slot long, mask long"
    )
    slots, masks = (
        entries.groupBy(F.col("slot").cast("int"))
        .agg(F.bit_or("mask"))
        .toArrow()
        .columns
    )
    bits = np.zeros(num_slots, np.uint64)
    bits[slots.to_numpy()] = masks.to_numpy().view(np.uint64)
    return bits


def _find_candidate_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the corpus windows that pass the filter, with their first and last word indices and their text span."""
    counts_by_length = dict(windows.groupBy("length").count().collect())
    num_slots = min(
        sum(counts_by_length.values()) // _WINDOWS_PER_SLOT + 1, MAX_FILTER_BYTES // 8
    )
    bc_filter = texts.sparkSession.sparkContext.broadcast(
        _build_window_filter(windows, num_slots)
    )

    def probe_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, word_hashes in _iter_hashed_slices(batches):
            for length in counts_by_length:
                starts = words.windows(length)
                starts = starts[
                    frequency_filter.probe(
                        bc_filter.value, hash_windows(word_hashes, starts, length), 1
                    )
                    > 0
                ]
                span_starts, span_ends = words.spans(starts, starts + length - 1)
                positions = {
                    "first": starts,
                    "last": starts + length - 1,
                    "start": span_starts,
                    "end": span_ends,
                }
                digests = batch["digest"].take(words.text_numbers(starts))
                phrases = words.phrases(starts, length)
                yield pa.record_batch(
                    {
                        "digest": digests,
                        "phrase": phrases.cast(pa.binary()),
                        **positions,
                    }
                )

    return texts.mapInArrow(probe_windows, _CANDIDATE_SCHEMA)


def _iter_hashed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            words = TokenizedTexts.of(batch["text"][row_slice], ALPHANUMERIC_TABLE)
            yield batch[row_slice], words, words.hashes()


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows within each text."""
    window_spec = Window.partitionBy("digest").orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        hits.withColumn("opens", F.col("first") > prev_max_last + 1)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("digest", "run")
        .agg(span.alias("span"), (F.max("last") - F.min("first") + 1).alias("n_hit"))
        .groupBy("digest")
        .agg(
            F.sum("n_hit").alias("n_hit"),
            F.sort_array(F.collect_list("span")).alias("hit_spans"),
        )
    )
