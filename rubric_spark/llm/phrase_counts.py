"""Count all frequent phrases exactly, using a suffix tree built in partitions that each fit in memory.

The tree is partitioned vertically by suffix prefix (Mansour et al., "ERA: efficient serial and parallel
suffix tree construction for very long strings", 2011):

1. The first pass estimates the memory load of each prefix. Prefixes are hashed into cells to bound the plan size.
2. Cells are packed into groups within the memory budget. A prefix that exceeds the budget on its own is extended by
   one word, and a single phrase that still exceeds it is salted across several groups.
3. The second pass shuffles each suffix to its group, pre-aggregating identical suffixes within each slice of text.
4. Each group builds its subtrees independently. Counts below a prefix are final; the few above it are summed.

Hashes are used only for partitioning. Words are compared by their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm.batches import sizes_to_offsets, slices, sanitize_text_column
from rubric_spark.llm.suffix_trees import SuffixForest, Suffixes
from rubric_spark.llm.words import mix64
from rubric_spark.operators.columns import named, require_columns

UNKNOWN_LANGUAGE = "und"
# Limits the broadcast plan to 64 MB per prefix length.
MAX_CELLS = 1 << 24
_CELLS_PER_GROUP, _UNITS_PER_GROUP = 32, 1024
# Memory needed to build a subtree: per suffix, per suffix byte, and the resulting cost per byte of typical text.
_SUFFIX_COST, _BYTE_COST, _TEXT_COST = 150, 3, 36
_SLICE_BYTES = 2 << 20
_EXTENDED = -1
_TREE_SCHEMA = "part int, complete_from int, lang string, words binary, counts binary"
_NODE_SCHEMA = "lang string, phrase string, n_words int, count long"


@dataclass(frozen=True)
class CountingConfig:
    """Maximum phrase length and minimum count. The per-group budget ``memory_bytes`` never affects the results."""

    max_words: int = 5
    min_count: int = 100
    memory_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if min(self.max_words, self.min_count, self.memory_bytes) < 1:
            raise ValueError("max_words, min_count and memory_bytes must be at least 1")


@dataclass(frozen=True)
class PrefixGroups:
    """Partitioning plan that maps suffixes to groups.

    ``table`` has one row per prefix length, holding each cell's group, or -1 if the prefix must be extended.
    Suffixes that are extended at every length are salted across the last ``spare`` of the ``count`` groups.
    """

    table: np.ndarray
    count: int
    spare: int

    @classmethod
    def within(cls, loads: np.ndarray, budget: int) -> PrefixGroups:
        """Pack adjacent cells into groups whose ``loads`` (laid out like ``table``) sum to at most ``budget``."""
        rows, num_groups = [], 0
        for load in loads:
            fits = load <= budget
            cumulative_load = np.cumsum(load * fits)
            is_group_start = np.zeros(len(load), np.int32)
            start = 0
            while start < len(load):
                is_group_start[start] = 1
                start = int(
                    np.searchsorted(
                        cumulative_load,
                        (cumulative_load[start - 1] if start else 0) + budget,
                        "right",
                    )
                )
            rows.append(
                np.where(fits, num_groups + np.cumsum(is_group_start) - 1, _EXTENDED)
            )
            num_groups += int(is_group_start.sum())
            if fits.all():
                break
        num_overflow_groups = math.ceil(load[~fits].sum() / budget)
        return cls(
            np.array(rows, np.int32),
            num_groups + num_overflow_groups,
            num_overflow_groups,
        )

    def route(
        self, suffixes: Suffixes, text_seeds: np.ndarray, salt: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and the prefix length from which all matching suffixes are in that group."""
        groups = np.full(len(suffixes.texts), _EXTENDED)
        prefix_lengths = np.ones(len(suffixes.texts), np.int64)
        for row, hashes in zip(self.table, suffixes.prefix_hashes(text_seeds)):
            unassigned = np.flatnonzero(groups == _EXTENDED)
            groups[unassigned] = row[_hashes_to_cells(hashes[unassigned], len(row))]
            prefix_lengths += groups == _EXTENDED
        unassigned = groups == _EXTENDED
        groups[unassigned] = (
            self.count
            - 1
            - _hashes_to_cells(mix64(hashes[unassigned] + np.uint64(salt)), self.spare)
        )
        return groups, prefix_lengths


def count_phrases(
    docs: DataFrame,
    config: CountingConfig = CountingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for each phrase within the length and count limits.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, and segments into words
    at spaces and tabs. Every occurrence within a segment is counted, including overlapping ones. The empty phrase
    (0 words) holds the total word count for its language.

    A null language becomes ``und``. Null texts and texts without words are ignored, long texts are not truncated,
    duplicate rows are each counted, empty input gives empty output, and other columns are ignored regardless of name.
    """
    require_columns(docs, lang_col)
    lang = F.coalesce(
        F.make_valid_utf8(named(lang_col).cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(
        sanitize_text_column(docs, text_col).alias("text"),
        lang.alias("lang"),
        F.xxhash64(lang).alias("seed"),
    )
    groups, num_partitions = _plan_prefix_groups(texts, config)
    broadcast_groups = docs.sparkSession.sparkContext.broadcast(vars(groups))

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield _build_group_trees(
                batch, PrefixGroups(**broadcast_groups.value), config.max_words
            )

    def build_subtrees(trees: pa.Table) -> pa.Table:
        return _count_nodes(trees, config)

    trees = texts.withColumn("salt", F.spark_partition_id()).mapInArrow(
        partition_suffixes, _TREE_SCHEMA
    )
    nodes = (
        trees.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(build_subtrees, _NODE_SCHEMA)
    )
    totals = nodes.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return totals.filter(F.col("count") >= config.min_count)


def _plan_prefix_groups(
    texts: DataFrame, config: CountingConfig
) -> tuple[PrefixGroups, int]:
    """Return the prefix groups and a partition count that gives each task about one memory budget of suffixes.

    A cell's load includes suffixes that will be assigned by a shorter prefix, so one pass covers all prefix lengths.
    Loads are quantized into whole units, each attributed to the suffix that completes it. This keeps the emitted
    statistics proportional to the text size, and each group's load within a few percent of the plan.
    """
    estimated_bytes = _TEXT_COST * (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    )
    budget = min(
        config.memory_bytes,
        math.ceil(estimated_bytes / runtime.estimate_task_slots(texts.sparkSession)),
    )
    num_cells = min(_CELLS_PER_GROUP * math.ceil(estimated_bytes / budget), MAX_CELLS)
    unit_bytes = max(budget // _UNITS_PER_GROUP, _SUFFIX_COST)

    def estimate_prefix_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remainder = unit_bytes // 2
        for batch in _slice_batches(batches):
            suffixes = Suffixes.of(batch["text"], config.max_words)
            cumulative_cost = remainder + sizes_to_offsets(
                _SUFFIX_COST + _BYTE_COST * suffixes.sizes()
            )
            units = np.diff(cumulative_cost // unit_bytes)
            remainder = cumulative_cost[-1] % unit_bytes
            sampled = Suffixes(
                suffixes.vocabulary,
                suffixes.paths[:, units > 0],
                suffixes.texts[units > 0],
            )
            for level, hashes in enumerate(sampled.prefix_hashes(_get_seeds(batch))):
                yield pa.record_batch(
                    {
                        "cell": level * num_cells + _hashes_to_cells(hashes, num_cells),
                        "load": unit_bytes * units[units > 0],
                    }
                )

    cell_ids, cell_loads = (
        texts.mapInArrow(estimate_prefix_loads, "cell long, load long")
        .groupBy("cell")
        .sum("load")
        .toArrow()
    )
    loads = np.zeros((config.max_words, num_cells), np.int64)
    loads.flat[cell_ids.to_numpy()] = cell_loads.to_numpy()
    return PrefixGroups.within(loads, budget), int(loads[0].sum()) // budget + 1


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], _SLICE_BYTES)
    )


def _get_seeds(batch: pa.RecordBatch) -> np.ndarray:
    return batch["seed"].to_numpy().view(np.uint64)


def _hashes_to_cells(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_cells) >> 32).view(np.int64)


def _build_group_trees(
    batch: pa.RecordBatch, groups: PrefixGroups, depth: int
) -> pa.RecordBatch:
    """Build one packed suffix tree per group and language from the batch."""
    suffixes = Suffixes.of(batch["text"], depth)
    langs = batch["lang"].dictionary_encode()
    shape = (groups.count, depth + 2, len(langs.dictionary))
    multi_index = (
        *groups.route(suffixes, _get_seeds(batch), batch["salt"][0].as_py()),
        langs.indices.to_numpy()[suffixes.texts],
    )
    roots = np.ravel_multi_index(multi_index, shape)
    roots, words, counts = SuffixForest.of(
        suffixes.vocabulary, roots, suffixes.paths, np.ones(len(roots), bool)
    ).packed()
    group_ids, prefix_lengths, lang_indices = np.array(
        np.unravel_index(roots, shape), np.int32
    )
    key_columns = {
        "part": group_ids,
        "complete_from": prefix_lengths,
        "lang": langs.dictionary.take(lang_indices),
    }
    return pa.record_batch({**key_columns, "words": words, "counts": counts})


def _count_nodes(trees: pa.Table, config: CountingConfig) -> pa.Table:
    """Return a group's frequent nodes, plus all nodes whose counts are partial because they span other groups."""
    langs = trees["lang"].combine_chunks().dictionary_encode()
    complete_from = trees["complete_from"][0].as_py()
    forest = SuffixForest.merged(
        langs.indices.to_numpy(),
        trees["words"].combine_chunks(),
        trees["counts"].combine_chunks(),
    )
    tables = []
    for depth in range(config.max_words + 1):
        roots, phrases, totals = forest.nodes(
            depth, config.min_count if depth >= complete_from else 1
        )
        lang_codes = langs.dictionary.take(roots)
        n_words = np.full(len(roots), depth, np.int32)
        tables.append(
            pa.table(
                {
                    "lang": lang_codes,
                    "phrase": phrases,
                    "n_words": n_words,
                    "count": totals,
                }
            )
        )
    return pa.concat_tables(tables)
