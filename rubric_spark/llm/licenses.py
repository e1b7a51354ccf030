"""Detect license texts and notices by the Dice similarity of their word bigrams to license templates.

A license is usually a small part of its document, so matching works on passages. One vectorized pass finds candidate
regions where template bigrams are dense enough for a match. A Dice coefficient of ``t`` requires at least
``t / (2 - t)`` of a template's bigrams, so a region is compared only with templates that pass this size filter, and a
passage can be at most ``(2 - t) / t`` times the template's length. Within those bounds the search for each template's
best passages is exact, regardless of how much unrelated text is interleaved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark.llm.batches import (
    group_into_lists,
    lookup_indices,
    sanitize_text_column,
    text_udf,
)
from rubric_spark.llm.license_templates import Template, standard_templates
from rubric_spark.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_windows

MAX_TEMPLATE_BYTES = 32 << 20
# Maps spelling variants to their canonical form.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
    "https": "http",
    "v": "version",
}
# Non-ASCII word separators: typographic quotes, dashes, bullets and spaces.
_UNICODE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}]"
_MATCH_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_EPSILON = 1e-9


@dataclass(frozen=True)
class LicenseConfig:
    """License detection settings. ``threshold`` is the minimum Dice coefficient for a match."""

    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    config: LicenseConfig = LicenseConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``license_matches`` (``license_id``, ``dice``, ``start``, ``end``) and the distinct ``licenses``.

    Matching ignores case, punctuation, line breaks and British spellings. Matches never overlap: the candidate that
    best covers a passage is selected, with ties broken by template order. Null and empty texts have no matches.
    Long texts are not truncated, duplicate rows get identical results, empty input gives empty output, and existing
    columns with the output names are overwritten.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "These templates are too large to broadcast; scan with a part of them at a time"
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        vars(_TemplateIndex.of(templates))
    )

    def scan_for_licenses(texts: pa.Array) -> pa.Array:
        return _scan(texts, _TemplateIndex(**broadcast_index.value), config)

    matches = text_udf(scan_for_licenses, pa.list_(_MATCH_TYPE))(
        sanitize_text_column(docs, text_col)
    )
    license_ids = F.array_sort(F.array_distinct(matches["license_id"]))
    return docs.withColumns({"license_matches": matches, "licenses": license_ids})


@dataclass(frozen=True)
class _TemplateIndex:
    """Inverted index from bigrams to templates.

    For each of the distinct ``bigrams``, ``holders`` lists the templates that contain it and ``smallest`` is the
    minimum size among them. The remaining fields have one entry per template.
    """

    bigrams: np.ndarray
    holders: pa.ListArray
    smallest: np.ndarray
    license_ids: list[str]
    own_bigrams: list[np.ndarray]
    required: list[np.ndarray]
    excluded: list[np.ndarray]
    sizes: np.ndarray

    @classmethod
    def of(cls, templates: Sequence[Template]) -> _TemplateIndex:
        words, hashes = _normalize_words(
            pa.array([template.text for template in templates], pa.string())
        )
        bigram_starts = words.windows(2)
        bigrams, bigram_ids = np.unique(
            hash_windows(hashes, bigram_starts, 2), return_inverse=True
        )
        posting_bigrams, posting_templates = np.unique(
            np.column_stack([bigram_ids, words.text_numbers(bigram_starts)]), axis=0
        ).T
        template_bigrams = [
            np.unique(ids)
            for ids in np.split(
                bigram_ids, np.searchsorted(bigram_starts, words.bounds[1:-1])
            )
        ]
        sizes = np.bincount(posting_templates, minlength=len(templates))
        return cls(
            bigrams,
            group_into_lists(
                posting_bigrams, np.ascontiguousarray(posting_templates), len(bigrams)
            ),
            np.minimum.reduceat(
                sizes[posting_templates],
                np.searchsorted(posting_bigrams, np.arange(len(bigrams))),
            ),
            [template.license_id for template in templates],
            template_bigrams,
            _hash_words_per_text([template.required for template in templates]),
            _hash_words_per_text([template.excluded for template in templates]),
            sizes,
        )


def _hash_words_per_text(texts: list[str]) -> list[np.ndarray]:
    words, hashes = _normalize_words(pa.array(texts, pa.string()))
    return np.split(hashes, words.bounds[1:-1])


def _normalize_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize the texts, preserving word positions, and hash the canonical spelling of each word."""
    words = TokenizedTexts.of(
        pc.replace_substring_regex(texts, _UNICODE_SEPARATORS, " "), ALPHANUMERIC_TABLE
    )
    hashes = words.hashes()
    variants, canonical = (
        TokenizedTexts.of(
            pa.array([*_CANONICAL_SPELLINGS, *_CANONICAL_SPELLINGS.values()]),
            ALPHANUMERIC_TABLE,
        )
        .hashes()
        .reshape(2, -1)
    )
    for variant, replacement in zip(variants, canonical):
        hashes[hashes == variant] = replacement
    return words, hashes


def _scan(
    texts: pa.Array, index: _TemplateIndex, config: LicenseConfig
) -> pa.ListArray:
    words, hashes = _normalize_words(texts)
    bigram_starts = words.windows(2)
    bigrams = hash_windows(hashes, bigram_starts, 2)
    bigram_ids = lookup_indices(index.bigrams, bigrams)
    hits = np.flatnonzero(bigram_ids >= 0)
    min_ratio = _min_overlap_ratio(config.threshold)
    # Offset each text's positions far enough that no dense region can span two texts.
    bounds = _find_dense_regions(
        hits
        + words.text_numbers(bigram_starts[hits]) * int(len(hits) / min_ratio**2 + 1),
        min_ratio**2,
    )
    min_hits = min_ratio * np.minimum.reduceat(
        index.smallest[bigram_ids[hits]], bounds[:-1]
    )

    results, cache = [], {}
    for region_idx in np.flatnonzero(np.diff(bounds) >= min_hits):
        region = slice(hits[bounds[region_idx]], hits[bounds[region_idx + 1] - 1] + 1)
        offset = bigram_starts[region.start]
        region_hashes = hashes[offset : bigram_starts[region.stop - 1] + 2]
        key = region_hashes.tobytes()
        if key not in cache:
            cache[key] = _find_matches(
                region_hashes,
                bigrams[region],
                bigram_ids[region],
                index,
                config.threshold,
            )
        results += [
            (offset + first, offset + last, dice, template_idx)
            for first, last, dice, template_idx in cache[key]
        ]
    first, last, dice, template_idx = np.array(results).reshape(-1, 4).T
    first, last = first.astype(int), last.astype(int)
    license_ids = pa.array(index.license_ids, pa.string()).take(
        template_idx.astype(int)
    )
    matches = pa.StructArray.from_arrays(
        [license_ids, dice.copy(), *words.spans(first, last)], type=_MATCH_TYPE
    )
    return group_into_lists(words.text_numbers(first), matches, len(texts))


def _min_overlap_ratio(threshold: float) -> float:
    return threshold / (2 - threshold) - _EPSILON


def _find_dense_regions(positions: np.ndarray, density: float) -> np.ndarray:
    """Return region boundaries, splitting sorted positions at each gap that no interval of this density spans."""
    surplus = np.arange(len(positions)) / density - positions
    is_spanned = (
        np.maximum.accumulate(surplus[::-1])[::-1][1:]
        - np.minimum.accumulate(surplus)[:-1]
        > -1 / density
    )
    return np.union1d(np.flatnonzero(~is_spanned) + 1, [0, len(positions)])


def _find_matches(
    word_hashes: np.ndarray,
    bigrams: np.ndarray,
    bigram_ids: np.ndarray,
    index: _TemplateIndex,
    threshold: float,
) -> list[tuple[int, int, float, int]]:
    """Return a region's matches as (first word, last word, Dice, template), resolving overlaps greedily by score."""
    candidates = []
    previous = _previous_occurrences(bigrams)
    for template_idx in _find_candidate_templates(
        word_hashes, bigram_ids, index, threshold
    ):
        in_template = np.isin(bigram_ids, index.own_bigrams[template_idx])
        size = index.sizes[template_idx]
        is_required = word_hashes == index.required[template_idx][:, None]
        is_excluded = np.isin(word_hashes, index.excluded[template_idx])
        for first, last, dice in _find_best_passages(
            in_template, previous, is_required, is_excluded, size, threshold
        ):
            # This score ranks a template above both a smaller one it contains and a larger one that only includes it.
            candidates.append((-size * dice**2, template_idx, first, last, dice))
    matches = []
    is_covered = np.zeros(len(word_hashes), bool)
    for _, template_idx, first, last, dice in sorted(candidates):
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            matches.append((first, last, dice, template_idx))
    return sorted(matches)


def _find_candidate_templates(
    word_hashes: np.ndarray,
    bigram_ids: np.ndarray,
    index: _TemplateIndex,
    threshold: float,
) -> list[int]:
    """Return the templates that pass the size and overlap filters and whose required words are all in the region."""
    distinct_ids = np.unique(bigram_ids[bigram_ids >= 0])
    min_overlaps = np.maximum(_min_overlap_ratio(threshold) * index.sizes, 1)
    size_filtered = np.flatnonzero(min_overlaps <= len(distinct_ids))
    overlaps = np.bincount(
        index.holders.take(distinct_ids).flatten(), minlength=len(min_overlaps)
    )
    candidates = size_filtered[overlaps[size_filtered] >= min_overlaps[size_filtered]]
    region_words = set(word_hashes.tolist())
    return [
        template_idx
        for template_idx in candidates
        if region_words.issuperset(index.required[template_idx].tolist())
    ]


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    previous[order[1:]] = np.where(
        values[order[1:]] == values[order[:-1]], order[:-1], -1
    )
    return previous


def _find_best_passages(
    in_template: np.ndarray,
    previous: np.ndarray,
    is_required: np.ndarray,
    is_excluded: np.ndarray,
    template_size: int,
    threshold: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield the highest-scoring passage starting at each template bigram, if it meets the threshold."""
    max_length = int(template_size / _min_overlap_ratio(threshold))
    starts = np.flatnonzero(in_template)
    for start in starts[
        : len(starts) + 1 - int(_min_overlap_ratio(threshold) * template_size)
    ].tolist():
        is_new = previous[start : start + max_length] < start
        dice = (
            2
            * np.cumsum(is_new & in_template[start : start + max_length])
            / (np.cumsum(is_new) + template_size)
        )
        dice *= np.logical_or.accumulate(
            is_required[:, start : start + max_length + 1], axis=1
        ).all(axis=0)[1:]
        dice *= ~np.logical_or.accumulate(is_excluded[start : start + max_length + 1])[
            1:
        ]
        if dice.max() >= threshold - _EPSILON:
            yield start, start + int(dice.argmax()) + 1, float(dice.max())
