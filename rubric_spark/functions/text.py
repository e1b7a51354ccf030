"""Text metrics and light cleaning. Everything except NFKC runs in the JVM, and null text is treated as empty."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rubric_spark.functions.memory import release_freed_memory

# Regex character classes used by the cleaning rules.
# Whitespace: U+0009-000D, U+001C-001F, U+0085, and the Unicode space, line and paragraph separators.
WHITESPACE = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"
# Zero-width: U+200B-200D and U+FEFF.
ZERO_WIDTH = r"[\x{200B}-\x{200D}\x{FEFF}]"
# Non-printable: U+0000-001F and U+007F, except tab, line feed and carriage return.
NON_PRINTABLE = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"

# Bin edges, in characters, for slicing evaluations by text length.
LENGTH_BIN_EDGES = (0, 50, 150, 300, 10000)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def char_count(text: Column) -> Column:
    """Return the length in code points."""
    return F.length(text_or_empty(text)).cast("long")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text_or_empty(text), F.lit(f"[^{WHITESPACE}]+")).cast("long")


def has_min_words(text: Column, min_words: int) -> Column:
    """Check for at least ``min_words`` words. Cheaper than a full count because the match stops early."""
    return text_or_empty(text).rlike(
        rf"\A(?:[{WHITESPACE}]*+[^{WHITESPACE}]++){{{max(min_words, 0)}}}+"
    )


def punct_ratio(text: Column) -> Column:
    """Return the fraction of non-whitespace characters that are not letters, numbers or underscores, or 0 if blank."""
    text = text_or_empty(text)
    # Strip ASCII word characters in one cheap pass, so the slow Unicode classes only scan the few that remain.
    without_spaces = F.replace(text, F.lit(" "), F.lit(""))
    non_word_chars = F.regexp_replace(without_spaces, r"\w+", "")
    non_whitespace_count = F.length(without_spaces) - F.regexp_count(
        non_word_chars, F.lit(f"[{WHITESPACE}]")
    )
    punct_count = F.length(
        F.regexp_replace(non_word_chars, rf"[\p{{L}}\p{{N}}{WHITESPACE}]+", "")
    )
    return punct_count / F.greatest(non_whitespace_count, F.lit(1))


def has_non_printable(text: Column) -> Column:
    """Check for a control character other than tab, line feed or carriage return."""
    return text_or_empty(text).rlike(NON_PRINTABLE)


def has_char_run(text: Column, length: int) -> Column:
    """Check whether any character other than line feed occurs ``length`` times in a row."""
    return text_or_empty(text).rlike(rf"(?d)(.)\1{{{length - 1}}}")


def normalize(text: Column) -> Column:
    """Apply NFKC, remove zero-width characters, and collapse whitespace and control characters into single spaces.

    Case, spelling and punctuation are preserved because a rubric may grade them. Spark has no Unicode normalization,
    so that step runs in a Python UDF, which only receives texts containing non-ASCII characters.
    """
    text = text_or_empty(text)
    non_ascii_text = F.when(
        F.octet_length(text) > F.length(text), F.make_valid_utf8(text)
    )
    nfkc_text = F.coalesce(F.arrow_udf(_compose, "string")(non_ascii_text), text)
    cleaned = F.regexp_replace(
        F.regexp_replace(nfkc_text, ZERO_WIDTH, ""), r"[\p{Cntrl}\x85\p{Z}]+", " "
    )
    needs_cleaning = text.contains("  ") | text.rlike(r"\P{Print}")
    return F.trim(F.when(needs_cleaning, cleaned).otherwise(text))


def _compose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    # Use an iterator UDF: Spark would fuse a scalar UDF with the tokenizer UDF and repeat the cleaning between them.
    release_freed_memory()
    for texts in batches:
        yield pa.array(
            [
                text and unicodedata.normalize("NFKC", text)
                for text in texts.to_numpy(False)
            ],
            pa.string(),
        )


def length_bin(length: Column, edges: Sequence[int] = LENGTH_BIN_EDGES) -> Column:
    """Return the bin label for a length, such as ``[0,50]`` or ``(50,150]``, or null if it is out of range."""
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(
            f"Bin edges must be two or more ascending numbers, got {edges}"
        )
    label = F.when(length.between(edges[0], edges[1]), f"[{edges[0]},{edges[1]}]")
    for low, high in pairwise(edges[1:]):
        label = label.when((length > low) & (length <= high), f"({low},{high}]")
    return label
