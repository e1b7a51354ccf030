"""Text quality counts and ratios, computed with built-in expressions and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark.operators.columns import (
    named,
    require_columns,
    make_unique_column_name,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_NGRAM_SIZE = 3

# Maps each ratio column to its (numerator, denominator) columns.
RATIO_COLUMNS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def add_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the count columns below and the :data:`RATIO_COLUMNS`. All are 0 for null, empty or blank text.

    ``n_words`` counts tokens delimited by ASCII whitespace and ``word_chars`` counts their code points. Of those,
    ``n_upper`` are uppercase, ``n_non_letters`` are not letters and ``n_symbols`` are one of ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by a trigram that occurs more than once in the text.

    Long texts are not truncated, duplicate rows get identical results, empty input yields empty output, and existing
    columns with the same names as the output columns are overwritten.
    """
    require_columns(docs, text_col)
    text = F.coalesce(named(text_col).cast("string"), F.lit(""))
    words_col, lines_col, ngrams_col = (
        make_unique_column_name(prefix, docs)
        for prefix in ("words", "lines", "windows")
    )
    token_exprs = {
        words_col: F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0),
        lines_col: F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ),
    }
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(rf"[^\p{{L}}{_WHITESPACE_CHARS}]")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeated_ngrams(F.col(ngrams_col)),
    }
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in RATIO_COLUMNS.items()
    }
    return (
        docs.withColumns(token_exprs)
        .withColumn(ngrams_col, _build_sorted_ngrams(F.col(words_col)))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumns(ratios)
        .drop(words_col, lines_col, ngrams_col)
    )


def _build_sorted_ngrams(words: Column) -> Column:
    """Return every n-gram with its position, sorted so that duplicates are adjacent."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    )

    def build_ngram(first_word: Column, position: Column) -> Column:
        next_words = [words[position + offset] for offset in range(1, _NGRAM_SIZE)]
        return F.struct(
            F.concat_ws(" ", first_word, *next_words).alias("words"),
            position.alias("place"),
        )

    return F.sort_array(F.transform(first_words, build_ngram))


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        return ngram["words"].isin(
            F.get(ngrams, index - 1)["words"], F.get(ngrams, index + 1)["words"]
        )

    starts = F.filter(ngrams, is_repeated)["place"]
    covered = F.flatten(
        F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(_NGRAM_SIZE))),
        )
    )
    return F.size(F.array_distinct(covered))
