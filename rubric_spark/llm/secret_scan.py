"""Secret detection and redaction.

Three fixed patterns are always reported: ``assign`` (an assignment to a password, secret, token or API key), ``access``
(a cloud access key) and ``hex`` (a long hex string). Any value in a credential context is also reported as a
``credential`` if it is hard to guess (:mod:`rubric_spark.llm.guess_cost`), which filters out prose and placeholders.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import files
from rubric_spark.functions.encoding import installed_vocabulary
from rubric_spark.llm.batches import sanitize_text_column, text_udf
from rubric_spark.llm.guess_cost import COMMON_WORDS, guess_cost, build_word_ranks
from rubric_spark.llm.spans import redact_text, scan_with_prefilter
from rubric_spark.operators.columns import named

# Maps each fixed-pattern kind to its regex and minimum value length.
_FIXED_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
FIXED_KINDS = tuple(_FIXED_PATTERNS)
KINDS = (*FIXED_KINDS, "credential")
# Limit the dictionary size because it is broadcast.
MAX_DICTIONARY_CHARACTERS = 2_000_000

# Credential names and the contexts in which their values appear.
_CREDENTIAL_NAME_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_ -]?key"
_VALUE_PATTERN = r"""(?:"(?P<double>[^"\n]++)"|'(?P<single>[^'\n]++)'|(?P<bare>[^\s"'`]*[^\s"'`.,;)]))"""
_CONTEXT_PATTERNS = (
    rf"""(?:{_CREDENTIAL_NAME_PATTERN})["']?[ \t]*+(?:=>|:=|[:=]|\bis:?[ \t])[ \t]*+{_VALUE_PATTERN}""",
    rf"--(?:{_CREDENTIAL_NAME_PATTERN})[ \t]++{_VALUE_PATTERN}",
    r"://[^\s/:@]++:(?P<in_url>[^\s/@]++)@",
    r"authorization: *+(?:bearer|basic) ++(?P<in_header>[\w.~+/=-]++)",
)
# References to a credential stored elsewhere: variables, template placeholders, function calls and dotted names.
_INDIRECT_REFERENCE_PATTERN = (
    r"\$\{?[A-Za-z_]+\}?|%\w+%"
    r"|\{\{?[^{}]*\}\}?|<[^<>]*>"
    r"|[A-Za-z_.]+[(\[][\w.]*[)\]]?"
    r"|[A-Za-z_]+(?:\.[A-Za-z_]+)+"
)
_PREFILTER_PATTERN = r"(?i:pass|pwd|secret|token|credential|key|authorization:)|://[^/:@]+:|AKIA|[0-9a-f]{24}"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guesses_log10": pa.float64(),
        "pattern": pa.string(),
    }
)


@dataclass(frozen=True)
class SecretConfig:
    """The minimum log10 guess count for reporting a credential, and the attack dictionary, most likely words first.

    ``words`` defaults to :func:`load_vocabulary_words`. The most common passwords and placeholders are always included.
    """

    min_guesses_log10: float = 8.0
    words: tuple[str, ...] | None = None


def load_vocabulary_words(spark: SparkSession, path: str | None = None) -> list[str]:
    """Load the words of a ``tokenizer.json`` with end-of-word markers, most frequent first (about 30,000 by default)."""
    token_ids = files.read_json(
        spark, path or installed_vocabulary("word_bpe_49k.json")
    )["model"]["vocab"]
    return [
        token[:-4]
        for token in sorted(token_ids, key=token_ids.get)
        if re.fullmatch("[a-z]{2,}</w>", token)
    ]


def find_secrets(
    docs: DataFrame,
    config: SecretConfig = SecretConfig(),
    text_col: str = "text",
    out_col: str = "secrets",
) -> DataFrame:
    """Add a column of secret spans, sorted by start and then in :data:`KINDS` order. Null or empty text has no spans.

    Spans of the same kind never overlap, but spans of different kinds may. An ``assign`` span includes the name. A
    ``credential`` span covers only the value, and has its ``guesses_log10`` and the ``pattern`` of its lowest-cost
    decomposition. Long texts are not truncated, duplicate rows get identical results, empty input gives empty output,
    and an existing ``out_col`` is overwritten.
    """
    scan_udf = text_udf(
        _make_secret_scanner(docs.sparkSession, config), pa.list_(_SPAN_TYPE)
    )
    return docs.withColumn(out_col, scan_udf(sanitize_text_column(docs, text_col)))


def redact_secrets(
    docs: DataFrame,
    config: SecretConfig = SecretConfig(),
    text_col: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace the :func:`find_secrets` spans with ``marker``. Rows with no secrets or null text pass through unchanged."""
    redacted = redact_text(
        sanitize_text_column(docs, text_col),
        _make_secret_scanner(docs.sparkSession, config),
        marker,
    )
    return docs.withColumn(text_col, F.coalesce(redacted, named(text_col)))


def _make_secret_scanner(
    spark: SparkSession, config: SecretConfig
) -> Callable[[pa.Array], pa.ListArray]:
    words = load_vocabulary_words(spark) if config.words is None else config.words
    if sum(map(len, words)) > MAX_DICTIONARY_CHARACTERS:
        raise ValueError(
            f"The dictionary may have {MAX_DICTIONARY_CHARACTERS} characters at most"
        )
    broadcast_ranks = spark.sparkContext.broadcast(
        build_word_ranks(COMMON_WORDS, words)
    )
    min_cost = config.min_guesses_log10

    def scan_for_secrets(texts: pa.Array) -> pa.ListArray:
        scan = partial(_scan, ranks=broadcast_ranks.value, least_cost=min_cost)
        return scan_with_prefilter(_PREFILTER_PATTERN, scan, _SPAN_TYPE, texts)

    return scan_for_secrets


def _scan(text: str, ranks: dict[str, int], least_cost: float) -> list[tuple]:
    spans = [
        (kind, *match.span(), None, None)
        for kind, (pattern, min_length) in _FIXED_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match["value"]) >= min_length
    ]
    last_end = 0
    for start, end in sorted(_find_candidate_spans(text)):
        if start >= last_end:
            cost, segments = guess_cost(text[start:end], ranks)
            if cost >= least_cost:
                spans.append(
                    (
                        "credential",
                        start,
                        end,
                        cost,
                        "+".join(segment.pattern for segment in segments),
                    )
                )
                last_end = end
    return sorted(spans, key=lambda span: span[1])


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of values in credential contexts, skipping references to credentials stored elsewhere."""
    for pattern in _CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII | re.IGNORECASE):
            if not re.fullmatch(_INDIRECT_REFERENCE_PATTERN, match[match.lastgroup]):
                yield match.span(match.lastgroup)
