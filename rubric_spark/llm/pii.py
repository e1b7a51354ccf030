"""Detect and redact personally identifiable information (PII).

For each kind of PII, a regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. High-confidence kinds are reported regardless of score. The others are easily
confused with ordinary numbers, so they are reported only if their context-adjusted score is high enough.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark.llm.batches import sanitize_text_column, text_udf
from rubric_spark.llm.spans import redact_text, scan_with_prefilter
from rubric_spark.operators.columns import named

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
# IBAN length by country code.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI NL",
        19: "SI",
        20: "AT EE LT LU",
        21: "CH HR LI LV",
        22: "BG DE GB IE",
        24: "CZ ES RO SE SK",
        25: "PT",
        26: "IS TR",
        27: "FR GR IT MC",
        28: "CY HU PL",
        31: "MT",
    }.items()
    for country in countries.split()
}


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_card(text: str, lengths: range) -> bool:
    return len(digits := _extract_digits(text)) in lengths and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    return all(
        len(value := octet.lstrip("0")) <= 3 and int(value or 0) <= 255
        for octet in text.split(".")
    )


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_issued_ssn(text: str) -> bool:
    area, group, serial = text.split("-")
    return 0 < int(area) < 900 and area != "666" and int(group) > 0 and int(serial) > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``cue`` is an RE2 prefilter that must match every text containing a match. A validated span has a base ``score``,
    which nearby ``context`` words raise and nearby ``doubts`` words lower. If ``certain`` is true, spans are reported
    regardless of score.
    """

    kind: str
    pattern: str
    cue: str
    validate: Callable[[str], bool]
    score: float
    context: str
    doubts: str = "example sample dummy order invoice serial isbn sku version"
    certain: bool = False


_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex payment karte kreditkarte carte tarjeta"
)
_BANK_CONTEXT_WORDS = "iban bank account konto compte cuenta"
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono"
)
_IP_CONTEXT_WORDS = "ip address host server client adresse dirección"
_IBAN_PATTERN = "|".join(
    f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for country, length in _IBAN_LENGTHS.items()
)

# The lookbehinds prevent a failed match from restarting within the same character run, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.8,
        "email mail contact write kontakt courriel correo",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]+\.[0-9]",
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"(?:[0-9][ -]?){16}",
        partial(_is_card, lengths=range(16, 20)),
        0.7,
        _CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN_PATTERN})\b",
        "[A-Z]{2}[0-9]{2}",
        passes_mod_97,
        0.8,
        _BANK_CONTEXT_WORDS,
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9][ -]?|\w)[3-6](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9]|\w)",
        r"(?:[0-9][ -]?){13}",
        partial(_is_card, lengths=range(13, 16)),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-[0-9]{4}",
        _is_issued_ssn,
        0.4,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}+(?!\w)",
        r"[0-9]{2}\)?[ .-][0-9]{2}",
        _is_phone,
        0.2,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}+(?![\w:])",
        "[0-9A-Fa-f]{4}:",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
)


@dataclass(frozen=True)
class PiiConfig:
    """PII detection settings: recognizers, context characters per side, score adjustments and minimum score."""

    recognizers: Sequence[Recognizer] = RECOGNIZERS
    context_chars: int = 40
    boost: float = 0.35
    penalty: float = 0.25
    min_score: float = 0.5


def find_pii(
    docs: DataFrame,
    config: PiiConfig = PiiConfig(),
    text_col: str = "text",
    out_col: str = "pii",
) -> DataFrame:
    """Add a column of PII spans with their ``kind`` and ``score``, ordered by recognizer and then by start offset.

    Spans of different high-confidence kinds may overlap. Any other span is dropped if it overlaps a span from an
    earlier recognizer. Null and empty texts have no spans.

    Long texts are not truncated, duplicate rows get identical results, empty input gives empty output, and an
    existing ``out_col`` is overwritten.
    """
    return docs.withColumn(
        out_col,
        text_udf(_make_scanner(config), pa.list_(_SPAN_TYPE))(
            sanitize_text_column(docs, text_col)
        ),
    )


def redact_pii(
    docs: DataFrame,
    config: PiiConfig = PiiConfig(),
    text_col: str = "text",
    marker: str = "[{kind}]",
) -> DataFrame:
    """Replace the spans from :func:`find_pii` with ``marker``. Null texts and texts without PII are unchanged."""
    redacted = redact_text(
        sanitize_text_column(docs, text_col), _make_scanner(config), marker
    )
    return docs.withColumn(text_col, F.coalesce(redacted, named(text_col)))


def _make_scanner(config: PiiConfig) -> Callable[[pa.Array], pa.ListArray]:
    prefilter = "|".join(recognizer.cue for recognizer in config.recognizers)

    def scan_for_pii(texts: pa.Array) -> pa.ListArray:
        return scan_with_prefilter(
            prefilter, partial(_scan, config=config), _SPAN_TYPE, texts
        )

    return scan_for_pii


def _scan(text: str, config: PiiConfig) -> list[tuple[str, int, int, float]]:
    spans, is_covered = [], bytearray(len(text))
    for recognizer in config.recognizers:
        for start, end, score in _find_validated_spans(text, recognizer, config):
            if recognizer.certain or (
                score >= config.min_score and not any(is_covered[start:end])
            ):
                spans.append((recognizer.kind, start, end, score))
                is_covered[start:end] = b"\x01" * (end - start)
    return spans


def _find_validated_spans(
    text: str, recognizer: Recognizer, config: PiiConfig
) -> Iterator[tuple[int, int, float]]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.validate(match[0]):
            start, end = match.span()
            context = f"{text[max(start - config.context_chars, 0) : start]} {text[end : end + config.context_chars]}"
            context_words = set(regex.findall(r"\p{L}+", context.lower()))
            has_boost, has_penalty = (
                bool(context_words & set(keywords.split()))
                for keywords in (recognizer.context, recognizer.doubts)
            )
            score = (
                recognizer.score
                + config.boost * has_boost
                - config.penalty * has_penalty
            )
            yield start, end, round(min(max(score, 0.0), 1.0), 6)
