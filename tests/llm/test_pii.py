"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random

from rubric_spark.llm.pii import HIGH_CONFIDENCE_KINDS, find_pii, redact_pii
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, column, make_documents


def detect_pii_spans(spark, texts):
    spans_per_doc = column(find_pii(make_documents(spark, list(texts))), "pii")
    return {
        text: [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in spans
        ]
        for text, spans in zip(texts, spans_per_doc)
    }


def test_high_confidence_kinds_match_brute_force(spark):
    rng = random.Random(11)
    fragments = "a b.c @ @x.y _ . . - + +1 ( ) 0 7 25 256 1.2 .0001 4111 1111 11111111 4111111111111111 é 😀 ٣"
    texts = [
        "".join(rng.choices([*fragments.split(), " ", "\n"], k=rng.randrange(30)))
        for _ in range(3000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "1 4111111111111111",
    ]
    spans_per_doc = column(find_pii(make_documents(spark, texts)), "pii")
    high_confidence_spans = [
        [
            tuple(span.values())[:3]
            for span in spans
            if span["kind"] in HIGH_CONFIDENCE_KINDS
        ]
        for spans in spans_per_doc
    ]
    assert high_confidence_spans == [brute_force.certain_pii(text) for text in texts]
    assert {span[0] for spans in high_confidence_spans for span in spans} == set(
        HIGH_CONFIDENCE_KINDS
    )


def test_validates_checksums_and_scores_by_context(spark):
    expected = {
        "to DE89 3704 0044 0532 0130 00 NOW": [
            ("iban", "DE89 3704 0044 0532 0130 00", 0.8)
        ],
        "to DE88 3704 0044 0532 0130 00 NOW": [],
        "Amex: 3782 822463 10005": [("short_card", "3782 822463 10005", 0.65)],
        "Amex: 3782 822463 10006": [],
        "see 3782 822463 10005": [],
        "SSN 078-05-1120": [("ssn", "078-05-1120", 0.75)],
        "SSN 666-05-1120": [],
        f"SSN {'far ' * 20}078-05-1120": [],
        "Call (202) 555-0143.": [("local_phone", "(202) 555-0143", 0.55)],
        "Call about order 202 555-0143.": [],
        "Tel +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 0.95)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.35)],
        "from 2001:db8::8a2e:370:7334, at 2019:12:30": [
            ("ipv6", "2001:db8::8a2e:370:7334", 0.6)
        ],
    }
    assert detect_pii_spans(spark, expected) == expected


def test_scans_long_repetitive_input_in_linear_time(spark):
    texts = [
        "a" * 400_000 + " @",
        "1" * 400_000 + ".2.3.4",
        "+1" + " " * 400_000,
        "12 " * 100_000,
    ]
    assert not any(detect_pii_spans(spark, texts).values())


def test_redaction_replaces_pii_with_kind_placeholder(spark):
    texts = ["😀 a.b@example.org, 4111-1111-1111-1111!", "nothing here", None]
    assert column(redact_pii(make_documents(spark, texts)), "text") == [
        "😀 [email], [card]!",
        *texts[1:],
    ]
