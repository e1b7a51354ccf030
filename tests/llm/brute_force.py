"""Plain Python reference implementations of the operators, processing one text or pair at a time."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import tiktoken

from rubric_spark.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN
from tests.llm.corpora import ASCII_LOWER

NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingle_set(text: str | None, shingle_size: int = 5) -> set:
    words = NON_SPACE.findall((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def near_duplicate_groups(
    texts: list, shingle_size: int = 5, threshold: str = "0.75"
) -> list[tuple]:
    shingles = [shingle_set(text, shingle_size) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    return [
        (i, len(shingles[i]), root)
        for i, root in connected_components(range(len(shingles)), edges).items()
    ]


def contamination(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> tuple[int, int, list[str]]:
    words = ALPHANUMERIC.findall((text or "").translate(ASCII_LOWER))
    matched_positions, matched_ids = set(), set()
    for item_id, item_text in items:
        item_words = ALPHANUMERIC.findall((item_text or "").translate(ASCII_LOWER))
        length = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                matched_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def text_counts(text: str | None) -> tuple[int, ...]:
    words = NON_SPACE.findall(text or "")
    lines = [line for line in (text or "").split("\n") if NON_SPACE.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fixed_secrets(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def certain_pii(text: str | None) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda ip: max(map(int, ip.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda card: 16 <= len(extract_digits(card)) <= 19 and passes_luhn(card),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda phone: 8 <= len(extract_digits(phone)) <= 15,
        ),
    }
    text = text if text and re.search("[0-9@]", text) else ""
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def rank_file_path(name: str = DEFAULT_RANK_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoding(name: str = DEFAULT_RANK_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
