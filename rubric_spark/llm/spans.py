"""Text span utilities. A span is a struct with zero-based code point offsets ``start`` and ``end`` (exclusive)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rubric_spark.llm.batches import text_udf


def scan_with_prefilter(
    prefilter: str, scan: Callable[[str], list], span_type: pa.DataType, texts: pa.Array
) -> pa.ListArray:
    """Return the spans ``scan`` finds in each text. The RE2 pattern ``prefilter`` must match every text that has spans.

    The prefilter runs in native code and in linear time, so only candidate texts are scanned in Python.
    """
    spans = [[]] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
        spans[row] = scan(texts[row].as_py())
    return pa.array(spans, pa.list_(span_type))


def replace_spans(text: str, spans: Iterable[Mapping], marker: str) -> str:
    """Replace each span in the text with ``marker``, merging overlapping spans into one replacement.

    The marker is a format string over the span's fields, such as ``"[{kind}]"``.
    """
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= last_end:
            parts += [text[last_end : span["start"]], marker.format(**span)]
        last_end = max(last_end, span["end"])
    return "".join([*parts, text[last_end:]])


def replace_spans_batch(texts: pa.Array, spans: pa.ListArray, marker: str) -> pa.Array:
    """Apply :func:`replace_spans` to a batch. Texts without spans become null to avoid sending them back to the JVM."""
    replaced = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths()):
        replaced[row] = replace_spans(texts[row].as_py(), spans[row].as_py(), marker)
    return pa.array(replaced, pa.string())


def redact_text(
    text: Column, find_spans: Callable[[pa.Array], pa.ListArray], marker: str
) -> Column:
    """Find and replace spans in a single pass, returning null for texts in which ``find_spans`` finds none."""

    def redact(texts: pa.Array) -> pa.Array:
        return replace_spans_batch(texts, find_spans(texts), marker)

    return text_udf(redact, pa.string())(text)
