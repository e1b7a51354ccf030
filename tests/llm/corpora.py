"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "\x00",
    "?! … —",
    "ÄÖÜ İı ſ K ß\u00a0non\u2003breaking\u0085next\x1cfile",
    "日本語のテキスト 😀 e\u0301\u200b",
    "line\nline\r\nline\n\n \n \nline\n",
    "a" * 70_000,
    "again and " * 6_000,
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_cols,
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any extra columns. Ids default to a sequence starting at 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_cols})
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def random_words(
    rng: random.Random, count: int, syllables: str = "ba ko mi tu re sa lo ni de pu"
) -> list[str]:
    """Generate ``count`` random words, each made of one to four of the given syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return words


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
