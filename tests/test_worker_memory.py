"""Tests that reused Python workers release freed heap memory to the OS."""

import platform
import subprocess
import sys
from pathlib import Path

import pytest

pytestmark = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the heap of glibc"
)

# The synthetic workload fragments the heap, leaving about 100 MB free between a few live allocations.
WORKER_SCRIPT = """
import mmap
import pyarrow as pa
from tokenizers import Tokenizer, models
from rubric_spark.functions import encoding, text

def resident_mb():
    return int(open("/proc/self/statm").read().split()[1]) * mmap.PAGESIZE / 1e6

tokenizer, texts = Tokenizer(models.WordLevel(dict(word=0))), pa.array(["word"])
{step}
before = resident_mb()
kept = [b"x" * size for size in [50_000] * 2_000][99::100]
{step}
print(resident_mb() - before)
"""


def measure_retained_mb(step):
    command = [sys.executable, "-c", WORKER_SCRIPT.format(step=step)]
    return float(subprocess.check_output(command, cwd=Path(__file__).parents[1]))


def test_worker_releases_freed_memory_after_encoding_batch():
    assert measure_retained_mb("encoding.encode_batch(tokenizer, texts)") < 25


def test_normalization_only_worker_releases_memory_from_previous_task():
    assert measure_retained_mb("list(text._compose([texts]))") < 25
