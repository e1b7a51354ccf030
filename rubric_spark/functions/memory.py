"""Reduce the memory footprint of reused Python workers."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return freed memory to the OS. Otherwise a reused worker stays at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    # Tokenizers and NumPy arrays allocate on the C heap, where glibc retains freed blocks until malloc_trim is called.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
