"""Utilities for releasing a task's freed memory to the operating system.

Spark reuses Python workers across tasks, two per core once a stage has chained two Python steps.
Their allocators retain freed pages, so even an idle worker would stay at its peak memory usage, and
a multi-step job could run out of memory on an executor that is large enough for each single step.
"""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def release_unused_memory() -> None:
    """Release free pages from the Arrow memory pool and, if libc supports it, the process heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releases_memory(
    step: Callable[[Iterator[Batch]], Iterator[Batch]],
) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
    """Decorate a batch iterator function to release unused memory after its last batch."""

    @functools.wraps(step)
    def wrapper(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from step(batches)
        release_unused_memory()

    return wrapper
