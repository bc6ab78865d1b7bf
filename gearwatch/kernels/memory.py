"""Helpers for releasing unused memory to the operating system.

Spark reuses Python workers across tasks, with several per core. Allocators retain freed memory, so
without an explicit release every worker would eventually grow to the footprint of the largest task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

_MIN_ROWS_FOR_RELEASE = 4096


def release() -> None:
    """Release unused Arrow pool memory. The system pool shares its allocator with NumPy."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a ``mapInArrow`` function to call ``release`` at the end of its task."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        release()

    return wrapper


def released(result: pa.Table) -> pa.Table:
    """Return a group's ``result`` unchanged, first calling ``release`` unless it is small."""
    if len(result) >= _MIN_ROWS_FOR_RELEASE:
        release()
    return result
