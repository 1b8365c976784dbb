"""Release freed memory to the operating system.

Python workers and the driver outlive individual jobs, and their allocators retain freed memory.
Without an explicit release, every idle process would stay at its peak memory usage.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

# malloc_trim is only available in glibc.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release memory freed by Arrow and NumPy when the block or decorated function exits."""
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if _trim_heap:
            _trim_heap(ctypes.c_size_t(0))
